"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Model = TypeVar("Model")
#: Parts that the ids of a label are ranked in before the best of all parts are.
PARTS = 64


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold number of each document, from its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(labels: DataFrame, docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_label`` documents of each label, the same on every run.

    ``labels`` holds ``doc_id`` and the label.  Only ids are ranked; the chosen ones, whose number is
    bounded, then fetch their texts.
    """
    chosen = labels.select("doc_id", label)
    # A label can have most of all rows, so its ids are first ranked in parts.
    for part in ([F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS))], []):
        order = Window.partitionBy(label, *part).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.drop("rank")), "doc_id").select("doc_id", "text", label)


def fitted_in_task(sample: DataFrame, order: list[str], fit: Callable[[pd.DataFrame], Model]) -> Model:
    """The model that ``fit`` makes of a bounded sample, sorted by ``order``.

    One Spark task does the work, so that Spark's driver holds neither the texts nor what fitting needs
    beside them; only the model comes back.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [frame for frame in frames if len(frame)]
        if rows:
            yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat(rows)))]})

    made = sample.repartition(1).sortWithinPartitions(*order).mapInPandas(run, "model binary").collect()
    return pickle.loads(made[0][0]) if made else fit(pd.DataFrame(columns=sample.columns))
