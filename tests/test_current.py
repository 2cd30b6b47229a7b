"""Tables of current records: any split into loads, in any order, ends alike; stopped loads change nothing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from cinemetrics.sinks import folded
from cinemetrics.sources import ratings


def newest(rows, key, order):
    best = {}
    for row in rows:
        k = key(row)
        if k not in best or order(row) > order(best[k]):
            best[k] = row
    return best


def test_a_stopped_load_changes_nothing(spark, tmp_path):
    table = folded.FoldedTable(str(tmp_path / "t"), "k INT, n BIGINT", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read(spark).count() == 0
    rows = spark.createDataFrame([(k, 1) for k in range(40)] * 2, "k INT, n BIGINT")
    table.add(rows)
    stops = F.when(F.col("k") == 39, F.raise_error(F.lit("stopped"))).otherwise(F.col("n"))
    with pytest.raises(Exception, match="stopped"):
        table.add(rows.repartition(4).select("k", stops.cast("bigint").alias("n")))
    assert {tuple(r) for r in table.read(spark).collect()} == {(k, 2) for k in range(40)}
    table.add(rows)
    assert {tuple(r) for r in table.read(spark).collect()} == {(k, 4) for k in range(40)}
