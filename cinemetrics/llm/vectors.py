"""Vectors as matrices inside tasks, and sums over all vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task turns into a matrix at once.
ROWS = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and each of them is a finite number."""

    def finite(part: Column) -> Column:
        return part.isNotNull() & ~F.isnan(part) & (F.abs(part) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector.cast("array<double>"), finite), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def lists(rows: np.ndarray) -> pa.ListArray:
    """Rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def summed(
    rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double"
) -> np.ndarray:
    """Sum over all ``rows`` of the array, of one or two dimensions, that ``values`` makes of a slice of them.

    Every task sends one row for each line of the array, and Spark adds the rows up.  Only the sum, whose
    size does not depend on the rows, reaches Spark's driver.  Sums of kind ``long`` are exact.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in slices(batches):
            total = total + values(part)
        if isinstance(total, np.ndarray):
            total = np.atleast_2d(total)
            yield pa.record_batch({"line": np.arange(len(total)), "entries": lists(total)})

    found = rows.mapInArrow(partial, f"line long, entries array<{kind}>").groupBy("line")
    total = np.zeros((math.prod(shape[:-1]), shape[-1]), np.int64 if kind == "long" else np.float64)
    for line, *entries in found.agg(*[F.sum(F.get("entries", F.lit(k))) for k in range(shape[-1])]).collect():
        total[line] = entries
    return total.reshape(shape)
