"""Distributed row numbering within a few large groups.

``row_number()`` over ``Window.partitionBy(group)`` sorts each whole group in
one task.  Here rows are range-partitioned on (group, order) so every task
sorts a balanced slice; each row gets a partition-local index, per-slice
counts give each slice's offset inside its group, and the position is offset
plus local index.  The per-slice table has at most one row per (task, group),
so it is small and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinemetrics.session import materialize


def number_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out: str = "pos"
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group, ordered by ``order_cols``.

    Order columns must make the order total (ties get an arbitrary but
    consistent numbering).
    """
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # The range bounds come from sampling and the input order may differ between
    # evaluations, so the numbered rows are written once and reused.
    ranged = materialize(ranged, "positions")
    slices = ranged.groupBy("_slice", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = ranged.join(F.broadcast(slices.drop("_n")), ["_slice", *group_cols])
    pos = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.withColumn(out, pos).drop("_slice", "_seq", "_first", "_offset")
