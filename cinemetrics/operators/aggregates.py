"""General aggregates over any key and value Column.

A new report is a key expression and one of these aggregates; both are
map-side combined before the shuffle, so hot keys cost one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key: Column | str) -> DataFrame:
    """``(name, cnt)``: rows per non-null key (occurrences, not distinct records)."""
    k = _col(key)
    return (
        df.where(k.isNotNull())
        .groupBy(k.cast("string").alias("name"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def integer_mean_by(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``(name, cnt)``: exact sum of ``value`` divided by its count, truncated toward zero.

    Rows with a null key or value are left out; a key with no values is absent.
    The sum is DECIMAL(38, 0), so it cannot overflow for BIGINT inputs.
    """
    k, v = _col(key), _col(value)
    agg = (
        df.where(k.isNotNull() & v.isNotNull())
        .groupBy(k.cast("string").alias("name"))
        .agg(F.sum(v.cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    return agg.select("name", F.expr("_s div _n").cast("bigint").alias("cnt"))
