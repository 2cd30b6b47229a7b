"""Read raw JSON-lines text files (a file or a folder) as landed lines.

The result has the landed-line layout, so the same decoders apply: ``line``
is one text line, ``src_file`` the file it came from, ``line_id`` a unique id,
and ``loaded_at`` the time of the read.  Spark's text source does not expose
line numbers, so ``line_no`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of every file under ``path``."""
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("src_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.current_timestamp().alias("loaded_at"),
        F.col("value").alias("line"),
    )
