"""Delivery-quality analyses of the landed lines.

Landed files can arrive late, twice, or with ratings resent as new lines.
These reports size each effect; every one is a plain map-side-combined
aggregation, so no file, user or rating gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_delays(decoded_ratings: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: valid ratings and how late they landed after their time stamp.

    The delay is ``loaded_at`` minus ``timeStamp`` (epoch seconds); ratings
    whose time stamp is not a whole number of seconds, or gives no 64-bit delay, count as ``unparsed``.
    Columns: hour_start, valid, unparsed, late_1h, late_1d, max_delay_seconds.
    """
    valid = decoded_ratings.where(F.col("status") == "valid")
    stamp = F.expr("try_cast(timeStamp AS BIGINT)")
    delay = F.try_subtract(F.unix_seconds("loaded_at"), stamp)
    hour = F.expr("timestamp_seconds(floor(unix_seconds(loaded_at) / 3600) * 3600)")
    return valid.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("valid"),
        F.count(F.when(delay.isNull(), 1)).alias("unparsed"),
        F.count(F.when(delay > 3600, 1)).alias("late_1h"),
        F.count(F.when(delay > 86400, 1)).alias("late_1d"),
        F.max(delay).alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB, over a ``film_lines`` view) for file deliveries; used
# to test :func:`file_deliveries`.  Times come out as UTC wall-clock timestamps.
FILE_DELIVERIES_SQL = """
SELECT src_file,
       CAST(sum(copies) AS BIGINT) AS lines,
       count(*) AS line_numbers,
       max(copies) AS deliveries,
       timezone('UTC', min(first_at)) AS first_loaded_at,
       timezone('UTC', max(last_at)) AS last_loaded_at
FROM (
  SELECT src_file, line_no, count(*) AS copies,
         min(loaded_at) AS first_at, max(loaded_at) AS last_at
  FROM film_lines
  GROUP BY src_file, line_no
) AS per_line
GROUP BY src_file
"""


def file_deliveries(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct line numbers, deliveries and first and last landing time.

    A delivery count above one means the whole file (or part of it) landed
    again under the same line numbers.
    """
    per_line = lines.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    return per_line.groupBy("src_file").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("line_numbers"),
        F.max("copies").alias("deliveries"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )


def resent_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings sent more than once as different lines: same uid, movie and time stamp.

    Stored duplicates (same ``line_id``) are collapsed first, so ``copies`` counts
    distinct lines; ``rates`` is the number of distinct rate values among them.
    """
    per_line = ratings.groupBy("uid", "movie", "timeStamp", "line_id").agg(
        F.first("rate").alias("rate")
    )
    grouped = per_line.groupBy("uid", "movie", "timeStamp").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("rate").alias("rates")
    )
    return grouped.where(F.col("copies") >= 2)


# Reference SQL (DuckDB, over a ``film_lines`` view) for line versions; used to
# test :func:`line_versions`.  It compares the texts themselves.
LINE_VERSIONS_SQL = """
SELECT src_file, line_no, count(*) AS deliveries, count(DISTINCT line) AS versions
FROM film_lines
GROUP BY src_file, line_no
HAVING count(DISTINCT line) >= 2
"""


def line_versions(lines: DataFrame) -> DataFrame:
    """Line slots (src_file, line_no) whose text differs between deliveries.

    Texts are compared through a SHA-256 of each line, counted first per
    (slot, text) and then per slot, so no line text is shuffled.  Columns:
    src_file, line_no, deliveries (rows landed in the slot) and versions
    (distinct texts among them, at least two).
    """
    hashed = lines.select("src_file", "line_no", F.sha2("line", 256).alias("_h"))
    per_text = hashed.groupBy("src_file", "line_no", "_h").agg(F.count(F.lit(1)).alias("n"))
    per_slot = per_text.groupBy("src_file", "line_no").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("versions")
    )
    return per_slot.where(F.col("versions") >= 2)
