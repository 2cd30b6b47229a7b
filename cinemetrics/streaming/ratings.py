"""Streaming rating analyses: running counts, top raters, top ratings, rejects, arrivals.

One streaming query decodes each landed line once and brings four folded tables up to date with every
batch.  A table holds one state per user or hour, not a row per batch, so it does not grow with time.
After a stop, the batch runs again; tables that have it already stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinemetrics.operators import ratings as ops
from cinemetrics.schema import LANDED_LINE_SCHEMA
from cinemetrics.sinks.folded import FoldedTable
from cinemetrics.sources import ratings

#: Compressed size of the files that one batch takes.
BATCH_BYTES = 512 << 20
REJECTS = "line_id BIGINT, src_file STRING, line_no INT, line STRING, reason STRING"


def rejects_table(root: str) -> FoldedTable:
    """Quarantined lines."""
    return FoldedTable(f"{root}/rejects", REJECTS, lambda rows: rows)


def hours_table(root: str) -> FoldedTable:
    """Lines and valid ratings per hour of arrival."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start").agg(F.sum("lines").alias("lines"), F.sum("valid").alias("valid"))

    return FoldedTable(f"{root}/hours", "hour_start TIMESTAMP, lines BIGINT, valid BIGINT", fold)


def users_table(root: str) -> FoldedTable:
    """Ratings per user."""
    return FoldedTable(f"{root}/users", "uid INT, cnt BIGINT", lambda rows: rows.groupBy("uid").agg(F.sum("cnt").alias("cnt")))


def top_ratings_table(root: str, n: int = 5) -> FoldedTable:
    """Each user's ``n`` highest rating values."""
    return FoldedTable(f"{root}/top-{n}-ratings", "uid INT, rate DOUBLE", lambda rows: ops.top_ratings_per_user(rows, n))


def utc_hour(ts: str):
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({ts}) / 3600) * 3600)")


def text_of_rejects(decoded: DataFrame, accepted: str) -> DataFrame:
    """Decoded lines without the text and place of those with status ``accepted``, which nothing reads again.

    Nearly all lines are accepted, so a batch that is kept for several tables takes far less memory.
    """
    rejected = F.col("status") != accepted
    return decoded.withColumns({c: F.when(rejected, F.col(c)) for c in ("line_id", "src_file", "line_no", "line")})


def landed_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines (Parquet files in ``landing_dir``) as a stream, oldest files first.

    A batch takes as many files as make up ``BATCH_BYTES``, so that all cores share its work and the number of
    batches does not follow that of the files; ``files_per_batch`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(LANDED_LINE_SCHEMA).option(*limit).parquet(landing_dir)


def rating_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed rating lines as a stream; see :func:`landed_line_stream`."""
    return landed_line_stream(spark, landing_dir, files_per_batch)


def start_rating_stream(
    lines: DataFrame, out_root: str, checkpoint_root: str, n: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Keep all rating tables under ``out_root`` current with a stream of landed lines."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = text_of_rejects(ratings.decode_ratings(batch), ratings.STATUS_VALID).drop("movie", "timeStamp").persist()
        try:
            records = decoded.where(F.col("status") == ratings.STATUS_VALID)
            valid = (F.col("status") == ratings.STATUS_VALID).cast("bigint")
            hours = decoded.select(utc_hour("loaded_at").alias("hour_start"), F.lit(1).cast("bigint").alias("lines"), valid.alias("valid"))
            rejects_table(out_root).add(ratings.rating_rejects(decoded), batch_id)
            hours_table(out_root).add(hours, batch_id)
            users_table(out_root).add(records.select("uid", F.lit(1).cast("bigint").alias("cnt")), batch_id)
            # Users repeat a few values, so only counts of them are sorted.
            alike = records.groupBy("uid", "rate").agg(F.least(F.count(F.lit(1)), F.lit(n)).cast("int").alias("times"))
            best = alike.select("uid", F.explode(F.array_repeat("rate", F.col("times"))).alias("rate"))
            top_ratings_table(out_root, n).add(best, batch_id)
        finally:
            decoded.unpersist()

    writer = (
        lines.writeStream.queryName("ratings-batches")
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_root}/ratings-batches")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def user_rating_counts_view(spark: SparkSession, out_root: str) -> DataFrame:
    """Current ratings per user."""
    return users_table(out_root).read(spark)


def top_raters_view(spark: SparkSession, out_root: str, n: int = 5) -> DataFrame:
    """Current ``n`` most active users."""
    return ops.rank_users(users_table(out_root).read(spark), n)


def top_ratings_per_user_view(spark: SparkSession, out_root: str, n: int = 5) -> DataFrame:
    """Current ``n`` highest rate values per user, ``n`` being that of the stream."""
    return top_ratings_table(out_root, n).read(spark)


def rating_rejects_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The quarantine table: every rejected rating line so far."""
    return rejects_table(out_root).read(spark)


def hourly_arrivals_view(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines and valid ratings landed per hour of arrival."""
    return hours_table(out_root).read(spark)
