"""A folder of destination tables, kept as batches that are only ever added.

Each run writes one batch, ``<root>/batch=<number>/report=<name>/``, with the
``(name, cnt)`` rows of its reports, and the run and time that they were first written in.  A batch that replaces a report holds one
more row for it, marked ``resets``: earlier batches of that report no longer
count, whether the new run has rows for it or not.  Nothing is deleted, and
Spark publishes a batch only when its whole job commits, so readers see the
earlier rows until then and a run that stops part way changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics import schema

STORED = "name STRING, cnt BIGINT, run_id BIGINT, written_at TIMESTAMP, resets BOOLEAN, batch BIGINT, report STRING"


def publish_reports(
    tagged: DataFrame,
    root: str,
    reports: Iterable[str] | None = None,
    mode: str = "append",
) -> None:
    """Write the chosen reports of a tagged result; ``overwrite`` replaces each of them.

    Without a choice, all reports that the result has rows for are written.  Rows that carry ``run_id`` and
    ``written_at`` keep them; others get the number and the time of this batch.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    chosen = list(reports) if reports is not None else list(schema.CATALOG_REPORTS)
    number = time.time_ns()
    made = {"run_id": F.lit(number), "written_at": F.timestamp_micros(F.lit(number // 1000))}
    kept = [F.col(c) if c in tagged.columns else made[c].alias(c) for c in made]
    rows = tagged.where(F.col("report").isin(*chosen)).select(
        "report", "name", "cnt", *kept, F.lit(False).alias("resets")
    )
    if mode == "overwrite":
        if reports is None:
            replaced = rows.select("report").distinct()
        else:
            replaced = tagged.sparkSession.createDataFrame([(report,) for report in chosen], "report STRING")
        rows = rows.union(
            replaced.selectExpr("report", *["NULL"] * 4, "true")
        )
    # The rows arrive hash-partitioned on (report, name) by the aggregation, so
    # every task writes a slice of each report and no extra shuffle is needed.
    rows.write.partitionBy("report").parquet(f"{root.rstrip('/')}/batch={number}")


def republish_all(tagged: DataFrame, root: str) -> None:
    """Replace every report of the destination with the tagged result; safe to rerun after a stop."""
    publish_reports(tagged, root, reports=sorted(schema.ALL_REPORTS), mode="overwrite")


def drop_repeats(spark: SparkSession, root: str) -> None:
    """Leave one copy of each row that the destination repeats.

    Repeats come from inserts that were retried, so they agree in run and time too; equal values of different
    runs stay.  The result is a new batch that replaces the earlier
    ones, so a run that stops part way changes nothing.
    """
    publish_reports(read_runs(spark, root).distinct(), root, reports=sorted(schema.ALL_REPORTS), mode="overwrite")


def read_destination(spark: SparkSession, root: str) -> DataFrame:
    """All destination rows that count as ``(report, name, cnt)``."""
    return read_runs(spark, root).select("report", "name", "cnt")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The same rows with the run and time that wrote them: ``(report, name, cnt, run_id, written_at)``."""
    stored = spark.read.schema(STORED).parquet(root)
    since = stored.where("resets").groupBy("report").agg(F.max("batch").alias("since"))
    current = stored.join(since, "report", "left").where(F.col("since").isNull() | (F.col("batch") >= F.col("since")))
    return current.where(~F.col("resets")).select("report", "name", "cnt", "run_id", "written_at")


def seed_destination(rows: DataFrame, root: str) -> None:
    """Load existing report rows into a destination folder."""
    publish_reports(rows, root, reports=sorted(schema.ALL_REPORTS), mode="append")


def write_numbered_table(numbered: DataFrame, path: str) -> None:
    """Write ``(name, count, index)`` rows to the table at ``path``, creating it if missing.

    Only that table is touched; each write replaces its rows.
    """
    numbered.select("name", "count", "index").write.mode("overwrite").parquet(path)
