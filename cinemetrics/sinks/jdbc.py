"""Publish reports to relational tables over JDBC.

The caller supplies the URL and connection properties.  Rows are inserted in
batches from several partitions in parallel; a failed insert fails the job.
Labels are written as data through prepared statements, never spliced into
SQL, and the table name comes only from the report registry.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics import schema
from cinemetrics.session import materialize


def write_report_jdbc(
    report: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int = 8,
) -> None:
    """Write ``(name, cnt)`` rows to ``table``; append by default, ``overwrite`` truncates first."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    (
        report.select("name", "cnt")
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .option("truncate", "true")
        .options(**dict(properties or {}))
        .mode(mode)
        .save()
    )


def publish_reports_jdbc(
    tagged: DataFrame,
    url: str,
    reports: Iterable[str] | None = None,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write each report's rows of a tagged result to its own table.

    The tagged result is written once to the shared work folder and read back,
    so the catalog is read and aggregated once however many tables are
    written, and a lost executor does not send the writers back to the raw
    lines.
    """
    chosen = list(reports) if reports is not None else list(schema.CATALOG_REPORTS)
    stored = materialize(tagged.where(F.col("report").isin(*chosen)), "publish")
    for name in chosen:
        write_report_jdbc(stored.where(F.col("report") == name), url, name, mode, properties)


def write_numbered_jdbc(
    numbered: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``(name, count, index)`` rows to ``table``, creating it if missing."""
    (
        numbered.select("name", "count", "index")
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**dict(properties or {}))
        .mode("append")
        .save()
    )
