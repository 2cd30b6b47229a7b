"""Streaming catalog analyses: the eleven report tables and the quarantine, kept current.

Each batch is decoded once and brings a folded table up to date, in which every report is a folder of its
own with an exact count and sum per label.  A batch adds the labels that it holds and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinemetrics import schema
from cinemetrics.operators import reports
from cinemetrics.sinks.folded import FoldedTable
from cinemetrics.sources import catalog
from cinemetrics.sources.vocabulary import Vocabulary
from cinemetrics.streaming.ratings import landed_line_stream, rejects_table, text_of_rejects


def reports_table(root: str) -> FoldedTable:
    """Count and sum of the values of every label, a folder for each report."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("report", "name").agg(F.sum("n").alias("n"), F.sum("s").cast("decimal(38,0)").alias("s"))

    return FoldedTable(f"{root}/reports", "name STRING, n BIGINT, s DECIMAL(38,0), report STRING", fold, ("report",))


def catalog_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed catalog lines as a stream; see :func:`~cinemetrics.streaming.ratings.landed_line_stream`."""
    return landed_line_stream(spark, landing_dir, files_per_batch)


def start_catalog_stream(
    lines: DataFrame,
    vocab: Vocabulary,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the report tables and the quarantine under ``out_root`` current with a stream of landed lines."""
    names = list(schema.CATALOG_REPORTS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = text_of_rejects(catalog.decode_catalog(batch), catalog.STATUS_COMPLETE).persist()
        try:
            rejects_table(out_root).add(catalog.catalog_rejects(decoded), batch_id)
            rows = reports.contributions(catalog.complete_records(decoded), names, vocab)
            value = F.col("value").cast("decimal(38,0)")
            reports_table(out_root).add(rows.select("report", "name", F.lit(1).cast("bigint").alias("n"), value.alias("s")), batch_id)
        finally:
            decoded.unpersist()

    writer = (
        lines.writeStream.queryName("catalog-batches")
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_root}/catalog-batches")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def tagged_reports_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The current eleven reports; a filter on ``report`` reads that report's table only."""
    return reports.finished(reports_table(out_root).read(spark))


def catalog_rejects_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The quarantine table: every rejected catalog line so far."""
    return rejects_table(out_root).read(spark)
