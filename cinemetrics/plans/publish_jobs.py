"""Publishing jobs: compute the reports once and write them to their destination tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import reports
from cinemetrics.plans.catalog_jobs import numbered_report, vocabulary
from cinemetrics.sinks import tables as destination
from cinemetrics.sinks import text
from cinemetrics.sources import catalog, tables
from cinemetrics.sources.vocabulary import Vocabulary


def publish_catalog_reports(
    spark: SparkSession,
    lines: DataFrame,
    vocab: Vocabulary,
    dest_root: str,
    report_names: Iterable[str] | None = None,
    mode: str = "append",
) -> DataFrame:
    """Decode the catalog lines once, compute the chosen reports, write each to its table.

    Returns the tagged result that was written.  A failed write fails the job.
    """
    names = list(report_names) if report_names is not None else None
    records = catalog.complete_records(catalog.decode_catalog(lines))
    tagged = reports.tagged_reports(records, vocab, names)
    destination.publish_reports(tagged, dest_root, names, mode)
    return tagged


def publish_from_folder(
    spark: SparkSession,
    data_dir: str,
    dest_root: str,
    report_names: Iterable[str] | None = None,
    mode: str = "append",
) -> DataFrame:
    """:func:`publish_catalog_reports` over the ``film_lines`` and ``tag_vocab`` tables of a folder."""
    return publish_catalog_reports(
        spark, tables.read_film_lines(spark, data_dir), vocabulary(spark, data_dir), dest_root,
        report_names, mode,
    )


def republish_from_folder(spark: SparkSession, data_dir: str, dest_root: str) -> None:
    """Replace the whole destination with a fresh run; rerun it after a stop."""
    records = catalog.complete_records(catalog.decode_catalog(tables.read_film_lines(spark, data_dir)))
    destination.republish_all(reports.tagged_reports(records, vocabulary(spark, data_dir)), dest_root)


def export_report_text(spark: SparkSession, data_dir: str, out_path: str, report: str = "actor") -> None:
    """Write one report as ``name<TAB>cnt`` lines under a new folder."""
    records = catalog.complete_records(catalog.decode_catalog(tables.read_film_lines(spark, data_dir)))
    lines = text.report_lines(reports.report(records, vocabulary(spark, data_dir), report))
    text.write_lines(lines, out_path)


def publish_numbered_report(spark: SparkSession, data_dir: str, table_path: str, report: str = "territory") -> None:
    """Write one report with a row number per label to its own numbered table."""
    destination.write_numbered_table(numbered_report(spark, data_dir, report), table_path)


def export_top_raters(spark: SparkSession, ratings_path: str, out_path: str, n: int = 5) -> DataFrame:
    """Rank the most active users of a file or folder of raw rating lines and write them.

    Lines ``uid<TAB>cnt`` in rank order, no header or quoting, into a new
    folder (an existing folder makes the write fail).  Returns the ranking.
    """
    from cinemetrics.operators.ratings import top_raters
    from cinemetrics.sources import read_ratings

    ranked = top_raters(read_ratings(spark, ratings_path), n)
    text.write_ranked_lines(ranked, out_path, "uid", "cnt")
    return ranked
