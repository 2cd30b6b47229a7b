"""Jobs over the published destination rows, alone or against a fresh run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import published as ops
from cinemetrics.plans.catalog_jobs import tagged_reports
from cinemetrics.sources import tables


def published_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published value of every report label."""
    return ops.published_latest(tables.read_published(spark, data_dir))


def published_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows with exact repeats from retried inserts removed."""
    return ops.published_dedup(tables.read_published(spark, data_dir))


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination content after appending a fresh run of all reports."""
    return ops.report_append(tables.read_published(spark, data_dir), tagged_reports(spark, data_dir))


def report_overwrite(
    spark: SparkSession, data_dir: str, reports: Iterable[str] | None = None
) -> DataFrame:
    """Destination content after overwriting the chosen reports (default all)."""
    return ops.report_overwrite(
        tables.read_published(spark, data_dir), tagged_reports(spark, data_dir), reports
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose fresh value differs from the latest published one."""
    latest = ops.published_latest(tables.read_published(spark, data_dir))
    return ops.report_changes(tagged_reports(spark, data_dir), latest)


def published_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report label: runs, first and last write, latest value and value changes."""
    return ops.label_history(tables.read_published(spark, data_dir))
