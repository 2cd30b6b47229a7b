"""Input tables of the text operators, and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, where it survives lost executors."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
