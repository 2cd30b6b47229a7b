"""Locate and read the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_lines")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_counts")


def read_tag_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_vocab")
