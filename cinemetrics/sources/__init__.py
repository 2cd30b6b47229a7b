"""Readers for landed tables and decoders for catalog and rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Complete film records from a file or folder of raw JSON-lines catalog text."""
    from cinemetrics.sources import catalog
    from cinemetrics.sources.text_files import read_landed_text

    return catalog.complete_records(catalog.decode_catalog(read_landed_text(spark, path)))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Valid ratings from a file or folder of raw JSON-lines rating text."""
    from cinemetrics.sources import ratings
    from cinemetrics.sources.text_files import read_landed_text

    return ratings.rating_records(ratings.decode_ratings(read_landed_text(spark, path)))
