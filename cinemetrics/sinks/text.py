"""Tab-separated text export of a report or ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_lines(report: DataFrame, key: str = "name", value: str = "cnt") -> DataFrame:
    """``line`` = key, a tab, and the value in decimal; no quoting or trimming."""
    return report.select(
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write text lines under a new folder; fails if the folder already exists."""
    lines.write.mode("errorifexists").text(path)


def write_ranked_lines(ranked: DataFrame, path: str, key: str, value: str) -> None:
    """Write a small ranking (with ``rank``) as key TAB value lines in rank order, one file."""
    lines = ranked.orderBy("rank").select(
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("line")
    )
    # A ranking holds at most n rows, so a single output file keeps the order.
    lines.coalesce(1).write.mode("errorifexists").text(path)
