"""Landed-lines tables built from literal text lines, for tests."""

from __future__ import annotations


def lines_df(spark, lines, src_file="f1.jsonl"):
    """A landed-lines table built from literal text lines."""
    import datetime

    rows = [
        (i + 1, src_file, i + 1, datetime.datetime(2025, 1, 1, 0, 0, i % 60), line)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "line_id BIGINT, src_file STRING, line_no INT, loaded_at TIMESTAMP, line STRING"
    )
