"""Operators over the rows already published to the destination tables.

Published rows accumulate: older runs are never removed and a retried insert
repeats a row exactly.  These operators reduce that history to the latest
value per label, remove exact repeats, describe the destination after an
append or an overwrite, and compare a fresh run with what is published.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinemetrics import schema

PUBLISHED_COLUMNS = ("report", "name", "cnt", "run_id", "written_at")

# Reference SQL (DuckDB, over a ``published_counts`` view) for the latest value
# per label; used to test :func:`published_latest`.  Times come out as UTC
# wall-clock timestamps.
LATEST_PUBLISHED_SQL = """
SELECT report, name, cnt, run_id, timezone('UTC', written_at) AS written_at
FROM (
  SELECT report, name, cnt, run_id, written_at,
         row_number() OVER (PARTITION BY report, name
                            ORDER BY written_at DESC, run_id DESC, cnt DESC) AS rn
  FROM published_counts
) AS ranked
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the published rows without exact repeats.
DISTINCT_PUBLISHED_SQL = """
SELECT DISTINCT report, name, cnt, run_id, timezone('UTC', written_at) AS written_at
FROM published_counts
"""


def published_latest(published: DataFrame) -> DataFrame:
    """The latest row per (report, name): latest written_at, then larger run_id, then larger cnt.

    ``max`` over a struct is an ordinary aggregate, so it is combined map-side
    and a label with many reruns never gathers its history in one task.
    """
    latest = published.groupBy("report", "name").agg(
        F.max(F.struct("written_at", "run_id", "cnt")).alias("_m")
    )
    return latest.select(
        "report", "name", F.col("_m.cnt").alias("cnt"), F.col("_m.run_id").alias("run_id"),
        F.col("_m.written_at").alias("written_at"),
    )


def published_dedup(published: DataFrame) -> DataFrame:
    """Published rows with exact repeats (all five columns equal) removed."""
    return published.select(*PUBLISHED_COLUMNS).distinct()


def report_append(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Destination content after appending ``fresh`` (report, name, cnt) rows; a multiset."""
    return published.select("report", "name", "cnt").unionByName(
        fresh.select("report", "name", "cnt")
    )


def report_overwrite(
    published: DataFrame, fresh: DataFrame, reports: Iterable[str] | None = None
) -> DataFrame:
    """Destination content after overwriting the chosen reports with ``fresh`` rows."""
    chosen = list(reports) if reports is not None else list(schema.CATALOG_REPORTS)
    kept = published.where(~F.col("report").isin(*chosen)).select("report", "name", "cnt")
    replaced = fresh.where(F.col("report").isin(*chosen)).select("report", "name", "cnt")
    return kept.unionByName(replaced)


def report_changes(fresh: DataFrame, latest: DataFrame) -> DataFrame:
    """Labels whose fresh value differs from the latest published one: added, removed or changed."""
    new = fresh.select("report", "name", F.col("cnt").alias("new_cnt"))
    old = latest.select("report", "name", F.col("cnt").alias("old_cnt"))
    joined = old.join(new, ["report", "name"], "full_outer")
    change = (
        F.when(F.col("old_cnt").isNull(), "added")
        .when(F.col("new_cnt").isNull(), "removed")
        .when(F.col("old_cnt") != F.col("new_cnt"), "changed")
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("report", "name", "old_cnt", "new_cnt", "change")
    )


# Reference SQL (DuckDB) for the label history; used to test :func:`label_history`.
LABEL_HISTORY_SQL = """
WITH per_run AS (
  SELECT report, name, run_id,
         max(written_at) AS written_at,
         arg_max(cnt, (written_at, cnt)) AS cnt
  FROM published_counts
  GROUP BY report, name, run_id
), flagged AS (
  SELECT *, CASE WHEN lag(cnt) OVER (PARTITION BY report, name ORDER BY written_at, run_id) <> cnt
                 THEN 1 ELSE 0 END AS changed
  FROM per_run
)
SELECT report, name, count(*) AS runs,
       timezone('UTC', min(written_at)) AS first_written_at,
       timezone('UTC', max(written_at)) AS last_written_at,
       arg_max(cnt, (written_at, run_id, cnt)) AS latest_cnt,
       CAST(sum(changed) AS BIGINT) AS changes
FROM flagged
GROUP BY report, name
"""


def label_history(published: DataFrame) -> DataFrame:
    """Per (report, name): runs that published it, first and last write, latest value, changes.

    Each run's value is its last write (latest written_at, then larger cnt);
    ``changes`` counts consecutive runs, in write order, whose values differ.
    Exact repeats are folded first by a map-side-combined aggregate, so the
    window only sees one row per label and run.
    """
    per_run = published.groupBy("report", "name", "run_id").agg(
        F.max(F.struct("written_at", "cnt")).alias("_m")
    ).select("report", "name", "run_id", F.col("_m.written_at").alias("written_at"), F.col("_m.cnt").alias("cnt"))
    w = Window.partitionBy("report", "name").orderBy("written_at", "run_id")
    flagged = per_run.withColumn(
        "_changed", F.coalesce((F.lag("cnt").over(w) != F.col("cnt")).cast("int"), F.lit(0))
    )
    out = flagged.groupBy("report", "name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.max(F.struct("written_at", "run_id", "cnt")).alias("_last"),
        F.sum("_changed").cast("bigint").alias("changes"),
    )
    return out.select(
        "report", "name", "runs", "first_written_at", "last_written_at",
        F.col("_last.cnt").alias("latest_cnt"), "changes",
    )
