"""Table-level operators for composing catalog and rating jobs.

Each function takes and returns DataFrames and is built from the same
expressions as the ready-made jobs in :mod:`cinemetrics.plans`, so a custom
job planned from them is optimized and distributed the same way.

Sources and quarantine: :func:`read_catalog`, :func:`read_ratings`,
:func:`split_malformed`, :func:`keep_complete`.  Row expansion and
projections: :func:`explode_list`, :func:`keep_genres`, :func:`with_territory`,
:func:`with_release_year`, :func:`with_feature`, :func:`with_runtime_bucket`,
:func:`with_popularity`.  Aggregates and reports: :func:`count_by`,
:func:`integer_mean_by`, the per-report functions (:func:`actor_counts` ...),
:func:`tagged_reports`, :func:`sort_report`.  Ratings: :func:`user_rating_counts`,
:func:`top_raters`, :func:`top_ratings_per_user`.  Sinks: :func:`write_jdbc`,
:func:`publish_reports`, :func:`write_tsv`, :func:`write_numbered_table`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions.text import popularity_sql, runtime_bucket_sql, tokens_sql
from cinemetrics.operators import films
from cinemetrics.operators import reports as _reports
from cinemetrics.operators.aggregates import count_by, integer_mean_by
from cinemetrics.operators.ratings import top_raters, top_ratings_per_user, user_rating_counts
from cinemetrics.operators.reports import sort_report
from cinemetrics.schema import CATALOG_FIELDS
from cinemetrics.sinks.jdbc import write_numbered_jdbc as write_numbered_table_jdbc
from cinemetrics.sinks.jdbc import write_report_jdbc as write_jdbc
from cinemetrics.sinks.tables import publish_reports, write_numbered_table
from cinemetrics.sinks.text import report_lines
from cinemetrics.sources import read_catalog, read_ratings
from cinemetrics.sources.vocabulary import Vocabulary

__all__ = [
    "read_catalog", "read_ratings", "split_malformed", "keep_complete", "explode_list",
    "keep_genres", "with_territory", "with_release_year", "with_feature", "with_runtime_bucket",
    "with_popularity", "count_by", "integer_mean_by", "tagged_reports", "sort_report",
    "actor_counts", "director_counts", "territory_counts", "release_year_counts", "genre_counts",
    "feature_counts", "runtime_counts", "score_counts", "territory_popularity",
    "genre_popularity", "score_popularity", "user_rating_counts", "top_raters",
    "top_ratings_per_user", "write_jdbc", "publish_reports", "write_tsv", "write_numbered_table",
    "write_numbered_table_jdbc",
]


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded lines into (accepted, rejects with raw line and reason)."""
    good_status = ("complete", "incomplete", "valid")
    good = decoded.where(F.col("status").isin(*good_status))
    rejects = decoded.where(~F.col("status").isin(*good_status)).select(
        "line_id", "src_file", "line_no", "line", F.col("status").alias("reason")
    )
    return good, rejects


def keep_complete(df: DataFrame, required: Sequence[str] = CATALOG_FIELDS) -> DataFrame:
    """Drop a row if any required field is missing or null; empty strings pass."""
    return df.dropna(subset=list(required))


def explode_list(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """One row per list token of ``col`` (no trimming or de-duplication; trailing separators dropped)."""
    return df.withColumn(out or col, F.explode(F.expr(tokens_sql(f"`{col}`", sep))))


def keep_genres(tokens: DataFrame, col: str, vocab: Vocabulary | None = None) -> DataFrame:
    """Keep rows whose token in ``col`` is a known genre, at any position; no fallback."""
    v = vocab or Vocabulary.default()
    return v.marked(tokens, F.col(col), "genre", "_is").where("_is").drop("_is")


def _with_tags(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", F.expr(tokens_sql("tags")))


def with_territory(df: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Add ``territory``: the first tag, the fallback label when empty, NULL without tags."""
    v = vocab or Vocabulary.default()
    return _with_tags(df).withColumn("territory", F.expr(films.territory_sql("_t", v))).drop("_t")


def with_release_year(df: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Add ``release_year``: the second of at least three tags when it is a known year, else the fallback."""
    return films.with_release_year(_with_tags(df), vocab or Vocabulary.default()).drop("_t")


def with_feature(df: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Add ``feature``: the last of at least three tags when it is a known feature, else the fallback."""
    return films.with_feature(_with_tags(df), vocab or Vocabulary.default()).drop("_t")


def with_runtime_bucket(df: DataFrame) -> DataFrame:
    """Add ``runtime_bucket``: the first two colon parts of ``play_time``, NULL with fewer."""
    return df.withColumn("runtime_bucket", F.expr(runtime_bucket_sql("play_time")))


def with_popularity(df: DataFrame) -> DataFrame:
    """Add ``popularity``: ``hot`` as a BIGINT (万 = 10^4, 亿 = 10^8), truncated; NULL when malformed."""
    return df.withColumn("popularity", F.expr(popularity_sql("hot")))


def tagged_reports(catalog: DataFrame, vocab: Vocabulary | None = None, reports=None) -> DataFrame:
    """All requested reports from one scan and one shuffle, tagged with their table."""
    return _reports.tagged_reports(catalog, vocab or Vocabulary.default(), reports)


def _one(name: str):
    def report(catalog: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
        return _reports.report(catalog, vocab or Vocabulary.default(), name)

    report.__name__ = name
    report.__doc__ = f"The ``{name}`` report of complete film records as ``(name, cnt)``."
    return report


actor_counts = _one("actor")
director_counts = _one("director")
territory_counts = _one("territory")
release_year_counts = _one("release_time")
genre_counts = _one("type")
feature_counts = _one("feature")
runtime_counts = _one("on_line_time")
score_counts = _one("user_rate")
territory_popularity = _one("territory_show")
genre_popularity = _one("type_show")
score_popularity = _one("user_rate_show")


def write_tsv(report: DataFrame, path: str, key: str = "name", value: str = "cnt") -> None:
    """Write ``key<TAB>value`` lines with no header or quoting; fails if ``path`` exists."""
    report_lines(report, key, value).write.mode("errorifexists").text(path)
