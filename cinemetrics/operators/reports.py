"""The catalog reports, computed from one scan and one shuffle.

Every report is a set of (label, value) contributions per film record:

* count reports (actor, director, territory, ...) count contributions per label;
* mean reports (territory_show, ...) take the exact integer mean, truncated
  toward zero, of the record popularity per label.

All requested reports are built together: each record emits an array of
``(report, name, value)`` structs, ``inline`` turns it into rows, and a single
``groupBy(report, name)`` produces every report.  The aggregation is split into
a map-side partial step and a final step, so a hot label (the fallback label,
or the empty actor) is collapsed to one row per task before the shuffle.
Sums use DECIMAL(38, 0), so means never overflow.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinemetrics import schema
from cinemetrics.functions.jsonline import sql_str
from cinemetrics.functions.text import tokens_sql
from cinemetrics.operators import films
from cinemetrics.sources.vocabulary import Vocabulary


def _labels_sql(source: str, vocab: Vocabulary) -> str:
    """SQL array of the label values a record contributes for one label source."""
    if source in ("stars", "director"):
        return tokens_sql(source)
    if source == "genre":
        return films.genres_sql("_t", vocab)
    return f"array({source})"


def contributions(
    records: DataFrame, reports: Sequence[str], vocab: Vocabulary
) -> DataFrame:
    """One row ``(report, name, value)`` per label contribution of every complete record.

    ``value`` is the record popularity for mean reports (records with no
    numeric popularity contribute nothing there) and NULL for count reports.
    Labels that a report leaves out (NULL) are dropped.
    """
    derived = films.with_attributes(records, vocab)
    pieces = []
    for report in reports:
        source, measure = schema.ALL_REPORTS[report]
        value = "popularity" if measure == "mean" else "CAST(NULL AS BIGINT)"
        piece = (
            f"transform({_labels_sql(source, vocab)}, x ->"
            f" named_struct('report', {sql_str(report)}, 'name', x, 'value', {value}))"
        )
        if measure == "mean":
            piece = f"IF(popularity IS NULL, CAST(array() AS {PIECE_TYPE}), {piece})"
        pieces.append(piece)
    rows = derived.select(F.expr(f"inline(concat({', '.join(pieces)}))"))
    by_genre = [r for r in reports if schema.ALL_REPORTS[r][0] == "genre"]
    if vocab.table is not None and by_genre:
        of_genre = F.col("report").isin(by_genre)
        rows = vocab.marked(rows, F.when(of_genre, F.col("name")), "genre", "_is").where(F.col("_is") | ~of_genre).drop("_is")
    return rows.where(F.col("name").isNotNull())


PIECE_TYPE = "ARRAY<STRUCT<report: STRING, name: STRING, value: BIGINT>>"


def aggregate_contributions(rows: DataFrame) -> DataFrame:
    """``(report, name, cnt)``: counts for count reports, truncated means for mean reports."""
    return finished(
        rows.groupBy("report", "name").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("s")
        )
    )


def finished(totals: DataFrame) -> DataFrame:
    """``(report, name, cnt)`` of the count ``n`` and sum ``s`` of each label's values."""
    mean_reports = [r for r, (_, m) in schema.ALL_REPORTS.items() if m == "mean"]
    cnt = F.when(F.col("report").isin(*mean_reports), F.expr("s div n")).otherwise(F.col("n"))
    return totals.select("report", "name", cnt.cast("bigint").alias("cnt"))


def tagged_reports(
    records: DataFrame, vocab: Vocabulary, reports: Iterable[str] | None = None
) -> DataFrame:
    """All requested reports in one result, each row tagged with its destination table."""
    names = list(reports) if reports is not None else list(schema.CATALOG_REPORTS)
    unknown = [r for r in names if r not in schema.ALL_REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    return aggregate_contributions(contributions(records, names, vocab))


def report(records: DataFrame, vocab: Vocabulary, name: str) -> DataFrame:
    """One report as ``(name, cnt)``."""
    return tagged_reports(records, vocab, [name]).select("name", "cnt")


def sort_report(report_df: DataFrame) -> DataFrame:
    """A report ordered by its bare label, in UTF-8 byte order."""
    return report_df.orderBy(F.col("name").asc())


def top_labels(report_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``min(n, labels)`` rows with the highest cnt; ties to the smaller name (UTF-8 bytes).

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: each task keeps
    its own top n and only those cross to the final merge.
    """
    top = report_df.orderBy(F.col("cnt").desc(), F.col("name").asc()).limit(n)
    w = Window.orderBy(F.col("cnt").desc(), F.col("name").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_distinct_labels(rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct labels per report, from contribution rows.

    One mergeable HyperLogLog sketch per report and task crosses the shuffle,
    however many rows a label has.  Sketches skip empty text, so each label gets a
    character in front.
    """
    return rows.groupBy("report").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "name"), lg_k)).cast("double").alias("labels")
    )
