"""Catalog jobs: decoding, quarantine, audits, derived tables and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics import schema
from cinemetrics.operators import current, films, listings, quality, reports
from cinemetrics.operators.positions import number_within
from cinemetrics.session import fresh_path
from cinemetrics.sources import catalog, tables
from cinemetrics.sources.vocabulary import Vocabulary


def decoded_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.decode_catalog(tables.read_film_lines(spark, data_dir))


def complete_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.complete_records(decoded_catalog(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """The tag vocabulary of a data folder, loaded once per session and file version."""
    path = tables.table_path(data_dir, "tag_vocab")
    key = (spark.sparkContext.applicationId, path, _modified(spark, path))
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = Vocabulary.from_table(tables.read_tag_vocab(spark, data_dir))
    return _VOCABULARIES[key]


_VOCABULARIES: dict[tuple, Vocabulary] = {}


def _modified(spark: SparkSession, path: str) -> int:
    """Latest modification time under ``path`` (a file or a folder of part files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return status.getModificationTime()
    return max([s.getModificationTime() for s in fs.listStatus(hpath)] + [status.getModificationTime()])


# The reports whose labels are matched with the vocabulary; the others don't read it.
_MATCHED = ("release_time", "type", "feature", "release_time_show", "type_show", "feature_show")


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tags = vocabulary(spark, data_dir) if name in _MATCHED else Vocabulary.default()
    return reports.report(complete_catalog(spark, data_dir), tags, name)


# The eleven published reports.
def actor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per actor (table ``actor``)."""
    return _report(spark, data_dir, "actor")


def director_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per director; each co-director gets a full credit (table ``director``)."""
    return _report(spark, data_dir, "director")


def territory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per territory, the first tag (table ``territory``)."""
    return _report(spark, data_dir, "territory")


def release_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per release year, the second tag (table ``release_time``)."""
    return _report(spark, data_dir, "release_time")


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tag occurrences (table ``type``)."""
    return _report(spark, data_dir, "type")


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per feature, the last tag (table ``feature``)."""
    return _report(spark, data_dir, "feature")


def runtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per running-time bucket (table ``on_line_time``)."""
    return _report(spark, data_dir, "on_line_time")


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per score text (table ``user_rate``)."""
    return _report(spark, data_dir, "user_rate")


def territory_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per territory (table ``territory_show``)."""
    return _report(spark, data_dir, "territory_show")


def genre_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per genre tag (table ``type_show``)."""
    return _report(spark, data_dir, "type_show")


def score_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per score text (table ``user_rate_show``)."""
    return _report(spark, data_dir, "user_rate_show")


# Further popularity breakdowns.
def actor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity of the films credited to each actor."""
    return _report(spark, data_dir, "actor_show")


def director_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity of the films credited to each director."""
    return _report(spark, data_dir, "director_show")


def release_year_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per release-year label."""
    return _report(spark, data_dir, "release_time_show")


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per feature label."""
    return _report(spark, data_dir, "feature_show")


def runtime_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean popularity per running-time bucket."""
    return _report(spark, data_dir, "on_line_time_show")


# All reports together.
def tagged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven reports from one scan and one shuffle, tagged with their table."""
    return reports.tagged_reports(complete_catalog(spark, data_dir), vocabulary(spark, data_dir))


def tagged_reports_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven reports counting each distinct line text once.

    Lines are decoded where they are read; the de-duplication then shuffles a
    SHA-256 of each line's text plus only the six fields the reports read, so
    long descriptions never cross the network.
    """
    lines = tables.read_film_lines(spark, data_dir).withColumn("_h", F.sha2("line", 256))
    records = catalog.complete_records(catalog.decode_catalog(lines))
    needed = ["stars", "director", "tags", "play_time", "score", "hot"]
    distinct = records.select("_h", *needed).distinct()
    return reports.tagged_reports(distinct, vocabulary(spark, data_dir))


def sorted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports with each label's 1-based position in UTF-8 byte order within its report."""
    return number_within(tagged_reports(spark, data_dir), ["report"], ["name"], "pos")


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actors with the most credits."""
    return reports.top_labels(actor_report(spark, data_dir), 10)


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directors with the most credits."""
    return reports.top_labels(director_report(spark, data_dir), 10)


def approx_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct labels in each of the eleven reports."""
    rows = reports.contributions(
        complete_catalog(spark, data_dir), list(schema.CATALOG_REPORTS), vocabulary(spark, data_dir)
    )
    return reports.approx_distinct_labels(rows)


def report_text_lines(spark: SparkSession, data_dir: str, report: str = "actor") -> DataFrame:
    """One report as ``name<TAB>cnt`` text lines, labels unquoted and untrimmed."""
    from cinemetrics.sinks.text import report_lines

    return report_lines(_report(spark, data_dir, report))


# Decoding, quarantine and audit.
def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted catalog line as its twelve text fields, with a completeness flag."""
    return catalog.catalog_records(decoded_catalog(spark, data_dir))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines the reports cannot use, with raw text and reason."""
    return catalog.catalog_rejects(decoded_catalog(spark, data_dir))


def catalog_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed catalog file: blank, undecodable, incomplete and complete lines."""
    return catalog.catalog_load_audit(decoded_catalog(spark, data_dir))


def repeated_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted line texts landed more than once, with copies and distinct files."""
    return catalog.repeated_lines(decoded_catalog(spark, data_dir))


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per actor or director credit of every complete record."""
    return films.film_credits(complete_catalog(spark, data_dir))


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre tag occurrence of every complete record."""
    return films.film_genres(complete_catalog(spark, data_dir), vocabulary(spark, data_dir))


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived labels and numeric popularity of every complete record."""
    return films.film_attributes(complete_catalog(spark, data_dir), vocabulary(spark, data_dir))


def numbered_report(spark: SparkSession, data_dir: str, report: str = "territory") -> DataFrame:
    """One report with ``index`` numbering its labels 1..n in UTF-8 byte order."""
    r = _report(spark, data_dir, report)
    numbered = number_within(r, [], ["name"], "index")
    return numbered.select("name", F.col("cnt").alias("count"), "index")


def catalog_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed catalog file: rows, line numbers, deliveries and landing times."""
    return quality.file_deliveries(tables.read_film_lines(spark, data_dir))


def catalog_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog line slots whose text changed between deliveries of the same file."""
    return quality.line_versions(tables.read_film_lines(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors who appear together, with the number of films; each film counts once, by its current record."""
    return films.costar_pairs(newest_films(spark, data_dir))


def newest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every film."""
    return current.newest_films(current.film_versions(tables.read_film_lines(spark, data_dir)))


def same_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id for all listings of a film that the catalog holds under several addresses."""
    return listings.same_films(newest_films(spark, data_dir))


def film_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the search index of the catalog to ``path``, by default in the work folder, and read it."""
    path = path or fresh_path(spark, "film-index")
    listings.write_index(listings.search_index(newest_films(spark, data_dir)), path)
    return spark.read.parquet(path)
