"""Per-record derivations over complete film records.

Each derived column is a plain expression over one record, so they all fuse
into the scan's code-generated stage; no shuffle happens until a report
groups by label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions.jsonline import sql_str
from cinemetrics.functions.text import in_list_sql, popularity_sql, runtime_bucket_sql, tokens_sql
from cinemetrics.sources.vocabulary import Vocabulary


def territory_sql(t: str, vocab: Vocabulary) -> str:
    """First tag, unvalidated; the fallback label when it is empty; NULL when there are no tags."""
    return (
        f"CASE WHEN size({t}) > 0 THEN"
        f" IF(get({t}, 0) = '', {sql_str(vocab.other)}, get({t}, 0)) END"
    )


def with_release_year(tagged: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``release_year``: the second of at least three tags ``_t`` when it is a known year; else the fallback."""
    return _with_known(tagged, "get(_t, 1)", vocab, "year", "release_year")


def with_feature(tagged: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``feature``: the last of at least three tags ``_t`` when it is a known feature; else the fallback."""
    return _with_known(tagged, "get(_t, size(_t) - 1)", vocab, "feature", "feature")


def _with_known(tagged: DataFrame, place: str, vocab: Vocabulary, kind: str, name: str) -> DataFrame:
    tag = F.expr(f"IF(size(_t) > 2, {place}, NULL)")
    return vocab.marked(tagged, tag, kind, "_is").withColumn(name, F.when(F.col("_is"), tag).otherwise(vocab.other)).drop("_is")


def genres_sql(t: str, vocab: Vocabulary) -> str:
    """The tags, at any position, that are known genres; repeats kept.  All tags, if the vocabulary is a table."""
    return t if vocab.table is not None else f"filter({t}, x -> x IN ({in_list_sql(vocab.genres)}))"


def with_attributes(records: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add the tag list, derived labels and numeric popularity to complete film records."""
    staged = records.withColumn("_t", F.expr(tokens_sql("tags")))
    return with_feature(with_release_year(staged, vocab), vocab).select(
        "*",
        F.expr(territory_sql("_t", vocab)).alias("territory"),
        F.expr(runtime_bucket_sql("play_time")).alias("runtime_bucket"),
        F.expr(popularity_sql("hot")).alias("popularity"),
    )


def film_attributes(records: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per complete record with its territory, year, feature, runtime bucket, score and popularity."""
    return with_attributes(records, vocab).select(
        "line_id", "territory", "release_year", "feature", "runtime_bucket", "score", "popularity"
    )


def film_credits(records: DataFrame) -> DataFrame:
    """One row per actor (role ``star``) or director credit, with its 1-based list position."""

    def credits(col: str, role: str) -> str:
        return (
            f"transform({tokens_sql(col)}, (x, i) ->"
            f" named_struct('role', '{role}', 'position', i + 1, 'name', x))"
        )

    return records.select(
        "line_id", F.expr(f"inline(concat({credits('stars', 'star')}, {credits('director', 'director')}))")
    )


def film_genres(records: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per genre tag occurrence, with its 1-based position among the tags."""
    tagged = f"transform({tokens_sql('tags')}, (x, i) -> named_struct('position', i + 1, 'genre', x))"
    rows = records.select("line_id", F.expr(f"inline({tagged})"))
    return vocab.marked(rows, F.col("genre"), "genre", "_is").where("_is").select("line_id", "position", "genre")


#: Names of a cast that are paired with as many others at a time.
CAST_BLOCK = 100


def costar_pairs(records: DataFrame) -> DataFrame:
    """``(star_a, star_b, films)``: names that share a cast, the smaller in UTF-8 bytes first, and in how many films.

    A name listed twice counts once.  A long cast is cut into blocks of names, and every two blocks are paired
    by themselves, so that one film with thousands of names is the work of many tasks.
    """
    names = F.array_sort(F.array_distinct(F.expr(tokens_sql("stars"))))
    casts = records.select(F.xxhash64(*records.columns).alias("film"), names.alias("names")).where(F.size("names") > 1)
    last = F.floor((F.size("names") - 1) / CAST_BLOCK).cast("int")
    firsts = casts.select("film", "names", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = firsts.select("film", "names", "i", F.explode(F.sequence("i", "last")).alias("j"))

    def block(k: str):
        return F.slice("names", F.col(k) * CAST_BLOCK + 1, F.lit(CAST_BLOCK)).alias(f"names_{k}")

    dealt = blocks.select("film", "i", "j", block("i"), block("j")).repartition("film", "i", "j")
    pair = "transform(filter(names_j, b -> b > a), b -> named_struct('star_a', a, 'star_b', b))"
    pairs = dealt.select(F.expr(f"inline(flatten(transform(names_i, a -> {pair})))"))
    return pairs.groupBy("star_a", "star_b").agg(F.count(F.lit(1)).alias("films"))
