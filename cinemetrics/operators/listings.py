"""The film catalog as a whole: listings of the same film, and an index to search it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions.text import tokens
from cinemetrics.session import materialize

#: Fields that a search looks at.
SEARCHED = ("name", "alias", "director", "stars", "tags", "short_desc", "description")
#: A run of Han characters, or of other letters, digits and marks.
RUN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]][\p{L}\p{Nd}\p{M}&&[^\p{IsHan}]]*"
#: How soon more occurrences stop adding weight, and how far long films are held back.
SATURATION, LENGTH = 1.2, 0.75
#: Rows of an index that one task sorts, and the most films with a term whose rows may all meet in one task.
ROWS, FILMS = 500_000, 100_000


def same_films(films: DataFrame) -> DataFrame:
    """``(play_url, film_id, listings)``: all listings of a film get its smallest ``play_url``.

    Listings are of one film when they share a director and their titles differ in case, white space and
    punctuation at most; this carries over from listing to listing.
    """
    title = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{M}\p{N}]", "")
    directors = F.array_remove(F.array_distinct(F.transform(tokens("director"), lambda x: F.trim(x))), "")
    named = films.select("play_url", title.alias("title"), F.explode(directors).alias("director"))
    credits = materialize(named.where(F.col("title").rlike(r"[\p{L}\p{N}]")), "credits")
    # A title and director with one listing link nothing.
    groups = credits.groupBy("title", "director").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    credits = materialize(credits.join(groups, ["title", "director"]), "credits")
    found = credits.select("play_url", F.col("play_url").alias("film_id")).distinct()
    while True:
        least = credits.join(found, "play_url").groupBy("title", "director").agg(F.min("film_id").alias("near"))
        near = credits.join(least, ["title", "director"]).groupBy("play_url").agg(F.min("near").alias("near"))
        # The listing found may itself have found a smaller one, which shortens long chains.
        further = found.select(F.col("play_url").alias("near"), F.col("film_id").alias("further"))
        now = near.join(further, "near").select("play_url", F.least("near", "further").alias("now"))
        now = materialize(now.join(found, "play_url"), "listings")
        found = now.select("play_url", F.col("now").alias("film_id"))
        if now.where("now <> film_id").isEmpty():
            break
    sizes = found.groupBy("film_id").agg(F.count(F.lit(1)).alias("listings"))
    grouped = films.select("play_url").join(found, "play_url", "left").join(sizes, "film_id", "left")
    return grouped.select("play_url", F.coalesce("film_id", "play_url").alias("film_id"), F.coalesce("listings", F.lit(1)).cast("long").alias("listings"))


def film_terms(films: DataFrame) -> DataFrame:
    """``play_url, terms``: neighbouring Han characters in pairs, one without neighbours alone, and other words."""
    runs = F.regexp_extract_all(F.lower(F.concat_ws("\n", *SEARCHED)), F.lit(RUN), F.lit(0))
    pairs = "transform(sequence(1, length(x) - 1), i -> substring(x, i, 2))"
    terms = f"flatten(transform(runs, x -> IF(length(x) > 1 AND x RLIKE '^\\\\p{{IsHan}}', {pairs}, array(x))))"
    return films.select("play_url", runs.alias("runs")).select("play_url", F.expr(terms).alias("terms"))


def term_counts(listed: DataFrame) -> DataFrame:
    """``play_url, length, held``: the different terms of each film, and how often each occurs in it."""
    ordered = listed.select("play_url", F.size("terms").alias("length"), F.sort_array("terms").alias("terms"))
    first = "filter(sequence(1, length), i -> i = 1 OR terms[i - 1] <> terms[i - 2])"
    ordered = ordered.withColumn("first", F.expr(f"IF(length > 0, {first}, CAST(array() AS ARRAY<INT>))"))
    held = "transform(first, (i, k) -> struct(terms[i - 1] AS term, CAST(coalesce(get(first, k + 1), length + 1) - i AS BIGINT) AS occurrences))"
    return ordered.select("play_url", "length", F.expr(held).alias("held"))


def search_index(films: DataFrame) -> DataFrame:
    """``(term, play_url, occurrences, weight)``: which films hold a term, and how much it says about each (BM25).

    ``films`` has one record per film.  Very common terms are few, so their numbers of films go to every task;
    the rows of the others meet theirs in as many tasks as there are rows for.
    """
    listed = materialize(term_counts(film_terms(films)), "terms")
    count, mean, rows = listed.agg(F.count(F.lit(1)), F.avg("length"), F.sum(F.size("held"))).first()
    held = listed.select("play_url", "length", F.inline("held"))
    films_with = materialize(held.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "films-with")
    many = F.col("n") > max(FILMS, (rows or 0) // FILMS)
    common, parts = F.broadcast(films_with.where(many)), 1 + (rows or 0) // ROWS
    rare = held.join(common, "term", "left_anti").repartition(parts, "term").join(films_with.where(~many).repartition(parts, "term"), "term")
    rarity = F.log(1 + (F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    restraint = SATURATION * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + restraint)
    weighed = held.join(common, "term").unionByName(rare)
    return materialize(weighed.select("term", "play_url", "occurrences", weight.alias("weight")), "index")


def write_index(index: DataFrame, path: str) -> None:
    """Write a search index in order of its terms, so that a look-up of one reads a small part of one file."""
    parts = 1 + index.count() // ROWS
    index.repartitionByRange(parts, "term", "play_url").sortWithinPartitions("term", "play_url").write.parquet(path)
