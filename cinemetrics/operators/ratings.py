"""Rating analyses: activity per user and movie, rankings, and distinct estimates.

Counts are map-side combined before the shuffle, so a user holding a large
share of all ratings becomes one partial row per task.  Per-user top-k uses a
``row_number`` window, which Spark plans with a group limit on both sides of
the shuffle: no more than k rows per user and task are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """``(uid, cnt)``: ratings per user; uid 0 (the default) included."""
    return ratings.groupBy("uid").agg(F.count(F.lit(1)).alias("cnt"))


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """``(movie, cnt)``: ratings per movie id, compared as exact text."""
    return ratings.groupBy("movie").agg(F.count(F.lit(1)).alias("cnt"))


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """``(rate, cnt)``: ratings per rating value (4 and 4.0 are one value)."""
    return ratings.groupBy("rate").agg(F.count(F.lit(1)).alias("cnt"))


def rater_activity_histogram(ratings: DataFrame) -> DataFrame:
    """``(ratings, users)``: how many users have each number of ratings."""
    per_user = user_rating_counts(ratings)
    return per_user.groupBy(F.col("cnt").alias("ratings")).agg(
        F.count(F.lit(1)).alias("users")
    )


def rank_users(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``min(n, users)`` users with the highest cnt; ties to the lower uid; rank 1..n."""
    top = counts.orderBy(F.col("cnt").desc(), F.col("uid").asc()).limit(n)
    w = Window.orderBy(F.col("cnt").desc(), F.col("uid").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_raters(ratings: DataFrame, n: int = 5) -> DataFrame:
    """``(uid, cnt, rank)``: the most active users over all input, globally ranked."""
    return rank_users(user_rating_counts(ratings), n)


def top_ratings_per_user(ratings: DataFrame, n: int = 5) -> DataFrame:
    """``(uid, rate)``: each user's ``min(n, count)`` highest rating values; equal values each take a slot."""
    w = Window.partitionBy("uid").orderBy(F.col("rate").desc())
    return (
        ratings.select("uid", "rate")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )


def distinct_rating_records(ratings: DataFrame) -> DataFrame:
    """Ratings with rows stored twice (same ``line_id``) kept once."""
    return ratings.distinct()


def frequent_raters(ratings: DataFrame, n: int = 5, tracked: int = 100_000) -> DataFrame:
    """``(uid, cnt)``: the ``n`` most active users, found without a count for every user.

    Each task sends a sketch of its most frequent users, of at most ``tracked`` entries.  The merged sketch
    names the candidates, whose ratings are then counted exactly.  A user outside the sketch's answer has
    few ratings, by a bound that the sketch guarantees.  Where that is not below the counts found, as when
    all users are about equally active, every user is counted after all.
    """
    candidates = 1000 + n
    rows, found = ratings.agg(
        F.count(F.lit(1)), F.expr(f"approx_top_k(uid, {candidates}, {max(tracked, candidates)})")
    ).first()
    error = 3.5 * rows / tracked
    missed = max(2 * error, found[-1]["count"] if len(found) == candidates else 0)
    counts = user_rating_counts(ratings)
    ranked = [F.col("cnt").desc(), F.col("uid").asc()]
    likely = counts.where(F.col("uid").isin([item["item"] for item in found])).orderBy(*ranked).limit(n)
    top = likely.collect() if len(found) >= n else []
    if top and top[-1].cnt > missed:
        return ratings.sparkSession.createDataFrame(top, likely.schema)
    return counts.orderBy(*ranked).limit(n)


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: estimated distinct uids and distinct movie texts.

    HyperLogLog sketches (``hll_sketch_agg``, 2^lg_k buckets; relative standard
    error about 1.04 / sqrt(2^lg_k), 0.4% at the default) are built per task and
    merged, so only one small sketch per task crosses the network.
    """
    return ratings.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).cast("double").alias("raters"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "movie"), lg_k)).cast("double").alias("movies"),
    )
