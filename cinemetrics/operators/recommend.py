"""Movies to recommend: a model of every user's taste, tested on ratings that it has not learned from.

A rate is predicted as the mean, plus how far the user and the movie usually are from it, plus the product of
their factors (alternating least squares).  Users and movies with few ratings stay close to the mean.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinemetrics.operators.positions import number_within
from cinemetrics.session import materialize

#: Ratings at the mean that every user and movie is taken to have besides its own.
PRIOR = 25
#: Size of the factors, how strongly they are held back, and the part of their product that counts.
RANK, RESTRAINT, PART = 8, 0.25, 0.5
#: Users and movies whose predictions one task computes at a time.
USERS, MOVIES = 8192, 4096
#: How many times as many movies are searched for the users that are not done.
FURTHER = 16
#: Users are searched together when their tastes are about as far from the usual one: by steps of a tenth, from a least distance.
STEP, NEAREST = 1.1, 0.01
FOUND = "uid int, movie_no int, predicted double"


def latest_held_out(current: DataFrame) -> DataFrame:
    """The latest rating of every user with two or more: the greatest time (none is earliest), then line id."""
    latest = F.max(F.struct("rated_at", "line_id", "movie", "rate")).alias("last")
    users = current.groupBy("uid").agg(latest, F.count(F.lit(1)).alias("n"))
    return users.where("n >= 2").select("uid", "last.movie", "last.rate")


def shrunk(value: Column) -> Column:
    return F.sum(value) / (F.count(value) + PRIOR)


def taste(learned: DataFrame, uids: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A vector for each user and each movie; their inner product is the predicted rate.

    ``learned`` has ``uid, movie_no, rate``; the others list all users and movies, also those without ratings.
    """
    mean = learned.agg(F.avg("rate")).first()[0] or 0.0
    of_movie = learned.groupBy("movie_no").agg(shrunk(F.col("rate") - mean).alias("above"))
    left = learned.join(of_movie, "movie_no").withColumn("left", F.col("rate") - mean - F.col("above"))
    of_user = left.groupBy("uid").agg(shrunk(F.col("left")).alias("beyond"))
    left = materialize(left.join(of_user, "uid").select("uid", "movie_no", (F.col("left") - F.col("beyond")).alias("left")), "taste")
    none = F.array_repeat(F.lit(0.0), RANK)
    if left.isEmpty():
        users, items = (learned.sparkSession.createDataFrame([], "id int, features array<float>") for _ in range(2))
    else:
        model = ALS(rank=RANK, regParam=RESTRAINT, maxIter=8, seed=1, userCol="uid", itemCol="movie_no", ratingCol="left").fit(left)
        users, items = model.userFactors, model.itemFactors

    def vectors(ids: DataFrame, column: str, offsets: DataFrame, factors: DataFrame, first: list[Column], part: float) -> DataFrame:
        factors = factors.select(F.col("id").alias(column), F.transform("features", lambda x: x.cast("double") * part).alias("factors"))
        joined = ids.join(offsets, column, "left").join(factors, column, "left")
        return joined.select(*ids.columns, F.concat(F.array(*first), F.coalesce("factors", none)).alias("vector"))

    one = F.lit(1.0)
    return (
        vectors(uids, "uid", of_user, users, [one, F.coalesce("beyond", F.lit(0.0))], PART),
        vectors(movies, "movie_no", of_movie, items, [F.coalesce("above", F.lit(0.0)) + mean, one], 1.0),
    )


def best_unrated(n: int):
    """Best ``n`` unrated movies of one block for each user of another."""

    def searched(users: pa.Table, movies: pa.Table) -> pa.Table:
        known = users.filter(pa.compute.is_valid(users["vector"])).sort_by("uid")
        if not len(known) or not len(movies):
            return pa.table({"uid": pa.array([], pa.int32()), "movie_no": pa.array([], pa.int32()), "predicted": pa.array([], pa.float64())})
        uids, numbers = known["uid"].to_numpy(), np.sort(movies["movie_no"].to_numpy())
        movies = movies.sort_by("movie_no")
        tastes, traits = (np.stack(t["vector"].to_numpy()) for t in (known, movies))
        rated = users.filter(pa.compute.is_null(users["vector"])).sort_by("uid")
        rated = rated.filter(pa.array(np.isin(rated["movie_no"].to_numpy(), numbers)))
        row, column = np.searchsorted(uids, rated["uid"].to_numpy()), np.searchsorted(numbers, rated["movie_no"].to_numpy())
        found = []
        for at in range(0, len(uids), 512):
            predicted = tastes[at : at + 512] @ traits.T
            first, last = np.searchsorted(row, [at, at + 512])
            predicted[row[first:last] - at, column[first:last]] = -np.inf
            best = np.argpartition(-predicted, min(n, len(numbers)) - 1, axis=1)[:, :n]
            value = np.take_along_axis(predicted, best, axis=1)
            user, place = np.nonzero(np.isfinite(value))
            found.append((uids[at + user], numbers[best[user, place]], value[user, place]))
        return pa.table(dict(zip(("uid", "movie_no", "predicted"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return searched


def product(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def usual(vectors: DataFrame) -> Column:
    """The mean of all vectors."""
    size = len(vectors.first().vector)
    return F.array(*map(F.lit, vectors.agg(*[F.avg(F.col("vector")[i]) for i in range(size)]).first()))


def best_movies(tastes: DataFrame, traits: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """``(uid, movie_no, predicted, position)``: the ``n`` unrated movies with the highest predicted rates of every user.

    A prediction is at most that of the usual taste, plus how far the user's taste is from it times how far the
    movie's traits are from the usual ones.  Movies with a high bound are searched first.  A user is done when no
    bound of the other movies exceeds the ``n``-th best rate found; the rest go on with more movies, and with all in
    the end.  So the result is exact, while most users meet few movies.
    """
    count, most = traits.count(), MOVIES
    if not count or tastes.isEmpty():
        return tastes.sparkSession.createDataFrame([], f"{FOUND}, position int")
    taste, trait = usual(tastes), usual(traits)
    apart = F.zip_with("vector", taste, lambda x, y: x - y)
    step = F.ceil(F.log(F.greatest(F.sqrt(product(apart, apart)), F.lit(NEAREST))) / math.log(STEP) + 1e-6).cast("int")
    left = materialize(tastes.select("uid", "vector", product("vector", trait).alias("level"), step.alias("step")), "left")
    movies = traits.select("movie_no", "vector", F.zip_with("vector", trait, lambda x, y: x - y).alias("apart"))
    movies = movies.select("movie_no", "vector", product("apart", taste).alias("above"), F.sqrt(product("apart", "apart")).alias("far"))
    no_vector, no_movie = F.lit(None).cast("array<double>").alias("vector"), F.lit(None).cast("int").alias("movie_no")
    bound, done = F.col("above") + F.pow(F.lit(STEP), "step") * F.col("far"), []
    while True:
        steps = left.groupBy("step").agg(F.ceil(F.count(F.lit(1)) / USERS).cast("int").alias("blocks"))
        cut = F.percentile_approx(bound, 1 - most / count, 10_000) if most < count else F.lit(-math.inf)
        steps = materialize(movies.crossJoin(F.broadcast(steps)).groupBy("step", "blocks").agg(cut.alias("cut")), "steps")
        movie_blocks = -(-min(most, count) // MOVIES)
        movie_block = F.pmod("movie_no", F.lit(movie_blocks)).alias("movies")
        users = left.join(F.broadcast(steps), "step").withColumn("users", F.pmod(F.xxhash64("uid"), F.col("blocks")).cast("int"))
        asked = users.select("step", "users", F.explode(F.sequence(F.lit(0), F.lit(movie_blocks - 1))).alias("movies"), "uid", no_movie, "vector")
        asked = asked.union(rated.join(users.select("uid", "step", "users"), "uid").select("step", "users", movie_block, "uid", "movie_no", no_vector))
        offered = movies.crossJoin(F.broadcast(steps)).where(bound >= F.col("cut"))
        offered = offered.select("step", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("users"), movie_block, "movie_no", "vector")
        keys = ["step", "users", "movies"]
        found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(best_unrated(n), FOUND)
        place = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("predicted"), "movie_no"))
        found = materialize(found.withColumn("position", place).where(F.col("position") <= n), "found")
        if most >= count:
            return functools.reduce(DataFrame.union, done, found)
        sure = found.where(F.col("position") == n).join(users.select("uid", "level", "cut"), "uid")
        sure = sure.where(F.col("predicted") > F.col("level") + F.col("cut") + 1e-9).select("uid")
        done.append(found.join(sure, "uid", "left_semi"))
        left = materialize(left.join(sure, "uid", "left_anti"), "left")
        if left.isEmpty():
            return functools.reduce(DataFrame.union, done)
        most *= FURTHER


def recommendations(current: DataFrame, n: int = 10) -> DataFrame:
    """``(uid, position, movie, rate, predicted)`` from each user's current ratings.

    Position 0 is the user's latest rating, held out of the model to test it; users with one rating have none.
    Positions 1 to ``n`` are the movies with the highest predicted rates among those that the user has not
    rated, and their ``rate`` is null.
    """
    current = materialize(current.select("uid", "movie", "rate", "rated_at", "line_id"), "rated")
    movies = materialize(
        number_within(current.select("movie").distinct().withColumn("_all", F.lit(0)), ["_all"], ["movie"], "movie_no").drop("_all"), "movies"
    )
    uids = current.select("uid").distinct()
    held = materialize(latest_held_out(current), "held")
    numbered = current.select("uid", "movie", "rate").join(movies, "movie")
    learned = numbered.join(held, ["uid", "movie"], "left_anti").select("uid", "movie_no", "rate")
    tastes, traits = (materialize(x, "taste") for x in taste(learned, uids, movies))

    tested = held.join(tastes, "uid").join(traits.select("movie", F.col("vector").alias("traits")), "movie")
    tested = tested.select("uid", F.lit(0).alias("position"), "movie", "rate", product("vector", "traits").alias("predicted"))

    best = best_movies(tastes, traits, numbered.select("uid", "movie_no"), n).join(movies, "movie_no")
    return tested.union(best.select("uid", "position", "movie", F.lit(None).cast("double"), "predicted"))


def held_out_error(recommended: DataFrame, mean: float) -> DataFrame:
    """``(ratings, error, error_of_mean)``: root mean square error on held-out ratings, beside that of ``mean``."""
    tested = recommended.where("position = 0")
    return tested.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sqrt(F.avg((F.col("predicted") - F.col("rate")) ** 2)).alias("error"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rate")) ** 2)).alias("error_of_mean"),
    )
