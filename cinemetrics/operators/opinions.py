"""What users think of movies: weekly charts, sudden changes, and rates freed of the raters' own habits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinemetrics.operators.raters import LAST_DATED, rated_at
from cinemetrics.session import materialize

#: The usual scale; other rates, such as that of a rating without one, are no opinion.
SCALE = (0.5, 5.0)
#: How strongly the offsets of users and movies are held back, in ratings at the mean.
RESTRAINT = 10
#: Largest remaining error of the offsets' equations, as a part of the first one.
TOLERANCE = 1e-10
DAY = 86400


def weekly_chart(ratings: DataFrame, n: int = 10) -> DataFrame:
    """``(week, position, movie, raters, previous, weeks)``: the movies rated by most users in each week.

    Weeks begin on Monday, in UTC.  ``previous`` is the position in the week before, ``weeks`` the number of
    charts so far that the movie has been in.  Ratings without a time in the years 1970 to 9999 are left out.
    """
    timed = ratings.select("uid", "movie", rated_at().alias("t")).where(F.col("t").between(0, LAST_DATED))
    day = F.expr(f"CAST(t div {DAY} AS INT)")
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    raters = timed.select(monday.alias("week"), "movie", "uid").distinct().groupBy("week", "movie").agg(F.count(F.lit(1)).alias("raters"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("raters"), "movie"))
    charts = raters.withColumn("position", place).where(F.col("position") <= n)
    movie = Window.partitionBy("movie").orderBy("week")
    before = F.when(F.lag("week").over(movie) == F.date_sub("week", 7), F.lag("position").over(movie))
    return charts.select("week", "position", "movie", "raters", before.alias("previous"), F.row_number().over(movie).cast("long").alias("weeks"))


def opinions(current: DataFrame) -> DataFrame:
    return current.where(F.col("rate").between(*SCALE))


def rate_shifts(current: DataFrame) -> DataFrame:
    """``(movie, shifted_at, ratings_before, mean_before, ratings_after, mean_after)`` of each movie's greatest change.

    Every time of a rating splits the movie's ratings into earlier ones and the rest; the split that explains
    most of their variance counts, the earliest of equals.  Sums run within days first and then over the
    days, so a movie with a large share of all ratings is the work of many tasks.
    """
    rate = F.col("rate").cast("decimal(27,17)")
    day = F.expr(f"rated_at div {DAY} - IF(rated_at % {DAY} < 0, 1, 0)")
    times = (
        opinions(current).where(F.col("rated_at").isNotNull())
        .groupBy("movie", day.alias("day"), "rated_at").agg(F.count(F.lit(1)).alias("n"), F.sum(rate).alias("s"))
    )
    movie = Window.partitionBy("movie")
    earlier = Window.partitionBy("movie").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("movie", "day").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).select(
        "movie", "day", *(F.sum(x).over(movie).alias(f"all_{x}") for x in "ns"), *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"past_{x}") for x in "ns")
    )
    today = Window.partitionBy("movie", "day").orderBy("rated_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = times.select("movie", "day", "rated_at", *(F.coalesce(F.sum(x).over(today), F.lit(0)).alias(x) for x in "ns"))
    p, s = F.col("n") + F.col("past_n"), F.col("s") + F.col("past_s")
    splits = sums.join(days, ["movie", "day"]).select("movie", "rated_at", p.alias("p"), (F.col("all_n") - p).alias("q"), s.alias("s"), (F.col("all_s") - s).alias("rest"))
    means = splits.where("p > 0").select(
        "movie", "rated_at", "p", "q", (F.col("s").cast("double") / F.col("p")).alias("before"), (F.col("rest").cast("double") / F.col("q")).alias("after")
    )
    gain = F.col("p").cast("double") * F.col("q") / (F.col("p") + F.col("q")) * (F.col("before") - F.col("after")) ** 2
    best = F.min(F.struct((F.lit(0.0) - F.round(gain, 6)).alias("loss"), "rated_at", "p", "before", "q", "after")).alias("best")
    return means.groupBy("movie").agg(best).select(
        "movie", F.col("best.rated_at").alias("shifted_at"), F.col("best.p").alias("ratings_before"), F.col("best.before").alias("mean_before"),
        F.col("best.q").alias("ratings_after"), F.col("best.after").alias("mean_after"),
    )


def adjusted_rates(current: DataFrame) -> DataFrame:
    """``(movie, raters, adjusted_rate)``: how each movie is rated, once generous and harsh users are allowed for.

    A rate is the mean plus an offset of its user and one of its movie; the offsets are those with the
    smallest squared error, where each also counts as ``RESTRAINT`` ratings without an offset.  The users'
    offsets follow from the movies', whose equations are solved by conjugate gradients: each step adds up over the
    ratings of every user and then of every movie, and only sums of single numbers reach Spark's driver.
    """
    rated = materialize(opinions(current).select("uid", "movie", "rate"), "opinions")
    mean = rated.agg(F.avg("rate")).first()[0]
    if mean is None:
        return rated.groupBy("movie").agg(F.count(F.lit(1)).alias("raters"), F.avg("rate").alias("adjusted_rate"))

    def user_mean(rows: DataFrame, value) -> DataFrame:
        return rows.groupBy("uid").agg((F.sum(value) / (F.count(F.lit(1)) + RESTRAINT)).alias("of_user"))

    def movie_sums(of_users: DataFrame) -> DataFrame:
        return rated.join(of_users, "uid").groupBy("movie").agg(
            F.count(F.lit(1)).alias("raters"), F.sum(F.col("rate") - mean - F.col("of_user")).alias("left"), F.sum("of_user").alias("through")
        )

    weight = F.col("raters") + RESTRAINT
    start = movie_sums(user_mean(rated, F.col("rate") - mean))
    state = materialize(start.select("movie", "raters", F.lit(0.0).alias("offset"), "left", (F.col("left") / weight).alias("step")), "offsets")
    size = F.sum(F.col("left") * F.col("left") / weight)
    first = error = state.agg(size).first()[0]
    while error > TOLERANCE**2 * first:
        moved = movie_sums(user_mean(rated.join(state.select("movie", "step"), "movie"), F.col("step"))).select("movie", "through")
        moved = materialize(state.join(moved, "movie").withColumn("change", weight * F.col("step") - F.col("through")).drop("through"), "offsets")
        length = error / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        after = moved.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn("left", F.col("left") - length * F.col("change"))
        was, error = error, after.agg(size).first()[0]
        state = after.withColumn("step", F.col("left") / weight + error / was * F.col("step")).drop("change")
    return state.select("movie", "raters", (F.col("offset") + mean).alias("adjusted_rate"))
