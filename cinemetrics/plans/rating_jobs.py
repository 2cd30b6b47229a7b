"""Rating jobs: decoding, quarantine, audits, activity counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.operators import current, opinions, quality, raters, recommend, related
from cinemetrics.operators import ratings as ops
from cinemetrics.sources import ratings, tables


def decoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.decode_ratings(tables.read_rating_lines(spark, data_dir))


def rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with defaults applied for a missing rate (0.0) or uid (0)."""
    return ratings.rating_records(decoded_ratings(spark, data_dir))


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that do not decode to a valid rating, with raw text and reason."""
    return ratings.rating_rejects(decoded_ratings(spark, data_dir))


def rating_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed rating file: blank, undecodable, invalid and valid lines."""
    return ratings.rating_load_audit(decoded_ratings(spark, data_dir))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user over all rating lines."""
    return ops.user_rating_counts(rating_records(spark, data_dir))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie id over all rating lines."""
    return ops.movie_rating_counts(rating_records(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rating value."""
    return ops.rating_value_counts(rating_records(spark, data_dir))


def rater_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each number of ratings."""
    return ops.rater_activity_histogram(rating_records(spark, data_dir))


def top_raters(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most active users, ranked; ties to the lower uid."""
    return ops.top_raters(rating_records(spark, data_dir), n)


def top_ratings_per_user(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each user's n highest rating values."""
    return ops.top_ratings_per_user(rating_records(spark, data_dir), n)


def distinct_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with rows stored twice counted once."""
    return ops.distinct_rating_records(rating_records(spark, data_dir))


def top_raters_distinct(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most active users counting each stored line once."""
    return ops.top_raters(distinct_rating_lines(spark, data_dir), n)


def frequent_raters(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most active users with bounded count error."""
    return ops.frequent_raters(rating_records(spark, data_dir), n)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters and movies."""
    return ops.approx_distinct_raters(rating_records(spark, data_dir))


def rating_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, how late valid ratings landed after their time stamp."""
    return quality.arrival_delays(decoded_ratings(spark, data_dir))


def resent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings resent as new lines (same uid, movie and time stamp)."""
    return quality.resent_ratings(rating_records(spark, data_dir))


def rating_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sittings in which they rate, more than an hour apart."""
    return raters.user_sessions(rating_records(spark, data_dir))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month."""
    return raters.retention(rating_records(spark, data_dir))


def movie_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its raters and the mean of their current ratings."""
    return raters.movie_mean_rates(raters.current_ratings(decoded_ratings(spark, data_dir)))


def movie_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The best ``n`` unrated movies for every user, and the prediction for a rating held out of the model."""
    return recommend.recommendations(newest_ratings(spark, data_dir), n)


def newest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie."""
    return current.newest_ratings(current.rating_versions(tables.read_rating_lines(spark, data_dir)))


def related_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each movie, the n movies whose raters overlap most with its own."""
    return related.related_movies(newest_ratings(spark, data_dir), n)


def weekly_movie_chart(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n movies rated by most users in each week, with their position in the week before."""
    return opinions.weekly_chart(rating_records(spark, data_dir), n)


def movie_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the opinion of each movie changed most, and its mean rates before and after."""
    return opinions.rate_shifts(newest_ratings(spark, data_dir))


def adjusted_movie_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each movie is rated, once generous and harsh users are allowed for."""
    return opinions.adjusted_rates(newest_ratings(spark, data_dir))
