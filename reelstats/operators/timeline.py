"""Ratings over calendar time (UTC), independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.cleaning import CLEAN_CTES
from reelstats.operators.genres import genre_links
from reelstats.schemas import GENRES, MAX_EPOCH_SECOND


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch second, by integer arithmetic on days."""
    days = F.floor(epoch_seconds / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def in_calendar_range(epoch_seconds: Column) -> Column:
    """True for epoch seconds within years 1970 to 9999."""
    return epoch_seconds.between(0, MAX_EPOCH_SECOND)


def monthly_ratings(clean_ratings: DataFrame) -> DataFrame:
    """Per UTC month ('YYYY-MM'): ratings, distinct raters and movies, mean rating."""
    dated = clean_ratings.where(in_calendar_range(F.col("timestamp"))).select(
        "user_id", "movie_id", "rating", utc_day(F.col("timestamp")).alias("day")
    )
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    return dated.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("raters"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
    )


def user_retention_by_first_month(clean_ratings: DataFrame) -> DataFrame:
    """Per month of a user's first rating and month in which such users rated: how many came back.

    ``months_later`` is 0 for the first month itself. Ratings are folded to one row
    per user and month before anything else, so busy users weigh no more than others.
    """
    number = F.year("day") * 12 + F.month("day") - 1
    dated = clean_ratings.where(in_calendar_range(F.col("timestamp")))
    active = dated.select("user_id", utc_day(F.col("timestamp")).alias("day")).select(
        "user_id", number.alias("number")
    ).distinct()
    started = active.withColumn("first", F.min("number").over(Window.partitionBy("user_id")))
    rated = started.groupBy("first", "number").agg(F.count(F.lit(1)).alias("returning_users"))
    cohorts = rated.where("number = first").select("first", F.col("returning_users").alias("cohort_users"))

    def month(column: str):
        return F.format_string("%04d-%02d", F.floor(F.col(column) / 12), F.col(column) % 12 + 1)

    return rated.join(cohorts, "first").select(
        month("first").alias("first_month"),
        month("number").alias("month"),
        (F.col("number") - F.col("first")).cast("int").alias("months_later"),
        "cohort_users",
        "returning_users",
        (F.col("returning_users") / F.col("cohort_users")).alias("retention"),
    )


def movie_rating_trend(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per catalogue movie and UTC month: rating count and mean rating.

    Shows which movies gain or lose favour over time. Ratings are folded per
    (movie, month) with a map-side partial aggregate before meeting the
    catalogue, so a hot movie costs one partial row per task and month.
    """
    dated = clean_ratings.where(in_calendar_range(F.col("timestamp"))).select(
        "movie_id", "rating", utc_day(F.col("timestamp")).alias("day")
    )
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    per_month = dated.groupBy("movie_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    return per_month.join(clean_movies.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", "month", "rating_count", "avg_rating"
    )


def genre_rating_trend(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per genre (18, ``unknown`` excluded) and UTC month: fanned-out rating count and mean.

    Ratings are folded per (movie, month) first, so the genre fan-out
    multiplies a table of catalogue size times months, not the ratings.
    """
    dated = clean_ratings.where(in_calendar_range(F.col("timestamp"))).select(
        "movie_id", "rating", utc_day(F.col("timestamp")).alias("day")
    )
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    folded = dated.groupBy("movie_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    fanned = folded.join(genre_links(clean_movies), "movie_id")
    return fanned.groupBy("genre", "month").agg(
        F.sum("n").alias("rating_count"), (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating")
    )


# Reference SQL (DuckDB) over the given tables.
MONTHLY_RATINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT strftime(to_timestamp(timestamp), '%Y-%m') AS month, COUNT(*) AS rating_count,
       COUNT(DISTINCT user_id) AS raters, COUNT(DISTINCT movie_id) AS movies, AVG(rating) AS avg_rating
FROM clean_ratings WHERE timestamp BETWEEN 0 AND {MAX_EPOCH_SECOND}
GROUP BY 1
"""

DAILY_RATING_COUNTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(to_timestamp(timestamp) AS DATE) AS day, COUNT(*) AS rating_count, AVG(rating) AS avg_rating
FROM clean_ratings WHERE timestamp BETWEEN 0 AND {MAX_EPOCH_SECOND}
GROUP BY 1
"""

MOVIE_RATING_TREND_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, strftime(to_timestamp(timestamp), '%Y-%m') AS month, COUNT(*) AS rating_count,
       AVG(rating) AS avg_rating
FROM clean_ratings
WHERE timestamp BETWEEN 0 AND {MAX_EPOCH_SECOND} AND movie_id IN (SELECT movie_id FROM clean_movies)
GROUP BY 1, 2
"""

def _genre_rows_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT movie_id, '{g}' AS genre FROM clean_movies WHERE \"{g}\" = 1" for g in GENRES
    )


GENRE_RATING_TREND_SQL = f"""
WITH {CLEAN_CTES},
links AS ({_genre_rows_sql()})
SELECT l.genre, strftime(to_timestamp(r.timestamp), '%Y-%m') AS month, COUNT(*) AS rating_count,
       AVG(r.rating) AS avg_rating
FROM clean_ratings r JOIN links l ON r.movie_id = l.movie_id
WHERE r.timestamp BETWEEN 0 AND {MAX_EPOCH_SECOND}
GROUP BY 1, 2
"""
