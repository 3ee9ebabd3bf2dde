"""What was known about a movie and a user just before each rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.operators.genres import GENRE_CTES, movie_genres
from reelstats.schemas import GENRES

_DAY = 86_400
_RATING = ["user_id", "movie_id", "rating", "timestamp"]


def _sum_before(value: Column | str, window: Window) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _mean(total: Column, number: Column) -> Column:
    return F.when(number > 0, total / number)


def _with_user_history(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Ratings with number and sum of the user's earlier ones: all, and those in the genres of the movie.

    One running sum for each genre over the user's ratings in order of time, so that no
    rating has to be repeated for its genres.
    """
    counts = movie_genres(clean_movies).groupBy("movie_id").agg(
        F.array(*[F.count_if(F.col("genre") == genre).cast("int") for genre in GENRES]).alias("genres")
    )
    rated = clean_ratings.join(broadcast_if_small(counts), "movie_id", "left")
    # The frame ends one second before a rating, which the smallest number doesn't have.
    at = F.greatest("timestamp", F.lit(1 - 2**63))
    earlier = Window.partitionBy("user_id").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    number, total = F.lit(0).cast("long"), F.lit(0.0)
    for i in range(len(GENRES)):
        times = F.coalesce(F.col("genres")[i], F.lit(0))
        number = number + times * _sum_before(times, earlier)
        total = total + times * _sum_before(times * F.col("rating").cast("double"), earlier)
    return rated.select(
        *_RATING, _sum_before(F.lit(1), earlier).alias("user_n"), _sum_before("rating", earlier).alias("user_s"),
        number.alias("genre_n"), total.alias("genre_s"),
    )


def rating_features(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Each rating with number and mean of the earlier ratings of its movie, its user, and the user's in its genres.

    Only strictly earlier ratings count, so later ones never change a row. A rating of a
    movie that shares several genres with this one counts once for each. Without earlier
    ratings the number is 0 and the mean null.

    A movie's ratings are summed by day first. The days before a rating give one running
    total, and only the ratings of its own day are put in order, so a movie that draws a
    large part of all ratings is spread over as many tasks as it has days.
    """
    day = F.floor(F.col("timestamp") / _DAY)
    by_day = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = clean_ratings.groupBy("movie_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    ).select("movie_id", "day", _sum_before("n", by_day).alias("days_n"), _sum_before("s", by_day).alias("days_s"))
    at = F.greatest("timestamp", F.lit(1 - 2**63))
    in_day = Window.partitionBy("movie_id", "day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = _with_user_history(clean_ratings, clean_movies).withColumn("day", day).select(
        "*", _sum_before(F.lit(1), in_day).alias("own_n"), _sum_before("rating", in_day).alias("own_s")
    ).join(days, ["movie_id", "day"])
    movie_n, movie_s = F.col("days_n") + F.col("own_n"), F.col("days_s") + F.col("own_s")
    return found.select(
        *_RATING, movie_n.alias("movie_ratings"), _mean(movie_s, movie_n).alias("movie_avg"),
        F.col("user_n").alias("user_ratings"), _mean(F.col("user_s"), F.col("user_n")).alias("user_avg"),
        F.col("genre_n").alias("genre_ratings"), _mean(F.col("genre_s"), F.col("genre_n")).alias("genre_avg"),
    )


# Reference SQL (DuckDB) over the given tables.
RATING_FEATURES_SQL = f"""
WITH {GENRE_CTES},
fanned AS (SELECT r.*, g.genre FROM clean_ratings r JOIN movie_genres g ON r.movie_id = g.movie_id),
per_genre AS (SELECT user_id, movie_id, rating, timestamp, COUNT(*) OVER w AS n, SUM(rating) OVER w AS s FROM fanned
              WINDOW w AS (PARTITION BY user_id, genre ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
in_genres AS (SELECT user_id, movie_id, rating, timestamp, SUM(n) AS n, SUM(s) AS s FROM per_genre
              GROUP BY user_id, movie_id, rating, timestamp)
SELECT r.user_id, r.movie_id, r.rating, r.timestamp,
  COUNT(*) OVER m AS movie_ratings, AVG(r.rating) OVER m AS movie_avg,
  COUNT(*) OVER u AS user_ratings, AVG(r.rating) OVER u AS user_avg,
  CAST(COALESCE(g.n, 0) AS BIGINT) AS genre_ratings, CASE WHEN g.n > 0 THEN g.s / g.n END AS genre_avg
FROM clean_ratings r LEFT JOIN in_genres g
  ON r.user_id = g.user_id AND r.movie_id = g.movie_id AND r.rating = g.rating AND r.timestamp = g.timestamp
WINDOW m AS (PARTITION BY r.movie_id ORDER BY r.timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY r.user_id ORDER BY r.timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
