"""Every rating a user gave a movie, with the time in which it applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.cleaning import CLEAN_CTES
from reelstats.schemas import RATINGS_KEY


def rating_events(ratings: DataFrame, batch_number: int) -> DataFrame:
    """Complete rating rows as events of one batch; a later batch has a higher number."""
    complete = ratings.select(*RATINGS_KEY, F.col("rating").cast("float").alias("rating"), "timestamp").dropna()
    return complete.distinct().withColumn("batch", F.lit(batch_number))


def rating_history(events: DataFrame) -> DataFrame:
    """(user_id, movie_id, version, rating, valid_from, valid_to) from all events so far.

    A version begins where the rating differs from the one before it in time, and ends
    where the next begins. Of events with equal times, the latest batch counts, then the
    greatest rating. Late events take their place in time, which is why events are kept
    and not only versions. Windows run over one user's ratings of one movie.
    """
    at_once = events.groupBy(*RATINGS_KEY, "timestamp").agg(F.max(F.struct("batch", "rating"))["rating"].alias("rating"))
    in_time = Window.partitionBy(*RATINGS_KEY).orderBy("timestamp")
    begins = at_once.withColumn("before", F.lag("rating").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("rating"))
    )
    return begins.select(
        *RATINGS_KEY,
        F.row_number().over(in_time).alias("version"),
        "rating",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_time).alias("valid_to"),
    )


# Reference SQL (DuckDB) over the given tables.
RATING_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
events AS (SELECT user_id, movie_id, rating, timestamp, 0 AS batch FROM clean_ratings
           UNION ALL SELECT user_id, movie_id, CAST(rating AS FLOAT), timestamp, 1 FROM rating_updates
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL),
single AS (SELECT user_id, movie_id, timestamp, arg_max(rating, (batch, rating)) AS rating
           FROM events GROUP BY user_id, movie_id, timestamp),
marked AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY timestamp) AS before FROM single)
SELECT user_id, movie_id, CAST(ROW_NUMBER() OVER w AS INT) AS version, rating, timestamp AS valid_from,
       lead(timestamp) OVER w AS valid_to
FROM marked WHERE before IS NULL OR before <> rating
WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY timestamp)
"""
