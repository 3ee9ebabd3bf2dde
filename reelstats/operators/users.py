"""User cohorts and per-user activity over the clean tables.

A few users are far more active than the rest, so every per-user result is a
hash aggregate with a map-side partial step: the hot user contributes one
partial row per task, never a whole partition of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.operators.cleaning import CLEAN_CTES


def active_users(clean_ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Users with at least ``min_ratings`` rating rows (re-ratings count twice)."""
    totals = clean_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_ratings"))
    return totals.where(F.col("total_ratings") >= min_ratings)


def young_users(clean_users: DataFrame, below: int = 20) -> DataFrame:
    """Users strictly younger than ``below``, with every profile column."""
    return clean_users.where(F.col("age") < below)


def occupation_cohort(
    clean_users: DataFrame, occupation: str = "scientist", low: int = 30, high: int = 40
) -> DataFrame:
    """Users of one exact, case-sensitive occupation within an inclusive age range."""
    return clean_users.where((F.col("occupation") == occupation) & F.col("age").between(low, high))


def cohort_sizes(active: DataFrame, young: DataFrame, scientists: DataFrame) -> DataFrame:
    """(cohort, user_count) for the active, young and scientist cohorts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("user_count")).select(F.lit(name).alias("cohort"), "user_count")
        for name, df in [("active_users", active), ("young_users", young), ("scientist_30_40", scientists)]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def user_activity_profile(clean_ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last rating time."""
    per_movie = clean_ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_movie.groupBy("user_id").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("distinct_movies"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
    )


def user_sessions(clean_ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Split each user's ratings into sessions broken by more than ``gap`` seconds.

    Rows are bucketed into slots of ``gap`` seconds. Two times in one slot are
    less than ``gap`` apart, so a session can only start at the first time of
    a slot: exactly when the previous non-empty slot of that user ended more
    than ``gap`` earlier. The ordered window therefore runs over per-slot
    summaries, whose number per user is bounded by the span of time covered,
    not by how many ratings a very active user gives. The ratings are read
    once: both the slots and the distinct movies come from a stored table of
    one row per user, slot and movie.
    """
    slot = F.expr(f"(timestamp - pmod(timestamp, {gap})) div {gap}")
    rated = stored(
        clean_ratings.groupBy("user_id", slot.alias("slot"), "movie_id").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n")
        ),
        "rated_in_slot",
    )
    slots = rated.groupBy("user_id", "slot").agg(
        F.min("first").alias("slot_start"), F.max("last").alias("slot_end"), F.sum("n").alias("n")
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    opens = slots.withColumn(
        "opens",
        F.lag("slot_end").over(by_time).isNull()
        | ((F.col("slot_start") - F.lag("slot_end").over(by_time)) > gap),
    )
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = opens.withColumn(
        "session_start", F.max(F.when(F.col("opens"), F.col("slot_start"))).over(so_far)
    )
    sessions = labelled.groupBy("user_id", "session_start").agg(
        F.max("slot_end").alias("session_end"), F.sum("n").alias("rating_count")
    )
    slot_session = labelled.select("user_id", "slot", "session_start")
    movies = (
        rated.select("user_id", "slot", "movie_id")
        .join(slot_session, ["user_id", "slot"])
        .select("user_id", "session_start", "movie_id").distinct()
        .groupBy("user_id", "session_start").agg(F.count(F.lit(1)).alias("distinct_movies"))
    )
    return sessions.join(movies, ["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "rating_count", "distinct_movies"
    )


def age_band_avg_rating(clean_ratings: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Mean rating, volume and raters per ten-year age band of the rating users."""
    per_user = clean_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    banded = per_user.join(
        clean_users.select("user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")),
        "user_id",
    )
    return banded.groupBy("age_band").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("raters"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating"),
    )


def occupation_age_band_ratings(clean_ratings: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Rating volume, raters and mean per occupation (verbatim) and ten-year age band.

    Extends the two fixed cohorts to every occupation and age. Ratings are
    folded per user first, so the join with the user directory sees one row
    per user.
    """
    per_user = clean_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    banded = per_user.join(
        clean_users.select(
            "user_id", "occupation", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
        ),
        "user_id",
    )
    return banded.groupBy("occupation", "age_band").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("raters"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating"),
    )


# Reference SQL (DuckDB) over the given tables.
ACTIVE_USERS_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, COUNT(*) AS total_ratings FROM clean_ratings GROUP BY user_id HAVING COUNT(*) >= 50
"""

YOUNG_USERS_SQL = f"""
WITH {CLEAN_CTES}
SELECT * FROM clean_users WHERE age < 20
"""

OCCUPATION_COHORT_SQL = f"""
WITH {CLEAN_CTES}
SELECT * FROM clean_users WHERE occupation = 'scientist' AND age BETWEEN 30 AND 40
"""

COHORT_SIZES_SQL = f"""
SELECT 'active_users' AS cohort, COUNT(*) AS user_count FROM ({ACTIVE_USERS_SQL})
UNION ALL SELECT 'young_users', COUNT(*) FROM ({YOUNG_USERS_SQL})
UNION ALL SELECT 'scientist_30_40', COUNT(*) FROM ({OCCUPATION_COHORT_SQL})
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, COUNT(*) AS rating_count, COUNT(DISTINCT movie_id) AS distinct_movies,
       AVG(rating) AS avg_rating, MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM clean_ratings GROUP BY user_id
"""

USER_SESSIONS_SQL = f"""
WITH {CLEAN_CTES},
marked AS (SELECT user_id, movie_id, timestamp,
                  CASE WHEN LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) IS NULL
                         OR timestamp - LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > 1800
                       THEN 1 ELSE 0 END AS opens
           FROM clean_ratings),
numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY timestamp
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
             FROM marked)
SELECT user_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end,
       COUNT(*) AS rating_count, COUNT(DISTINCT movie_id) AS distinct_movies
FROM numbered GROUP BY user_id, session_no
"""

AGE_BAND_AVG_RATING_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(10 * floor(u.age / 10) AS INT) AS age_band, COUNT(*) AS rating_count,
       COUNT(DISTINCT r.user_id) AS raters, AVG(r.rating) AS avg_rating
FROM clean_ratings r JOIN clean_users u ON r.user_id = u.user_id
GROUP BY 1
"""

OCCUPATION_AGE_BAND_RATINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT u.occupation, CAST(10 * floor(u.age / 10) AS INT) AS age_band, COUNT(*) AS rating_count,
       COUNT(DISTINCT r.user_id) AS raters, AVG(r.rating) AS avg_rating
FROM clean_ratings r JOIN clean_users u ON r.user_id = u.user_id
GROUP BY 1, 2
"""
