"""Recommendations for users who have rated too little for a learned model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.ranking import top_k_per_group
from reelstats.operators.cleaning import CLEAN_CTES


def new_user_recommendations(
    clean_users: DataFrame, clean_ratings: DataFrame, clean_movies: DataFrame, k: int = 10, min_movies: int = 5
) -> DataFrame:
    """(user_id, rank, movie_id, peer_raters): what most peers rated and the user didn't.

    Peers have the same gender and ten-year age band. New users are those with fewer
    than ``min_movies`` rated movies. All members of a group share one ranking. A new user
    leaves out fewer than ``min_movies`` of its movies, so the first ``k`` plus that many
    are enough, and no user is joined with its peers.
    """
    group = ["gender", "age_band"]
    members = clean_users.select("user_id", "gender", (F.floor(F.col("age") / 10) * 10).alias("age_band")).distinct()
    pairs = clean_ratings.select("user_id", "movie_id").distinct()
    raters = (
        pairs.join(members, "user_id").groupBy(*group, "movie_id").agg(F.count(F.lit(1)).alias("peer_raters"))
        .join(clean_movies.select("movie_id").distinct(), "movie_id", "left_semi")
    )
    order = [F.desc("peer_raters"), F.asc("movie_id")]
    shared = broadcast_if_small(top_k_per_group(raters, group, order, k + min_movies - 1, "place"))
    # Only the few movies of new users are collected.
    rated = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("movies"))
    newcomers = members.join(rated.where(F.col("movies") >= min_movies), "user_id", "left_anti")
    own = pairs.join(newcomers.select("user_id"), "user_id", "left_semi")
    candidates = newcomers.join(shared, group).join(own, ["user_id", "movie_id"], "left_anti")
    return top_k_per_group(candidates.select("user_id", "movie_id", "peer_raters"), ["user_id"], order, k)


# Reference SQL (DuckDB) over the given tables.
NEW_USER_RECOMMENDATIONS_SQL = f"""
WITH {CLEAN_CTES},
pairs AS (SELECT DISTINCT user_id, movie_id FROM clean_ratings),
members AS (SELECT DISTINCT user_id, gender, CAST(floor(age / 10.0) AS INT) AS band FROM clean_users),
newcomers AS (SELECT * FROM members WHERE user_id NOT IN (SELECT user_id FROM pairs GROUP BY user_id HAVING COUNT(*) >= 5)),
raters AS (SELECT m.gender, m.band, p.movie_id, COUNT(*) AS peer_raters FROM pairs p JOIN members m ON p.user_id = m.user_id
           WHERE p.movie_id IN (SELECT movie_id FROM clean_movies) GROUP BY m.gender, m.band, p.movie_id),
ranked AS (SELECT n.user_id, r.movie_id, r.peer_raters,
             ROW_NUMBER() OVER (PARTITION BY n.user_id ORDER BY r.peer_raters DESC, r.movie_id) AS rank
           FROM newcomers n JOIN raters r ON n.gender = r.gender AND n.band = r.band
           WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = n.user_id AND p.movie_id = r.movie_id))
SELECT user_id, CAST(rank AS INT) AS rank, movie_id, peer_raters FROM ranked WHERE rank <= 10
"""
