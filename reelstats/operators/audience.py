"""Publish who rates and how without singling anybody out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.operators.cleaning import CLEAN_CTES

DETAILS = ["age_band", "gender", "occupation", "zip_area"]
HIDDEN = "*"


def anonymous_groups(clean_users: DataFrame, clean_ratings: DataFrame, least_users: int = 5) -> DataFrame:
    """(level, details, users, rating_count, avg_rating) of groups with at least ``least_users`` users.

    Users who share all details form a group. Those of smaller groups are grouped again
    without the zip area, then also without the occupation, and withheld if that is still
    too few. Each user counts in one group at most.

    Users are folded to one row for each combination of details before any level, so
    the levels work on a small table.
    """
    totals = clean_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    described = clean_users.select(
        "user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender", "occupation",
        F.substring("zip_code", 1, 1).alias("zip_area"),
    )
    sums = [F.sum(name).alias(name) for name in ("users", "n", "s")]
    cells = described.join(totals, "user_id").withColumn("users", F.lit(1)).groupBy(*DETAILS).agg(*sums)
    rest, levels = stored(cells, "audience"), []
    for level, hidden in enumerate((None, "zip_area", "occupation"), 1):
        if hidden:
            rest = rest.withColumn(hidden, F.lit(HIDDEN)).groupBy(*DETAILS).agg(*sums)
        levels.append(rest.where(F.col("users") >= least_users).withColumn("level", F.lit(level)))
        rest = rest.where(F.col("users") < least_users)
    return reduce(DataFrame.unionByName, levels).select(
        "level", *DETAILS, "users", F.col("n").alias("rating_count"), (F.col("s") / F.col("n")).alias("avg_rating")
    )


# Reference SQL (DuckDB) over the given tables.
ANONYMOUS_GROUPS_SQL = f"""
WITH {CLEAN_CTES},
people AS (SELECT u.user_id, CAST(floor(u.age / 10.0) * 10 AS INT) AS age_band, u.gender, u.occupation,
             left(u.zip_code, 1) AS zip_area, r.n, r.s
           FROM clean_users u JOIN (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM clean_ratings GROUP BY user_id) r
             ON u.user_id = r.user_id),
one AS (SELECT *, COUNT(*) OVER (PARTITION BY age_band, gender, occupation, zip_area) AS size FROM people),
two AS (SELECT * EXCLUDE (size), COUNT(*) OVER (PARTITION BY age_band, gender, occupation) AS size FROM one WHERE size < 5),
three AS (SELECT * EXCLUDE (size), COUNT(*) OVER (PARTITION BY age_band, gender) AS size FROM two WHERE size < 5),
placed AS (SELECT 1 AS level, age_band, gender, occupation, zip_area, n, s FROM one WHERE size >= 5
           UNION ALL SELECT 2, age_band, gender, occupation, '*', n, s FROM two WHERE size >= 5
           UNION ALL SELECT 3, age_band, gender, '*', '*', n, s FROM three WHERE size >= 5)
SELECT level, age_band, gender, occupation, zip_area, COUNT(*) AS users, CAST(SUM(n) AS BIGINT) AS rating_count,
       SUM(s) / SUM(n) AS avg_rating
FROM placed GROUP BY level, age_band, gender, occupation, zip_area
"""
