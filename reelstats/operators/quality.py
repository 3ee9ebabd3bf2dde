"""Data quality: defect counts, dangling references and re-rated pairs.

Reports read their table once: equal rows are folded first, and the checks are
sums that every task starts on its own. User and movie ids are broadcast when
a count proves them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.operators.cleaning import CLEAN_CTES

# A timestamp at or above this many seconds lies after year 5138: it was
# written in milliseconds.
MILLISECOND_TIMESTAMP = 100_000_000_000


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _report(wide: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into (check_name, row_count) rows."""
    return wide.unpivot([], names, "check_name", "row_count")


def _duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows: every group of equal rows adds its size less one."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("row_count")).select(
        F.lit("duplicate_rows").alias("check_name"), "row_count"
    )


def ratings_quality_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Defect counts over the ratings table as given.

    The ratings are read once: equal rows are folded to one with their number,
    and every check adds up these numbers.
    """
    copies = ratings.groupBy("user_id", "movie_id", "rating", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    known_users = broadcast_if_small(users.select("user_id").distinct().withColumn("has_user", F.lit(True)))
    known_movies = broadcast_if_small(movies.select("movie_id").distinct().withColumn("has_movie", F.lit(True)))
    rows = copies.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    user, movie, rating, timestamp = (F.col(c) for c in ("user_id", "movie_id", "rating", "timestamp"))
    checks = {
        "total_rows": F.lit(True),
        "null_user_id": user.isNull(),
        "null_movie_id": movie.isNull(),
        "null_rating": rating.isNull(),
        "null_timestamp": timestamp.isNull(),
        "rating_out_of_range": ~rating.between(1, 5),
        "timestamp_not_seconds": timestamp >= MILLISECOND_TIMESTAMP,
        "unknown_user": user.isNotNull() & F.col("has_user").isNull(),
        "unknown_movie": movie.isNotNull() & F.col("has_movie").isNull(),
    }
    counts = {name: F.sum(F.when(flagged, F.col("n"))) for name, flagged in checks.items()}
    counts["duplicate_rows"] = F.sum(F.col("n") - 1)
    wide = rows.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in counts.items()])
    return _report(wide, list(counts))


def users_quality_report(users: DataFrame) -> DataFrame:
    """Defect counts over the users table as given."""
    checks = ["total_rows", "null_age", "null_gender", "null_occupation", "null_zip_code",
              "age_out_of_range", "occupation_not_canonical", "zip_not_five_digits"]
    occupation = F.col("occupation")
    wide = users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("age").isNull()).alias("null_age"),
        _count_if(F.col("gender").isNull()).alias("null_gender"),
        _count_if(occupation.isNull()).alias("null_occupation"),
        _count_if(F.col("zip_code").isNull()).alias("null_zip_code"),
        _count_if((F.col("age") < 1) | (F.col("age") > 99)).alias("age_out_of_range"),
        _count_if(occupation.isNotNull() & (occupation != F.lower(F.trim(occupation)))).alias(
            "occupation_not_canonical"
        ),
        _count_if(F.col("zip_code").isNotNull() & ~F.col("zip_code").rlike(r"^[0-9]{5}\z")).alias(
            "zip_not_five_digits"
        ),
    )
    return _report(wide, checks).unionByName(_duplicate_rows(users))


def compare_rows(in_files: DataFrame, in_table: DataFrame) -> DataFrame:
    """Every distinct row of either side, with the flags ``in_file`` and ``in_table``."""
    columns = in_table.columns
    sides = in_files.select(*columns, F.lit(True).alias("in_file"), F.lit(False).alias("in_table")).unionByName(
        in_table.select(*columns, F.lit(False).alias("in_file"), F.lit(True).alias("in_table"))
    )
    return sides.groupBy(*columns).agg(F.max("in_file").alias("in_file"), F.max("in_table").alias("in_table"))


def agreement(compared: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """How many compared rows agree, and how many keys have rows on both sides but none that agrees."""
    in_file, in_table = F.col("in_file"), F.col("in_table")
    per_key = compared.groupBy(*keys).agg(
        F.count_if(in_file & in_table).alias("both"),
        F.count_if(in_file & ~in_table).alias("file"),
        F.count_if(in_table & ~in_file).alias("table"),
    )
    conflict = (F.col("both") == 0) & (F.col("file") > 0) & (F.col("table") > 0)
    return per_key.agg(
        F.coalesce(F.sum("both"), F.lit(0)).alias("in_both"),
        F.coalesce(F.sum("file"), F.lit(0)).alias("only_in_file"),
        F.coalesce(F.sum("table"), F.lit(0)).alias("only_in_table"),
        F.count_if(conflict).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def dangling_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct ratings rows whose user or movie is in no users or movies row.

    The ratings are read once and left-joined to the distinct ids of each
    dimension. A dimension's id list is broadcast when a count over that
    dimension proves it small; otherwise the join shuffles and adaptive
    execution splits the partitions of hot users or movies.
    """
    rows = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).distinct()
    known_users = broadcast_if_small(users.select("user_id").distinct().withColumn("has_user", F.lit(True)))
    known_movies = broadcast_if_small(movies.select("movie_id").distinct().withColumn("has_movie", F.lit(True)))
    flagged = rows.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    no_user, no_movie = F.col("has_user").isNull(), F.col("has_movie").isNull()
    reason = (
        F.when(no_user & no_movie, F.lit("missing_both"))
        .when(no_user, F.lit("missing_user"))
        .when(no_movie, F.lit("missing_movie"))
    )
    return flagged.where(reason.isNotNull()).select(
        "user_id", "movie_id", "rating", "timestamp", reason.alias("reason")
    )


def rerated_pairs(clean_ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once, with the first and last rating."""
    grouped = clean_ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.min(F.struct("timestamp", "rating")).alias("first"),
        F.max(F.struct("timestamp", "rating")).alias("last"),
    )
    return grouped.where(F.col("rating_rows") >= 2).select(
        "user_id", "movie_id", "rating_rows",
        F.col("first.rating").alias("first_rating"), F.col("first.timestamp").alias("first_timestamp"),
        F.col("last.rating").alias("last_rating"), F.col("last.timestamp").alias("last_timestamp"),
    )


# Reference SQL (DuckDB) over the given tables.
RATINGS_QUALITY_REPORT_SQL = """
SELECT 'total_rows' AS check_name, COUNT(*) AS row_count FROM ratings
UNION ALL SELECT 'null_user_id', COUNT(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie_id', COUNT(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', COUNT(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_timestamp', COUNT(*) FROM ratings WHERE timestamp IS NULL
UNION ALL SELECT 'duplicate_rows', (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'rating_out_of_range', COUNT(*) FROM ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'timestamp_not_seconds', COUNT(*) FROM ratings WHERE timestamp >= 100000000000
UNION ALL SELECT 'unknown_user', COUNT(*) FROM ratings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'unknown_movie', COUNT(*) FROM ratings
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
"""

USERS_QUALITY_REPORT_SQL = """
SELECT 'total_rows' AS check_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'duplicate_rows', (SELECT COUNT(*) FROM users) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users))
UNION ALL SELECT 'null_age', COUNT(*) FROM users WHERE age IS NULL
UNION ALL SELECT 'null_gender', COUNT(*) FROM users WHERE gender IS NULL
UNION ALL SELECT 'null_occupation', COUNT(*) FROM users WHERE occupation IS NULL
UNION ALL SELECT 'null_zip_code', COUNT(*) FROM users WHERE zip_code IS NULL
UNION ALL SELECT 'age_out_of_range', COUNT(*) FROM users WHERE age < 1 OR age > 99
UNION ALL SELECT 'occupation_not_canonical', COUNT(*) FROM users
  WHERE occupation IS NOT NULL AND occupation <> lower(trim(occupation))
UNION ALL SELECT 'zip_not_five_digits', COUNT(*) FROM users
  WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{5}')
"""

DANGLING_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
f AS (SELECT r.*, r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS no_user,
             r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) AS no_movie FROM r)
SELECT user_id, movie_id, rating, timestamp,
       CASE WHEN no_user AND no_movie THEN 'missing_both' WHEN no_user THEN 'missing_user'
            ELSE 'missing_movie' END AS reason
FROM f WHERE no_user OR no_movie
"""

RERATED_PAIRS_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, movie_id, COUNT(*) AS rating_rows,
       arg_min(rating, (timestamp, rating)) AS first_rating, MIN(timestamp) AS first_timestamp,
       arg_max(rating, (timestamp, rating)) AS last_rating, MAX(timestamp) AS last_timestamp
FROM clean_ratings GROUP BY user_id, movie_id HAVING COUNT(*) >= 2
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, timestamp FROM ratings"
