"""Cleaning the base tables: null drop, whole-row deduplication and typing.

Cleaning is by whole row: a user who rates one movie twice at different
times keeps both rows, while exact copies collapse to one. An empty string
is a value, not a missing one, and survives the null drop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.partitions import spread
from reelstats.schemas import (
    CLEAN_RATINGS_SCHEMA,
    MOVIES_SCHEMA,
    USERS_SCHEMA,
)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN) in any column."""
    return df.dropna(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column.

    Plans as a hash aggregate with a map-side partial step, so a row copied
    many times collapses inside each task before the shuffle.
    """
    return df.dropDuplicates()


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Cast the named columns in place, in one projection."""
    return df.withColumns({name: F.col(name).cast(t) for name, t in types.items()})


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail if two names become equal."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        seen: dict[str, str] = {}
        for original, low in zip(df.columns, lowered):
            if low in seen:
                raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
            seen[low] = original
    return df.toDF(*lowered)


def clean_users(users: DataFrame) -> DataFrame:
    """Complete, distinct user rows with values unchanged."""
    return drop_duplicate_rows(drop_incomplete(users.select(*USERS_SCHEMA.names)))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Complete, distinct movie rows; empty text fields stay."""
    return drop_duplicate_rows(drop_incomplete(movies.select(*MOVIES_SCHEMA.names)))


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Complete rating rows with the rating as a float, for steps that exact copies don't change."""
    return cast_columns(drop_incomplete(ratings.select(*CLEAN_RATINGS_SCHEMA.names)), {"rating": T.FloatType()})


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Complete, distinct rating rows with the rating as a float; re-ratings stay.

    The rows of a user lie in one partition, so what follows per user, or per user and
    movie, shuffles nothing.
    """
    spread_out = spread(ratings.select(*CLEAN_RATINGS_SCHEMA.names), "user_id")
    cleaned = drop_duplicate_rows(drop_incomplete(spread_out))
    return cast_columns(cleaned, {"rating": T.FloatType()})


def _not_null(columns: list[str]) -> str:
    return " AND ".join(f'"{c}" IS NOT NULL' for c in columns)


# Reference SQL (DuckDB) for the three cleaned tables, used as common table
# expressions by the reference SQL of every query over clean data.
CLEAN_USERS_SQL = f"SELECT DISTINCT * FROM users WHERE {_not_null(USERS_SCHEMA.names)}"
CLEAN_MOVIES_SQL = (
    "SELECT DISTINCT " + ", ".join(f'"{c}"' for c in MOVIES_SCHEMA.names)
    + f" FROM movies WHERE {_not_null(MOVIES_SCHEMA.names)}"
)
CLEAN_RATINGS_SQL = (
    "SELECT DISTINCT user_id, movie_id, CAST(rating AS FLOAT) AS rating, timestamp "
    f"FROM ratings WHERE {_not_null(CLEAN_RATINGS_SCHEMA.names)}"
)
CLEAN_CTES = (
    f"clean_users AS ({CLEAN_USERS_SQL}), "
    f"clean_movies AS ({CLEAN_MOVIES_SQL}), "
    f"clean_ratings AS ({CLEAN_RATINGS_SQL})"
)

TABLE_COUNTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'users' AS table_name, COUNT(*) AS row_count FROM clean_users
UNION ALL SELECT 'movies', COUNT(*) FROM clean_movies
UNION ALL SELECT 'ratings', COUNT(*) FROM clean_ratings
"""
