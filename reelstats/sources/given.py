"""Reading the typed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy: Catalyst pushes column selection and filters into
the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE_TABLES = ["users", "movies", "ratings"]
GIVEN_TABLES = [
    "users", "movies", "ratings", "rating_updates", "user_lines", "movie_lines", "rating_lines",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One given table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
