"""Small reports: table sizes and repeatable previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.cleaning import TABLE_COUNTS_SQL


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, as one union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (nulls first).

    ``orderBy`` next to ``limit`` plans as TakeOrderedAndProject, so each task
    keeps only its best ``n`` rows.
    """
    if order_by:
        return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
    return df.limit(n)


# Reference SQL (DuckDB) over the given tables.
TABLE_COUNTS_REPORT_SQL = TABLE_COUNTS_SQL

PREVIEW_ROWS_SQL = """
SELECT user_id, movie_id, rating, timestamp FROM ratings
ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, timestamp NULLS FIRST, rating NULLS FIRST
LIMIT 10
"""
