"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["users", "movies", "ratings", "rating_updates", "user_lines", "movie_lines", "rating_lines"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat()[:10])
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, float(v))
    return (4, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    expected = duckdb_result(data_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == 1 and v[0] == 1:
                assert math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
