"""Deal rows out so that the work of one task stays the same as a table grows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# Aggregates keep a task's groups in memory, so the rows of a task are limited by
# number: small rows compress well, and a limit in shuffled bytes lets in too many.
MAX_ROWS = 500_000
# Below this, another task costs more than it saves.
MIN_ROWS = 20_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and at most about ``MAX_ROWS`` rows in each.

    Later steps that group by these and further columns need no shuffle. The rows are
    counted first, which for a stored table reads no values. Streams stay as they are.
    If the next step turns a row into several, ``rows`` says how many there will be in all.
    """
    if df.isStreaming:
        return df
    rows = df.count() if rows is None else rows
    few = min(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / MIN_ROWS))
    return df.repartition(max(1, few, ceil(rows / MAX_ROWS)), *keys)
