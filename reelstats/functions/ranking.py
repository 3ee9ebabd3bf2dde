"""Ordering helpers: global top-k with ranks, top-k per group, global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.workspace import shared_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each task
    keeps only its own best ``k`` rows, so no full sort or single-task shuffle
    of the input happens. The numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Filtering directly on ``row_number`` lets Spark insert WindowGroupLimit on
    both sides of the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.select(*group, rank_col, *[c for c in df.columns if c not in group])


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, tagged with their partition and
    a per-partition sequence, and checkpointed so the tagging is fixed. The
    per-partition row counts (one row per partition, a proven small table)
    give each partition its starting offset.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first_seq")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first_seq")), "_part")
    position = F.col("_offset") + F.col("_seq") - F.col("_first_seq") + F.lit(1)
    return numbered.select(position.alias(position_col), *df.columns)
