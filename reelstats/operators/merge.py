"""Keyed merges of rating changes: latest row per key, upsert and event-time merge.

Every merge here is grouped aggregation over the union of the stored rows and
the batch, keyed by (user_id, movie_id), with a map-side partial step, so a
key repeated many times collapses inside each task, and there is no join
between the stored table and the batch at all. The rating merges use hash
aggregates with fixed-width buffers only: the batch is reduced to its latest
row per key, then the stored and batch rows are lined up per key by
conditional maxima and one is picked. The generic keyed upsert keeps the
greatest struct of (precedence, ordering, values), which Spark plans as a
sort-based aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.partitions import spread
from reelstats.operators.cleaning import CLEAN_CTES, clean_ratings
from reelstats.schemas import RATINGS_KEY


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = RATINGS_KEY, order_by: Sequence[str] = ("timestamp", "rating")
) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` values in order."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if list(order_by) == ["timestamp", "rating"] and sorted(values) == ["rating", "timestamp"]:
        return latest_rating_per_key(df, keys)
    ordering = list(order_by) + [c for c in values if c not in order_by]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordering)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def latest_rating_per_key(df: DataFrame, keys: Sequence[str] = RATINGS_KEY) -> DataFrame:
    """One (keys, rating, timestamp) row per key: greatest timestamp, then greatest rating.

    Two hash aggregates with fixed-width buffers: the greatest rating per
    (key, timestamp), then per key the rating at the greatest timestamp, which
    is unique after the first step. Both steps combine map-side.
    """
    keys = list(keys)
    per_time = df.groupBy(*keys, "timestamp").agg(F.max("rating").alias("rating"))
    latest = per_time.groupBy(*keys).agg(
        F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp")
    )
    return latest.select(*keys, *[c for c in df.columns if c not in keys])


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): batch rows without nulls, distinct; and rows with a null."""
    typed = batch.select("user_id", "movie_id", "rating", "timestamp")
    has_null = (
        F.col("user_id").isNull() | F.col("movie_id").isNull()
        | F.col("rating").isNull() | F.col("timestamp").isNull()
    )
    accepted = clean_ratings(typed)
    rejected = typed.where(has_null).withColumn("reason", F.lit("null_value"))
    return accepted, rejected


def stored_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as a keyed table stores them: clean, one row per (user, movie),
    the greatest timestamp winning, then the greatest rating."""
    return latest_per_key(clean_ratings(ratings))


def _sides(stored: DataFrame, batch_accepted: DataFrame) -> DataFrame:
    """Per key, the stored row (ts0, r0) and the batch's latest row (ts1, r1) side by side.

    ``stored`` holds one row per key; the batch is first reduced to its latest
    row per key (greatest timestamp, then rating). One hash aggregate of
    conditional maxima then lines both up, with no join and no sort.
    """
    batch = latest_rating_per_key(batch_accepted.select(*RATINGS_KEY, "rating", "timestamp"))
    tagged = stored.select(*RATINGS_KEY, "timestamp", "rating", F.lit(0).alias("_src")).unionByName(
        batch.select(*RATINGS_KEY, "timestamp", "rating", F.lit(1).alias("_src"))
    )
    # Stored rows come in large files; dealt out by user, no task holds many keys.
    tagged = spread(tagged, "user_id")
    stored_side, batch_side = F.col("_src") == 0, F.col("_src") == 1
    return tagged.groupBy(*RATINGS_KEY).agg(
        F.max(F.when(stored_side, F.col("timestamp"))).alias("ts0"),
        F.max(F.when(stored_side, F.col("rating"))).alias("r0"),
        F.max(F.when(batch_side, F.col("timestamp"))).alias("ts1"),
        F.max(F.when(batch_side, F.col("rating"))).alias("r1"),
    )


def _pick(sides: DataFrame, take_batch) -> DataFrame:
    return sides.select(
        *RATINGS_KEY,
        F.when(take_batch, F.col("r1")).otherwise(F.col("r0")).cast("float").alias("rating"),
        F.when(take_batch, F.col("ts1")).otherwise(F.col("ts0")).alias("timestamp"),
    )


def upsert_ratings(stored: DataFrame, batch_accepted: DataFrame) -> DataFrame:
    """Every batch key replaces the stored row, whatever its time; new keys are added.

    Within the batch the greatest timestamp wins, then the greatest rating.
    ``stored`` holds one row per key, as a keyed table does.
    """
    return _pick(_sides(stored, batch_accepted), F.col("ts1").isNotNull())


def merge_by_event_time(stored: DataFrame, batch_accepted: DataFrame) -> DataFrame:
    """Per key the most recently rated row survives; a late batch row loses.

    Equal timestamps across sides go to the batch row; within one side, to the
    greater rating. ``stored`` holds one row per key, as a keyed table does.
    """
    take_batch = F.col("ts1").isNotNull() & (F.col("ts0").isNull() | (F.col("ts1") >= F.col("ts0")))
    return _pick(_sides(stored, batch_accepted), take_batch)


def upsert_by_key(existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Generic keyed upsert: batch rows replace existing rows of the same key.

    Rows with a null key are rejected by raising; within the batch the
    greatest ``order_by`` wins, other columns breaking ties.
    """
    keys = list(keys)
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    checked = batch.where(F.when(null_key, F.raise_error(F.lit("null key in upsert batch"))).otherwise(F.lit(True)))
    values = [c for c in existing.columns if c not in keys]
    ordering = list(order_by) + [c for c in values if c not in order_by]
    tagged = existing.select(*keys, F.lit(0).alias("_src"), *ordering).unionByName(
        checked.select(*keys, F.lit(1).alias("_src"), *ordering)
    )
    best = spread(tagged, *keys).groupBy(*keys).agg(F.max(F.struct("_src", *ordering)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values]).select(*existing.columns)


# Reference SQL (DuckDB) over the given tables.
_MERGE_CTES = f"""{CLEAN_CTES},
stored AS (SELECT user_id, movie_id, arg_max(rating, (timestamp, rating)) AS rating, MAX(timestamp) AS timestamp
           FROM clean_ratings GROUP BY user_id, movie_id),
batch_rows AS (SELECT DISTINCT user_id, movie_id, CAST(rating AS FLOAT) AS rating, timestamp FROM rating_updates
               WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL),
batch AS (SELECT user_id, movie_id, arg_max(rating, (timestamp, rating)) AS rating, MAX(timestamp) AS timestamp
          FROM batch_rows GROUP BY user_id, movie_id)"""

WRITE_KEYED_RATINGS_SQL = f"WITH {_MERGE_CTES} SELECT user_id, movie_id, rating, timestamp FROM stored"

UPSERT_RATINGS_BATCH_SQL = f"""
WITH {_MERGE_CTES}
SELECT user_id, movie_id, rating, timestamp FROM batch
UNION ALL
SELECT s.user_id, s.movie_id, s.rating, s.timestamp FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_id = s.user_id AND b.movie_id = s.movie_id)
"""

MERGE_RATINGS_BY_EVENT_TIME_SQL = f"""
WITH {_MERGE_CTES},
both_sides AS (SELECT user_id, movie_id, rating, timestamp, 0 AS src FROM stored
               UNION ALL SELECT user_id, movie_id, rating, timestamp, 1 AS src FROM batch)
SELECT user_id, movie_id, arg_max(rating, (timestamp, src, rating)) AS rating, MAX(timestamp) AS timestamp
FROM both_sides GROUP BY user_id, movie_id
"""

MOVIE_STATS_AFTER_UPSERT_SQL = f"""
WITH merged AS ({UPSERT_RATINGS_BATCH_SQL}),
{CLEAN_CTES}
SELECT m.movie_id, m.title, AVG(r.rating) AS avg_rating, COUNT(*) AS rating_count
FROM merged r JOIN clean_movies m ON r.movie_id = m.movie_id GROUP BY m.movie_id, m.title
"""
