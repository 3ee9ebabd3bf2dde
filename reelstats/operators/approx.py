"""Approximate statistics in one pass and bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a stated
  relative standard deviation; the sketch merges map-side, so a hot movie
  costs one fixed-size sketch per task.
* quantiles and medians: Greenwald-Khanna summaries (``percentile_approx``)
  whose rank error is 1/accuracy.
* heavy hitters: the frequent-items sketch (``freqItems``) bounds the
  candidates to at most 1/support ids; their counts are then made exact.
* sampling: independent Bernoulli draws per row (``sample``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.genres import genre_links

# Relative standard deviations: at least 4 standard errors fit inside the allowed error.
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters_per_movie(clean_ratings: DataFrame) -> DataFrame:
    """Distinct raters of every movie id that has ratings.

    Most movies have few raters, where a single collision in a sketch is an error of
    many percent. Counting the distinct pairs is exact, and they are combined before
    the shuffle.
    """
    pairs = clean_ratings.select("movie_id", "user_id").distinct()
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("raters_estimate"))


def approx_distinct_users(clean_ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user ids and movie ids of the ratings, as two rows."""
    wide = clean_ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("movies"),
    )
    return wide.unpivot([], ["users", "movies"], "entity", "distinct_estimate")


def approx_rating_count_quantiles(
    clean_ratings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the number of ratings per user."""
    per_user = clean_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    values = per_user.agg(F.percentile_approx("c", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("value").cast("long")
    )


def approx_movie_median_rating(clean_ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median rating and exact rating count of every rated movie id."""
    return clean_ratings.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("float").alias("median_rating"),
        F.count(F.lit(1)).alias("rating_count"),
    )


def approx_heavy_hitter_movies(clean_ratings: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Movies holding more than ``share`` of all ratings, with their counts.

    The frequent-items sketch over movie ids returns every id above
    ``share - slack`` (possibly with extras) in bounded memory; that short
    candidate list, at most 1/(share - slack) ids, is broadcast and counted
    exactly in the same pass that counts all rows.
    """
    support = share - slack
    candidates = (
        clean_ratings.stat.freqItems(["movie_id"], support)
        .select(F.explode("movie_id_freqItems").alias("movie_id"))
    )
    counted = clean_ratings.select("movie_id").join(
        F.broadcast(candidates.withColumn("candidate", F.lit(True))), "movie_id", "left"
    )
    per_candidate = counted.groupBy(
        F.when(F.col("candidate"), F.col("movie_id")).alias("movie_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    # per_candidate has at most one row per candidate plus one: a bounded window.
    with_total = per_candidate.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
    return with_total.where(
        F.col("movie_id").isNotNull() & (F.col("n") > F.lit(share) * F.col("total"))
    ).select("movie_id", F.col("n").alias("count_estimate"))


def sampled_avg_rating_by_genre(
    clean_ratings: DataFrame, clean_movies: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each genre's mean rating estimated from a Bernoulli sample of fanned-out ratings."""
    fanned = clean_ratings.join(genre_links(clean_movies), "movie_id").select("genre", "rating")
    sampled = fanned.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sampled.groupBy("genre").agg(
        F.count(F.lit(1)).alias("sample_rows"), F.avg("rating").alias("avg_rating")
    )
