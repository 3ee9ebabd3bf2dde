"""Per-movie statistics and rankings over clean ratings.

Ratings are aggregated per movie first and only then joined to the catalogue,
so the join sees one row per movie on each side, and the hot movie that
draws a large share of all ratings is folded by map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.ranking import top_k
from reelstats.operators.cleaning import CLEAN_CTES

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# A release date written as dd-Mon-yyyy, e.g. 04-Oct-2011.
RELEASE_DATE_PATTERN = rf"^[0-9]{{2}}-({_MONTHS})-[0-9]{{4}}\z"


def movie_titles(clean_movies: DataFrame) -> DataFrame:
    """(movie_id, title): one row per catalogue movie after cleaning."""
    return clean_movies.select("movie_id", "title")


def movie_avg_rating(clean_ratings: DataFrame) -> DataFrame:
    """Mean rating of every rated movie id, catalogued or not."""
    return clean_ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def _per_movie(clean_ratings: DataFrame) -> DataFrame:
    return clean_ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def movie_rating_stats(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Mean and count of ratings of every rated catalogue movie, with its title."""
    stats = _per_movie(clean_ratings)
    return stats.join(movie_titles(clean_movies), "movie_id").select(
        "movie_id", "title", "avg_rating", "rating_count"
    )


def movie_avg_rating_with_title(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Mean rating of every rated catalogue movie; shared titles stay apart."""
    return movie_rating_stats(clean_ratings, clean_movies).select("movie_id", "title", "avg_rating")


def ratings_with_titles(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Every rating of a catalogue movie with that movie's title attached.

    The catalogue side is broadcast when a count proves it small, so the large
    ratings side is never shuffled on the skewed movie key.
    """
    titles = broadcast_if_small(movie_titles(clean_movies))
    return clean_ratings.join(titles, "movie_id").select(
        "user_id", "movie_id", "rating", "timestamp", "title"
    )


def top_movies(stats: DataFrame, k: int = 10) -> DataFrame:
    """Highest averages, no minimum count; ties to the lower movie id."""
    return top_k(
        stats.select("movie_id", "title", "avg_rating"),
        [F.desc("avg_rating"), F.asc("movie_id")],
        k,
    )


def top_movies_with_counts(stats: DataFrame, k: int = 10, min_ratings: int = 0) -> DataFrame:
    """Highest averages; ties to more ratings, then the lower movie id."""
    candidates = stats if min_ratings <= 0 else stats.where(F.col("rating_count") >= min_ratings)
    return top_k(
        candidates.select("movie_id", "title", "avg_rating", "rating_count"),
        [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movie_id")],
        k,
    )


def shrunk_top_movies(
    clean_ratings: DataFrame, clean_movies: DataFrame, prior_weight: float = 50.0, k: int = 10
) -> DataFrame:
    """Top movies by mean rating shrunk toward the overall mean.

    score = (C * mu + sum) / (C + n): a movie with few ratings stays near the
    overall mean ``mu`` and cannot lead on a single high rating.
    """
    stats = _per_movie(clean_ratings).join(movie_titles(clean_movies), "movie_id")
    # The overall mean is one row, summed up in every task first.
    mean = stats.agg((F.sum("rating_sum") / F.sum("rating_count")).alias("mu"))
    with_mu = stats.withColumn("mu", mean.scalar())
    scored = with_mu.select(
        "movie_id",
        "title",
        ((F.lit(prior_weight) * F.col("mu") + F.col("rating_sum")) / (F.lit(prior_weight) + F.col("rating_count"))).alias("score"),
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        "rating_count",
    )
    return top_k(scored, [F.desc("score"), F.desc("rating_count"), F.asc("movie_id")], k)


def rating_histogram_per_movie(clean_ratings: DataFrame) -> DataFrame:
    """How many times each movie received each rating value."""
    return clean_ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rating_count"))


def release_year_stats(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Ratings of catalogue movies grouped by the year in their release date."""
    dated = clean_movies.where(F.col("release_date").rlike(RELEASE_DATE_PATTERN)).select(
        "movie_id", F.substring("release_date", 8, 4).cast("int").alias("release_year")
    )
    per_movie = _per_movie(clean_ratings)
    joined = per_movie.join(dated, "movie_id")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("rated_movies"),
        F.sum("rating_count").alias("rating_count"),
        (F.sum("rating_sum") / F.sum("rating_count")).cast("double").alias("avg_rating"),
    )


def shared_titles(clean_movies: DataFrame) -> DataFrame:
    """Titles carried by two or more movie ids, with the ids in ascending order."""
    grouped = clean_movies.groupBy("title").agg(
        F.countDistinct("movie_id").alias("movie_count"),
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids"),
    )
    return grouped.where(F.col("movie_count") >= 2)


# Reference SQL (DuckDB) over the given tables, one per query above.
MOVIE_AVG_RATING_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, AVG(rating) AS avg_rating FROM clean_ratings GROUP BY movie_id
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {CLEAN_CTES},
stats AS (SELECT movie_id, AVG(rating) AS avg_rating, COUNT(rating) AS rating_count
          FROM clean_ratings GROUP BY movie_id)
SELECT s.movie_id, m.title, s.avg_rating, s.rating_count
FROM stats s JOIN clean_movies m ON s.movie_id = m.movie_id
"""

MOVIE_AVG_RATING_WITH_TITLE_SQL = f"""
SELECT movie_id, title, avg_rating FROM ({MOVIE_RATING_STATS_SQL})
"""

RATINGS_WITH_TITLES_SQL = f"""
WITH {CLEAN_CTES}
SELECT r.user_id, r.movie_id, r.rating, r.timestamp, m.title
FROM clean_ratings r JOIN clean_movies m ON r.movie_id = m.movie_id
"""

TOP_MOVIES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, movie_id) AS INT) AS rank,
       movie_id, title, avg_rating
FROM ({MOVIE_RATING_STATS_SQL})
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

TOP_MOVIES_WITH_COUNTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, title, avg_rating, rating_count
FROM ({MOVIE_RATING_STATS_SQL})
ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 10
"""

TOP_MOVIES_MIN_RATINGS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, title, avg_rating, rating_count
FROM ({MOVIE_RATING_STATS_SQL}) WHERE rating_count >= 100
ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 10
"""

SHRUNK_TOP_MOVIES_SQL = f"""
WITH {CLEAN_CTES},
stats AS (SELECT r.movie_id, m.title, SUM(r.rating) AS s, COUNT(*) AS n
          FROM clean_ratings r JOIN clean_movies m ON r.movie_id = m.movie_id
          GROUP BY r.movie_id, m.title),
mu AS (SELECT SUM(s) / SUM(n) AS mu FROM stats),
scored AS (SELECT movie_id, title, (50 * mu + s) / (50 + n) AS score, s / n AS avg_rating,
                  n AS rating_count FROM stats, mu)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, title, score, avg_rating, rating_count
FROM scored ORDER BY score DESC, rating_count DESC, movie_id LIMIT 10
"""

RATING_HISTOGRAM_PER_MOVIE_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, rating, COUNT(*) AS rating_count FROM clean_ratings GROUP BY movie_id, rating
"""

RELEASE_YEAR_STATS_SQL = f"""
WITH {CLEAN_CTES},
dated AS (SELECT movie_id, CAST(substr(release_date, 8, 4) AS INT) AS release_year
          FROM clean_movies WHERE regexp_matches(release_date, '{RELEASE_DATE_PATTERN}'))
SELECT d.release_year, COUNT(DISTINCT r.movie_id) AS rated_movies, COUNT(*) AS rating_count,
       AVG(r.rating) AS avg_rating
FROM clean_ratings r JOIN dated d ON r.movie_id = d.movie_id
GROUP BY d.release_year
"""

SHARED_TITLES_SQL = f"""
WITH {CLEAN_CTES}
SELECT title, COUNT(DISTINCT movie_id) AS movie_count, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM clean_movies GROUP BY title HAVING COUNT(DISTINCT movie_id) >= 2
"""
