"""Catalogue entries that list one film under several ids, brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.operators.genres import GENRE_CTES
from reelstats.schemas import GENRES


def merged_films(clean_movies: DataFrame) -> DataFrame:
    """(movie_id, title, merged_ids, genres): entries with the same title are one film.

    The smallest id names the film, which has the genres of all its entries. An empty
    title matches no other, so such entries are grouped by their own ids and not together.
    """
    labels = F.array_compact(F.array(*[F.when(F.max(F.col(g)) == 1, F.lit(g)) for g in sorted(GENRES)]))
    nameless = F.when(F.col("title") == "", F.col("movie_id"))
    return clean_movies.groupBy("title", nameless.alias("nameless")).agg(
        F.min("movie_id").alias("movie_id"),
        F.array_sort(F.collect_set("movie_id")).alias("merged_ids"),
        labels.alias("genres"),
    ).select("movie_id", "title", "merged_ids", "genres")


def film_ratings(clean_ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings of catalogue entries under the ids of their films; rows that become equal count once.

    Only films with several entries can get equal rows, so no others are compared.
    """
    links = films.select(
        F.explode("merged_ids").alias("movie_id"),
        F.col("movie_id").alias("film_id"),
        (F.size("merged_ids") > 1).alias("merged"),
    )
    moved = clean_ratings.join(broadcast_if_small(links), "movie_id").select(
        "user_id", F.col("film_id").alias("movie_id"), "rating", "timestamp", "merged"
    )
    return moved.where("not merged").union(moved.where("merged").distinct()).drop("merged")


def film_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """``films`` with rating_count and avg_rating; films without ratings have 0 and null."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    return films.join(stats, "movie_id", "left").select(
        *films.columns, F.coalesce("rating_count", F.lit(0).cast("long")).alias("rating_count"), "avg_rating"
    )


# Reference SQL (DuckDB) over the given tables.
MERGED_FILMS_SQL = f"""
WITH {GENRE_CTES},
linked AS (SELECT movie_id, title, CASE WHEN title = '' THEN movie_id
             ELSE MIN(movie_id) OVER (PARTITION BY title) END AS film_id FROM clean_movies),
labels AS (SELECT l.film_id, list_sort(list(DISTINCT g.genre)) AS genres
           FROM linked l JOIN movie_genres g ON l.movie_id = g.movie_id GROUP BY l.film_id),
moved AS (SELECT DISTINCT r.user_id, l.film_id, r.rating, r.timestamp FROM clean_ratings r JOIN linked l ON r.movie_id = l.movie_id),
stats AS (SELECT film_id, COUNT(*) AS rating_count, AVG(rating) AS avg_rating FROM moved GROUP BY film_id),
films AS (SELECT film_id, title, list_sort(list(movie_id)) AS merged_ids FROM linked GROUP BY film_id, title)
SELECT f.film_id AS movie_id, f.title, f.merged_ids, COALESCE(l.genres, []) AS genres,
       COALESCE(s.rating_count, 0) AS rating_count, s.avg_rating
FROM films f LEFT JOIN labels l ON f.film_id = l.film_id LEFT JOIN stats s ON f.film_id = s.film_id
"""
