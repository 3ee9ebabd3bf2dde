"""Nested documents for stores that keep one document per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.genres import GENRE_CTES, genre_label, with_every_genre


def user_documents(clean_users: DataFrame, clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """One row per user: the profile, rating_count, avg_rating and the genres rated.

    ``genres`` lists each genre with the number of the user's ratings in it, the most
    rated first. It is empty for users without any, whose mean is null.

    Ratings are read once. Each is counted under its movie's genres and under the number
    0 that stands for all of them, so a user has at most 19 rows to collect.
    """
    counted = with_every_genre(clean_ratings, clean_movies).groupBy("user_id", "number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    total, of_genre = F.col("number") == 0, F.col("number") > 0
    per_user = counted.groupBy("user_id").agg(
        F.max(F.when(total, F.col("n"))).alias("rating_count"),
        F.max(F.when(total, F.col("s") / F.col("n"))).alias("avg_rating"),
        F.array_sort(F.collect_list(F.when(of_genre, F.struct((-F.col("n")).alias("order"), "number")))).alias("found"),
    )
    none = F.array().cast("array<struct<order:bigint,number:tinyint>>")
    genres = F.transform(
        F.coalesce("found", none), lambda g: F.struct(genre_label(g["number"]).alias("genre"), (-g["order"]).alias("ratings"))
    )
    return clean_users.join(per_user, "user_id", "left").select(
        *clean_users.columns,
        F.coalesce("rating_count", F.lit(0).cast("long")).alias("rating_count"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        genres.alias("genres"),
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document a line to a new folder; null fields are written too."""
    documents.write.option("ignoreNullFields", "false").json(path)


# Reference SQL (DuckDB) over the given tables; a document's genres are written as one text.
USER_DOCUMENTS_SQL = f"""
WITH {GENRE_CTES},
totals AS (SELECT user_id, COUNT(*) AS rating_count, AVG(rating) AS avg_rating FROM clean_ratings GROUP BY user_id),
per_genre AS (SELECT user_id, genre, COUNT(*) AS ratings FROM user_genres GROUP BY user_id, genre),
lists AS (SELECT user_id, string_agg(genre || ':' || ratings, ',' ORDER BY ratings DESC, genre) AS genres
          FROM per_genre GROUP BY user_id)
SELECT u.*, COALESCE(t.rating_count, 0) AS rating_count, t.avg_rating, COALESCE(l.genres, '') AS genres
FROM clean_users u LEFT JOIN totals t ON u.user_id = t.user_id LEFT JOIN lists l ON u.user_id = l.user_id
"""
