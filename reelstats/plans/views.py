"""SQL over named tables: any DataFrames, and views defined on top of them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import genres, movies, users


@contextmanager
def named_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Expose DataFrames under names for a while; views of the caller with these names return after it."""
    hidden = {view.name: spark.table(view.name) for view in spark.catalog.listTables() if view.isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)


def query_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, derived: Mapping[str, str] | None = None
) -> DataFrame:
    """Answer ``sql`` over the named tables and over ``derived``: views by name, each on earlier ones.

    Views are lazy: the whole chain becomes one plan, so column pruning and filters
    reach the scans of the base tables. Names are resolved at once, so the result
    stays valid when the views are gone.
    """
    known = dict(tables)
    for name, definition in (derived or {}).items():
        with named_views(spark, known):
            known[name] = spark.sql(definition)
    with named_views(spark, known):
        return spark.sql(sql)


def ratings_views(clean_users: DataFrame, clean_movies: DataFrame, clean_ratings: DataFrame) -> dict[str, DataFrame]:
    """The cleaned base tables and the tables that analysts ask for most, by name."""
    return {
        "users": clean_users,
        "movies": clean_movies,
        "ratings": clean_ratings,
        "movie_stats": movies.movie_rating_stats(clean_ratings, clean_movies),
        "movie_genres": genres.movie_genres(clean_movies),
        "active_users": users.active_users(clean_ratings),
    }


# For each occupation, how its active users' ratings compare with those of everyone.
OCCUPATION_LENIENCY_VIEWS = {
    "rated_by_active": """
        select u.occupation, r.rating, s.avg_rating as usual
        from ratings r
        join active_users a using (user_id)
        join users u using (user_id)
        join movie_stats s using (movie_id)
    """,
}
OCCUPATION_LENIENCY = """
    select occupation, count(*) as rating_count, avg(rating - usual) as leniency
    from rated_by_active
    group by occupation
"""
