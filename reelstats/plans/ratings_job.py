"""The ratings job: raw text files to stored base and result tables, then validation.

Steps, each restartable:

1. Parse the three raw files (lenient: malformed lines are set aside with a
   reason; strict: the first malformed line fails the job before any write).
2. Clean: drop rows with nulls, keep one copy of equal rows.
3. Store the base tables (upserted by key when the job keeps keyed tables).
4. Compute the eight result tables from the cleaned tables, replace each
   stored result, and export each as one headered CSV file.
5. Read every stored table back and report status, size and column count.

Every table write commits a new version that readers see only once it is
complete (see ``TableStore``), so a job stopped at any point leaves each
table at its previous complete contents, and running it again on the same
input stores exactly what one uninterrupted run stores.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.workspace import stored
from reelstats.operators import cleaning, genres, merge, movies, quality, users
from reelstats.sources import lines
from reelstats.sources.csv_files import export_csv
from reelstats.sources.table_store import TableStore
from reelstats.schemas import MOVIES_KEY, RATINGS_KEY, USERS_KEY

log = logging.getLogger(__name__)

BASE_TABLES = ["users", "movies", "ratings"]
RESULT_TABLES = [
    "movie_avg_rating",
    "movie_avg_rating_with_title",
    "top_10_movies",
    "top_10_movies_ratingcounts",
    "active_users",
    "favourite_genre",
    "young_users",
    "scientist_30_40",
]
TABLE_KEYS = {
    "users": USERS_KEY,
    "movies": MOVIES_KEY,
    "ratings": RATINGS_KEY,
    "movie_avg_rating": MOVIES_KEY,
    "movie_avg_rating_with_title": MOVIES_KEY,
    "top_10_movies": MOVIES_KEY,
    "top_10_movies_ratingcounts": MOVIES_KEY,
    "active_users": USERS_KEY,
    "favourite_genre": USERS_KEY,
    "young_users": USERS_KEY,
    "scientist_30_40": USERS_KEY,
}

SIZE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

VALIDATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


@dataclass
class CleanTables:
    users: DataFrame
    movies: DataFrame
    ratings: DataFrame

    def persist(self) -> "CleanTables":
        """Keep the cleaned tables for reuse by every result (spilling to disk)."""
        for df in (self.users, self.movies, self.ratings):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in (self.users, self.movies, self.ratings):
            df.unpersist()


def clean_given(users_df: DataFrame, movies_df: DataFrame, ratings_df: DataFrame) -> CleanTables:
    """Clean typed base tables (as given, ratings with integer stars)."""
    return CleanTables(
        cleaning.clean_users(users_df), cleaning.clean_movies(movies_df), cleaning.clean_ratings(ratings_df)
    )


def parse_and_clean(
    user_lines: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame, mode: str = lines.LENIENT
) -> CleanTables:
    """Parse the raw files and clean the parsed tables."""
    return CleanTables(
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(lines.parse_users(user_lines, mode))),
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(lines.parse_movies(movie_lines, mode))),
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(lines.parse_ratings(rating_lines, mode))),
    )


def reconcile(files: CleanTables, tables: CleanTables, store: TableStore) -> DataFrame:
    """Count the rows that files and tables share, that one side lacks, and the keys in conflict.

    Rows found on one side only are stored as ``one_sided_<table>``, with their side.
    """
    keys = {"users": USERS_KEY, "movies": MOVIES_KEY, "ratings": RATINGS_KEY}
    report = None
    for name, key in keys.items():
        compared = stored(quality.compare_rows(getattr(files, name), getattr(tables, name)), f"compared_{name}")
        store.replace(f"one_sided_{name}", compared.where(F.col("in_file") != F.col("in_table")))
        part = quality.agreement(compared, name, key)
        report = part if report is None else report.unionByName(part)
    return report


class AnnotatedLines:
    """The three raw files annotated once (fields typed, malformed reason set).

    Persisted (spilling to disk) while a job parses and sets lines aside, so
    each raw file is read once.
    """

    FORMATS = {"users": lines.USER_LINES, "movies": lines.MOVIE_LINES, "ratings": lines.RATING_LINES}

    def __init__(self, user_lines: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame):
        raw = {"users": user_lines, "movies": movie_lines, "ratings": rating_lines}
        self.frames = {
            name: lines.annotate(df, self.FORMATS[name]).persist(StorageLevel.MEMORY_AND_DISK)
            for name, df in raw.items()
        }

    def clean(self) -> CleanTables:
        typed = {name: lines.typed_rows(df, self.FORMATS[name]) for name, df in self.frames.items()}
        return CleanTables(*[
            cleaning.drop_duplicate_rows(cleaning.drop_incomplete(typed[name]))
            for name in ("users", "movies", "ratings")
        ])

    def set_aside(self) -> DataFrame:
        parts = [lines.set_aside(df, self.FORMATS[name]) for name, df in self.frames.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def first_malformed(self):
        return self.set_aside().limit(1).collect()

    def unpersist(self) -> None:
        for df in self.frames.values():
            df.unpersist()


def result_tables(clean: CleanTables, k: int = 10, min_ratings: int = 50) -> dict[str, DataFrame]:
    """The eight published results, all from the same cleaned tables."""
    stats = movies.movie_rating_stats(clean.ratings, clean.movies)
    counts = genres.genre_counts(clean.ratings, clean.movies, min_ratings)
    return {
        "movie_avg_rating": movies.movie_avg_rating(clean.ratings),
        "movie_avg_rating_with_title": stats.select("movie_id", "title", "avg_rating"),
        "top_10_movies": movies.top_movies(stats, k),
        "top_10_movies_ratingcounts": movies.top_movies_with_counts(stats, k),
        "active_users": users.active_users(clean.ratings, min_ratings),
        "favourite_genre": genres.favourite_genre(counts),
        "young_users": users.young_users(clean.users, 20),
        "scientist_30_40": users.occupation_cohort(clean.users, "scientist", 30, 40),
    }


def _size_report(spark: SparkSession, sizes: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(sizes), SIZE_SCHEMA)


def check_strict(user_lines: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame) -> None:
    """Fail before any write if a raw file holds a malformed line."""
    _fail_on(lines.validate_raw_lines(user_lines, movie_lines, rating_lines).limit(1).collect())


def _fail_on(bad_rows) -> None:
    if bad_rows:
        row = bad_rows[0]
        raise ValueError(f"malformed {row['source']} line ({row['reason']}): {row['line']!r}")


def ingest_raw_files(
    spark: SparkSession,
    user_lines: DataFrame,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    store: TableStore,
    mode: str = lines.LENIENT,
) -> DataFrame:
    """Parse, clean and store the base tables; report (table_name, row_count).

    Malformed lines are stored aside in ``rejected_lines`` with their reason.
    Each base table is replaced as a whole, so rerunning stores the same rows.
    """
    annotated = AnnotatedLines(user_lines, movie_lines, rating_lines)
    try:
        if mode == lines.STRICT:
            _fail_on(annotated.first_malformed())
        clean = annotated.clean()
        store.replace("rejected_lines", annotated.set_aside())
        sizes = []
        for name, df in (("users", clean.users), ("movies", clean.movies), ("ratings", clean.ratings)):
            store.replace(name, df)
            sizes.append((name, store.read(name).count()))
    finally:
        annotated.unpersist()
    return _size_report(spark, sizes)


def build_result_tables(
    spark: SparkSession,
    users_df: DataFrame,
    movies_df: DataFrame,
    ratings_df: DataFrame,
    store: TableStore,
    export_root: str | None = None,
) -> DataFrame:
    """Compute, store and export the eight result tables; report their sizes.

    The base tables are cleaned once and persisted for reuse by all eight.
    """
    clean = clean_given(users_df, movies_df, ratings_df).persist()
    try:
        sizes = []
        for name, df in result_tables(clean).items():
            store.replace(name, df)
            stored = store.read(name)
            if export_root is not None:
                export_csv(stored, f"{export_root}/{name}")
            sizes.append((name, stored.count()))
    finally:
        clean.unpersist()
    return _size_report(spark, sizes)


def run_ratings_job(
    spark: SparkSession,
    user_lines: DataFrame,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    store: TableStore,
    export_root: str | None = None,
    mode: str = lines.LENIENT,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """The whole job from raw files to eleven stored tables and a validation report.

    Base tables are upserted by key; of a user's ratings of one movie the latest is stored,
    then the greatest. Results are computed from all parsed, cleaned rows and replace the
    stored results. Every table is exported as CSV, result tables as one file each, and read back.
    ``on_step`` is called with each step's name before it starts.
    """
    step = on_step or (lambda name: None)
    annotated = AnnotatedLines(user_lines, movie_lines, rating_lines)
    clean = None
    try:
        if mode == lines.STRICT:
            _fail_on(annotated.first_malformed())
        clean = annotated.clean().persist()
        step("rejected_lines")
        store.replace("rejected_lines", annotated.set_aside())
        base = {"users": clean.users, "movies": clean.movies, "ratings": clean.ratings}
        for name in BASE_TABLES:
            step(name)
            store.upsert(name, base[name], TABLE_KEYS[name], ["timestamp", "rating"] if name == "ratings" else [])
        for name, df in result_tables(clean).items():
            step(name)
            # A keyed table has no order, so the place in the ranking is left out.
            store.replace(name, df.drop("rank"))
        if export_root is not None:
            for name in BASE_TABLES + RESULT_TABLES:
                step(f"export:{name}")
                export_csv(store.read(name), f"{export_root}/{name}", single_file=name in RESULT_TABLES)
    finally:
        if clean is not None:
            clean.unpersist()
        annotated.unpersist()
    step("validate")
    report = validate_tables(spark, store.read, BASE_TABLES + RESULT_TABLES)
    return report.select("table_name", "status", "row_count", "column_count")


def movie_stats_from_files(
    spark: SparkSession, users_path: str, ratings_path: str, movies_path: str, store: TableStore
) -> DataFrame:
    """Every rated movie's title, mean rating and number of ratings, from three delimited text files.

    The typed tables and the malformed lines are stored on the way. Repeated movie lines
    don't multiply ratings: these are averaged per movie before titles are attached.
    """
    raw = [lines.read_lines(spark, path).withColumn("value", value) for path, value in (
        (users_path, F.col("value")), (movies_path, F.col("value").cast("binary")), (ratings_path, F.col("value")),
    )]
    ingest_raw_files(spark, *raw, store)
    titles = store.read("movies").select("movie_id", "title").distinct()
    return movies.movie_rating_stats(store.read("ratings"), titles)


def validate_tables(
    spark: SparkSession,
    reader: Callable[[str], DataFrame],
    names: Sequence[str],
    preview_rows: int = 10,
) -> DataFrame:
    """Read each named table back: status, full row count, column count, error.

    A table that cannot be read gets status 'failed' and its error message;
    the remaining names are still checked. A short preview of each readable
    table is logged.
    """
    report = []
    for name in names:
        try:
            df = reader(name)
            count = df.count()
            preview = df.limit(preview_rows).collect()
            log.info("table %s: %d rows, schema %s, preview %s", name, count, df.schema.simpleString(), preview)
            report.append((name, "ok", count, len(df.columns), None))
        except Exception as exc:  # every failure is reported, none stops the check
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            report.append((name, "failed", None, None, message))
    return spark.createDataFrame(report, VALIDATION_SCHEMA)


def stored_keyed_tables(
    spark: SparkSession, users_df: DataFrame, movies_df: DataFrame, ratings_df: DataFrame, store: TableStore
) -> DataFrame:
    """Store the clean base tables by key with lower-case columns; read back ratings.

    A ratings key met more than once keeps the row with the greatest
    timestamp, then the greatest rating.
    """
    clean = clean_given(users_df, movies_df, ratings_df)
    store.upsert("users", clean.users, USERS_KEY)
    store.upsert("movies", clean.movies, MOVIES_KEY)
    store.upsert("ratings", clean.ratings, RATINGS_KEY, ["timestamp", "rating"])
    return store.read("ratings")


def apply_rating_batch(
    store: TableStore, batch: DataFrame, by_event_time: bool = False
) -> DataFrame:
    """Merge a batch of rating changes into the stored ratings table.

    Rows with a null are stored aside in ``rejected_rating_updates``. The merged
    table is committed as a new version only when complete, so the stored
    ratings are never half-written and keep their old contents until then.
    Returns the stored ratings read back.
    """
    accepted, rejected = merge.split_batch(batch)
    store.replace("rejected_rating_updates", rejected)
    stored = store.read("ratings")
    merged = (
        merge.merge_by_event_time(stored, accepted) if by_event_time else merge.upsert_ratings(stored, accepted)
    )
    store.replace("ratings", merged)
    return store.read("ratings")


def refreshed_movie_stats(store: TableStore, clean_movies: DataFrame) -> DataFrame:
    """Recompute and replace stored movie statistics from the stored ratings."""
    stats = movies.movie_rating_stats(store.read("ratings"), clean_movies)
    store.replace("movie_rating_stats", stats)
    return store.read("movie_rating_stats")
