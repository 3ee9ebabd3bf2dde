"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
given Parquet tables of ``data_dir``, cleans them the same way, and composes
operators into one lazy plan; defaults follow the published parameters
(at least 50 ratings is active, under 20 is young, scientists aged 30 to 40,
ten top movies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.workspace import new_work_dir
from reelstats.operators import (
    approx, genres, graph, merge, models, movies, quality, reports, similarity, timeline, users,
)
from reelstats.plans import ratings_job, views
from reelstats.plans.tables import RatingsData
from reelstats.sources import lines
from reelstats.sources.csv_files import export_csv, read_csv_export
from reelstats.sources.given import GIVEN_TABLES, read_table
from reelstats.sources.table_store import TableStore
from reelstats.schemas import GENRES

# --- cleaning -----------------------------------------------------------------


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with incomplete rows and exact copies removed."""
    return RatingsData(spark, data_dir).clean_users


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with incomplete rows and exact copies removed; empty text kept."""
    return RatingsData(spark, data_dir).clean_movies


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with incomplete rows and exact copies removed, rating as float."""
    return RatingsData(spark, data_dir).clean_ratings


# --- movies -------------------------------------------------------------------


def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per rated movie id, catalogued or not."""
    return movies.movie_avg_rating(RatingsData(spark, data_dir).clean_ratings)


def movie_avg_rating_with_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per rated catalogue movie, with its title."""
    d = RatingsData(spark, data_dir)
    return movies.movie_avg_rating_with_title(d.clean_ratings, d.clean_movies)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of ratings per rated catalogue movie, with its title."""
    d = RatingsData(spark, data_dir)
    return movies.movie_rating_stats(d.clean_ratings, d.clean_movies)


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of a catalogue movie with the title attached."""
    d = RatingsData(spark, data_dir)
    return movies.ratings_with_titles(d.clean_ratings, d.clean_movies)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-averaging catalogue movies, no minimum count."""
    d = RatingsData(spark, data_dir)
    return movies.top_movies(movies.movie_rating_stats(d.clean_ratings, d.clean_movies), 10)


def top_movies_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-averaging catalogue movies, ties to more ratings."""
    d = RatingsData(spark, data_dir)
    return movies.top_movies_with_counts(movies.movie_rating_stats(d.clean_ratings, d.clean_movies), 10)


def top_movies_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated catalogue movies among those with at least 100 ratings."""
    d = RatingsData(spark, data_dir)
    stats = movies.movie_rating_stats(d.clean_ratings, d.clean_movies)
    return movies.top_movies_with_counts(stats, 10, min_ratings=100)


def shrunk_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best movies by mean rating shrunk toward the overall mean (weight 50)."""
    d = RatingsData(spark, data_dir)
    return movies.shrunk_top_movies(d.clean_ratings, d.clean_movies, 50.0, 10)


def rating_histogram_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each rating value per rated movie id."""
    return movies.rating_histogram_per_movie(RatingsData(spark, data_dir).clean_ratings)


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of catalogue movies grouped by release year."""
    d = RatingsData(spark, data_dir)
    return movies.release_year_stats(d.clean_ratings, d.clean_movies)


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by more than one catalogue movie id."""
    return movies.shared_titles(RatingsData(spark, data_dir).clean_movies)


# --- users --------------------------------------------------------------------


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 50 rating rows."""
    return users.active_users(RatingsData(spark, data_dir).clean_ratings, 50)


def young_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users younger than 20."""
    return users.young_users(RatingsData(spark, data_dir).clean_users, 20)


def occupation_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scientists aged 30 to 40 inclusive."""
    return users.occupation_cohort(RatingsData(spark, data_dir).clean_users, "scientist", 30, 40)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the active, young and scientist cohorts."""
    d = RatingsData(spark, data_dir)
    return users.cohort_sizes(
        users.active_users(d.clean_ratings, 50),
        users.young_users(d.clean_users, 20),
        users.occupation_cohort(d.clean_users, "scientist", 30, 40),
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last time."""
    return users.user_activity_profile(RatingsData(spark, data_dir).clean_ratings)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating sessions split by more than 30 minutes of inactivity."""
    return users.user_sessions(RatingsData(spark, data_dir).clean_ratings, 1800)


def age_band_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean per ten-year age band."""
    d = RatingsData(spark, data_dir)
    return users.age_band_avg_rating(d.clean_ratings, d.clean_users)


# --- genres -------------------------------------------------------------------


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and flagged genre."""
    return genres.movie_genres(RatingsData(spark, data_dir).clean_movies)


def user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating fanned out to the genres of its movie."""
    d = RatingsData(spark, data_dir)
    return genres.user_genres(d.clean_ratings, d.clean_movies)


def active_user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre fan-out of active users only."""
    d = RatingsData(spark, data_dir)
    return genres.active_user_genres(d.clean_ratings, d.clean_movies, 50)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users' fanned-out rating count per genre."""
    d = RatingsData(spark, data_dir)
    return genres.genre_counts(d.clean_ratings, d.clean_movies, 50)


def favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's most frequently rated genre."""
    d = RatingsData(spark, data_dir)
    return genres.favourite_genre(genres.genre_counts(d.clean_ratings, d.clean_movies, 50))


def favourites_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """All favourite genres numbered by descending frequency."""
    return genres.favourites_by_frequency(favourite_genre(spark, data_dir))


def tied_favourite_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users whose most rated genre is tied, with the tied genres."""
    d = RatingsData(spark, data_dir)
    return genres.tied_favourite_users(genres.genre_counts(d.clean_ratings, d.clean_movies, 50))


def user_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's share of ratings per genre."""
    d = RatingsData(spark, data_dir)
    return genres.user_genre_shares(genres.genre_counts(d.clean_ratings, d.clean_movies, 50))


def cohort_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean per genre for the young and scientist cohorts."""
    d = RatingsData(spark, data_dir)
    cohorts = {
        "young_users": users.young_users(d.clean_users, 20),
        "scientist_30_40": users.occupation_cohort(d.clean_users, "scientist", 30, 40),
    }
    return genres.cohort_genre_counts(d.clean_ratings, d.clean_movies, cohorts)


def occupation_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rated genre of each occupation."""
    d = RatingsData(spark, data_dir)
    return genres.occupation_favourite_genre(d.clean_users, d.clean_ratings, d.clean_movies)


def gender_genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, raters and mean per gender and genre."""
    d = RatingsData(spark, data_dir)
    return genres.gender_genre_avg_rating(d.clean_users, d.clean_ratings, d.clean_movies)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: ratings, raters, movies and mean rating."""
    d = RatingsData(spark, data_dir)
    return genres.genre_summary(d.clean_ratings, d.clean_movies)


def genre_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalogue movies carry each pair of genres."""
    return genres.genre_pair_cooccurrence(RatingsData(spark, data_dir).clean_movies)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best-rated movies per genre among movies with 20 or more ratings."""
    d = RatingsData(spark, data_dir)
    stats = movies.movie_rating_stats(d.clean_ratings, d.clean_movies)
    return genres.top_movies_per_genre(stats, d.clean_movies, 3, 20)


# --- raw files ----------------------------------------------------------------


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from the raw user file; malformed lines dropped."""
    return lines.parse_users(read_table(spark, data_dir, "user_lines"), lines.LENIENT)


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the raw tab-separated file; malformed lines dropped."""
    return lines.parse_ratings(read_table(spark, data_dir, "rating_lines"), lines.LENIENT)


def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies from the raw ISO-8859-1 movie file; malformed lines dropped."""
    return lines.parse_movies(read_table(spark, data_dir, "movie_lines"), lines.LENIENT)


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line of the three raw files with its reason."""
    return lines.validate_raw_lines(
        read_table(spark, data_dir, "user_lines"),
        read_table(spark, data_dir, "movie_lines"),
        read_table(spark, data_dir, "rating_lines"),
    )


def infer_delimited_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every positional field of the three raw files."""
    return (
        lines.infer_line_schema(read_table(spark, data_dir, "user_lines"), lines.USER_LINES)
        .unionByName(lines.infer_line_schema(read_table(spark, data_dir, "movie_lines"), lines.MOVIE_LINES))
        .unionByName(lines.infer_line_schema(read_table(spark, data_dir, "rating_lines"), lines.RATING_LINES))
    )


# --- quality ------------------------------------------------------------------


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three cleaned base tables."""
    d = RatingsData(spark, data_dir)
    return reports.table_counts({"users": d.clean_users, "movies": d.clean_movies, "ratings": d.clean_ratings})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten ratings rows as given, in a repeatable order."""
    return reports.preview(
        RatingsData(spark, data_dir).ratings, 10, ["user_id", "movie_id", "timestamp", "rating"]
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each kind of defect in the ratings table."""
    d = RatingsData(spark, data_dir)
    return quality.ratings_quality_report(d.ratings, d.users, d.movies)


def users_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each kind of defect in the users table."""
    return quality.users_quality_report(RatingsData(spark, data_dir).users)


def dangling_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings naming an absent user or movie, written aside and read back."""
    d = RatingsData(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.replace("dangling_ratings", quality.dangling_ratings(d.ratings, d.users, d.movies))
    return store.read("dangling_ratings")


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs rated more than once, with first and last rating."""
    return quality.rerated_pairs(RatingsData(spark, data_dir).clean_ratings)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each occupation's active users rate movies against the movies' usual mean, asked in SQL."""
    d = RatingsData(spark, data_dir)
    tables = views.ratings_views(d.clean_users, d.clean_movies, d.clean_ratings)
    return views.query_views(spark, tables, views.OCCUPATION_LENIENCY, views.OCCUPATION_LENIENCY_VIEWS)


# --- stored tables ------------------------------------------------------------


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and store the three raw files; report stored sizes."""
    store = TableStore(spark, new_work_dir(spark, "ingest"))
    return ratings_job.ingest_raw_files(
        spark,
        read_table(spark, data_dir, "user_lines"),
        read_table(spark, data_dir, "movie_lines"),
        read_table(spark, data_dir, "rating_lines"),
        store,
    )


def reconcile_files_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count where the raw files and the stored base tables agree, lack rows or differ."""
    d = RatingsData(spark, data_dir)
    files = ratings_job.parse_and_clean(d.raw("user_lines"), d.raw("movie_lines"), d.raw("rating_lines"))
    tables = ratings_job.clean_given(d.users, d.movies, d.ratings)
    return ratings_job.reconcile(files, tables, TableStore(spark, new_work_dir(spark, "reconcile")))


def build_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and export the eight result tables; report their sizes."""
    d = RatingsData(spark, data_dir)
    work = new_work_dir(spark, "results")
    return ratings_job.build_result_tables(
        spark, d.users, d.movies, d.ratings, TableStore(spark, f"{work}/tables"), f"{work}/csv"
    )


def ratings_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to eleven stored tables, exported and validated."""
    work = new_work_dir(spark, "ratings-job")
    return ratings_job.run_ratings_job(
        spark,
        read_table(spark, data_dir, "user_lines"),
        read_table(spark, data_dir, "movie_lines"),
        read_table(spark, data_dir, "rating_lines"),
        TableStore(spark, f"{work}/tables"),
        f"{work}/csv",
    )


def validate_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the seven given tables and one absent table; report each."""
    names = GIVEN_TABLES + ["top_10_movies"]
    return ratings_job.validate_tables(spark, lambda name: read_table(spark, data_dir, name), names)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export movie averages with titles as one headered CSV and read it back."""
    result = movie_avg_rating_with_title(spark, data_dir)
    path = export_csv(result, f"{new_work_dir(spark, 'export')}/movie_avg_rating_with_title")
    return read_csv_export(spark, path, result.schema)


def write_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean base tables by key; return the stored ratings."""
    d = RatingsData(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "keyed"))
    return ratings_job.stored_keyed_tables(spark, d.users, d.movies, d.ratings, store)


def _keyed_store(spark: SparkSession, d: RatingsData) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, "keyed"))
    store.replace("ratings", merge.stored_ratings(d.ratings))
    return store


def upsert_ratings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings after the batch of changes replaced rows by key."""
    d = RatingsData(spark, data_dir)
    return ratings_job.apply_rating_batch(_keyed_store(spark, d), d.rating_updates, by_event_time=False)


def merge_ratings_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings after the batch merged so the latest rating per pair wins."""
    d = RatingsData(spark, data_dir)
    return ratings_job.apply_rating_batch(_keyed_store(spark, d), d.rating_updates, by_event_time=True)


def movie_stats_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie means and counts refreshed after the batch of changes is merged."""
    d = RatingsData(spark, data_dir)
    store = _keyed_store(spark, d)
    ratings_job.apply_rating_batch(store, d.rating_updates, by_event_time=False)
    return ratings_job.refreshed_movie_stats(store, d.clean_movies)


# --- approximate statistics ---------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie id (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_raters_per_movie(RatingsData(spark, data_dir).clean_ratings)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and distinct movies in the ratings."""
    return approx.approx_distinct_users(RatingsData(spark, data_dir).clean_ratings)


def approx_rating_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per user."""
    return approx.approx_rating_count_quantiles(RatingsData(spark, data_dir).clean_ratings)


def approx_movie_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating and exact count per rated movie id."""
    return approx.approx_movie_median_rating(RatingsData(spark, data_dir).clean_ratings)


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding more than 1% of all ratings, found in bounded memory."""
    return approx.approx_heavy_hitter_movies(RatingsData(spark, data_dir).clean_ratings)


def sampled_avg_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre mean ratings estimated from a 1% sample of the genre fan-out."""
    d = RatingsData(spark, data_dir)
    return approx.sampled_avg_rating_by_genre(d.clean_ratings, d.clean_movies, 0.01)


# --- time -----------------------------------------------------------------------


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per catalogue movie and UTC month."""
    d = RatingsData(spark, data_dir)
    return timeline.movie_rating_trend(d.clean_ratings, d.clean_movies)


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre and UTC month."""
    d = RatingsData(spark, data_dir)
    return timeline.genre_rating_trend(d.clean_ratings, d.clean_movies)


def occupation_age_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, raters and mean per occupation and ten-year age band."""
    d = RatingsData(spark, data_dir)
    return users.occupation_age_band_ratings(d.clean_ratings, d.clean_users)


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, raters, movies and mean rating per UTC month."""
    return timeline.monthly_ratings(RatingsData(spark, data_dir).clean_ratings)


def user_retention_by_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who started in a month rate again in each later month."""
    return timeline.user_retention_by_first_month(RatingsData(spark, data_dir).clean_ratings)


# --- graph ----------------------------------------------------------------------


def co_rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the user-movie rating graph."""
    return graph.co_rating_components(RatingsData(spark, data_dir).clean_ratings)


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank score of every rated movie on the user-movie rating graph."""
    return graph.movie_pagerank(RatingsData(spark, data_dir).clean_ratings)


# --- models ---------------------------------------------------------------------


def baseline_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and regularised movie and user rating offsets."""
    return models.baseline_predictor(RatingsData(spark, data_dir).clean_ratings)


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's held-out latest rating; the fitted model is saved."""
    model_path = f"{new_work_dir(spark, 'models')}/baseline"
    return models.predict_held_out(RatingsData(spark, data_dir).clean_ratings, model_path)


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated catalogue movies for every active user."""
    d = RatingsData(spark, data_dir)
    train, _ = models.holdout_split(models.rating_pairs(d.clean_ratings))
    active = users.active_users(d.clean_ratings, 50)
    return models.recommend_by_taste(train, active, d.clean_movies, k=10)


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users clustered by their genre shares into eight taste groups."""
    d = RatingsData(spark, data_dir)
    counts = genres.genre_counts(d.clean_ratings, d.clean_movies, 50)
    return models.taste_clusters(counts, GENRES, k=8)


# --- movie pairs ----------------------------------------------------------------


def co_rated_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred catalogue movie pairs with the most common raters."""
    d = RatingsData(spark, data_dir)
    return similarity.co_rated_movie_pairs(d.complete_ratings, d.clean_movies, 100)


def movie_similarity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie's ten most cosine-similar movies (five common raters or more)."""
    d = RatingsData(spark, data_dir)
    return similarity.movie_similarity_neighbours(d.complete_ratings, d.clean_movies, 10, 5)
