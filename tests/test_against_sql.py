"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reelstats.operators import cleaning, genres, merge, movies, users
from reelstats.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.clean_users, cleaning.CLEAN_USERS_SQL),
    (jobs.clean_movies, cleaning.CLEAN_MOVIES_SQL),
    (jobs.clean_ratings, cleaning.CLEAN_RATINGS_SQL),
    (jobs.movie_avg_rating, movies.MOVIE_AVG_RATING_SQL),
    (jobs.movie_avg_rating_with_title, movies.MOVIE_AVG_RATING_WITH_TITLE_SQL),
    (jobs.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (jobs.ratings_with_titles, movies.RATINGS_WITH_TITLES_SQL),
    (jobs.top_movies, movies.TOP_MOVIES_SQL),
    (jobs.top_movies_with_counts, movies.TOP_MOVIES_WITH_COUNTS_SQL),
    (jobs.top_movies_min_ratings, movies.TOP_MOVIES_MIN_RATINGS_SQL),
    (jobs.shrunk_top_movies, movies.SHRUNK_TOP_MOVIES_SQL),
    (jobs.rating_histogram_per_movie, movies.RATING_HISTOGRAM_PER_MOVIE_SQL),
    (jobs.release_year_stats, movies.RELEASE_YEAR_STATS_SQL),
    (jobs.shared_titles, movies.SHARED_TITLES_SQL),
    (jobs.active_users, users.ACTIVE_USERS_SQL),
    (jobs.young_users, users.YOUNG_USERS_SQL),
    (jobs.occupation_cohort, users.OCCUPATION_COHORT_SQL),
    (jobs.cohort_sizes, users.COHORT_SIZES_SQL),
    (jobs.user_activity_profile, users.USER_ACTIVITY_PROFILE_SQL),
    (jobs.user_sessions, users.USER_SESSIONS_SQL),
    (jobs.age_band_avg_rating, users.AGE_BAND_AVG_RATING_SQL),
    (jobs.movie_genres, genres.MOVIE_GENRES_SQL),
    (jobs.user_genres, genres.USER_GENRES_SQL),
    (jobs.active_user_genres, genres.ACTIVE_USER_GENRES_SQL),
    (jobs.genre_counts, genres.GENRE_COUNTS_SQL),
    (jobs.favourite_genre, genres.FAVOURITE_GENRE_SQL),
    (jobs.favourites_by_frequency, genres.FAVOURITES_BY_FREQUENCY_SQL),
    (jobs.tied_favourite_users, genres.TIED_FAVOURITE_USERS_SQL),
    (jobs.user_genre_shares, genres.USER_GENRE_SHARES_SQL),
    (jobs.cohort_genre_counts, genres.COHORT_GENRE_COUNTS_SQL),
    (jobs.occupation_favourite_genre, genres.OCCUPATION_FAVOURITE_GENRE_SQL),
    (jobs.gender_genre_avg_rating, genres.GENDER_GENRE_AVG_RATING_SQL),
    (jobs.genre_summary, genres.GENRE_SUMMARY_SQL),
    (jobs.genre_pair_cooccurrence, genres.GENRE_PAIR_COOCCURRENCE_SQL),
    (jobs.top_movies_per_genre, genres.TOP_MOVIES_PER_GENRE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
