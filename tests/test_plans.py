"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from reelstats.functions import partitions
from reelstats.operators import models
from reelstats.plans import jobs
from reelstats.plans.tables import RatingsData

CORE_JOBS = [
    jobs.movie_avg_rating, jobs.movie_rating_stats, jobs.ratings_with_titles, jobs.active_users,
    jobs.young_users, jobs.occupation_cohort, jobs.user_genres, jobs.genre_counts, jobs.favourite_genre,
    jobs.tied_favourite_users, jobs.cohort_genre_counts, jobs.occupation_favourite_genre, jobs.genre_summary,
    jobs.genre_pair_cooccurrence, jobs.user_sessions, jobs.user_activity_profile, jobs.rerated_pairs,
    jobs.ratings_quality_report, jobs.users_quality_report, jobs.parse_ratings, jobs.parse_movies,
    jobs.validate_raw_lines, jobs.top_movies_per_genre, jobs.monthly_ratings, jobs.release_year_stats,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE_JOBS, ids=[j.__name__ for j in CORE_JOBS])
def test_no_cartesian_products_or_python(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("job", [jobs.top_movies, jobs.top_movies_with_counts, jobs.preview_rows])
def test_top_k_keeps_only_k_rows_per_task(spark, sf0001, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, sf0001))


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.young_users(spark, sf0001))
    assert "PushedFilters: [IsNotNull(age), LessThan(age,20)" in plan or "LessThan(age,20)" in plan
    stats = plan_text(jobs.movie_avg_rating(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int,timestamp:bigint>" in stats


def test_upsert_is_one_aggregate_without_join(spark, sf0001):
    from reelstats.operators import merge
    from reelstats.sources.given import read_table

    stored = merge.stored_ratings(read_table(spark, sf0001, "ratings"))
    accepted, _ = merge.split_batch(read_table(spark, sf0001, "rating_updates"))
    plan = plan_text(merge.upsert_ratings(stored, accepted))
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [jobs.ratings_quality_report, jobs.genre_summary, jobs.occupation_favourite_genre, jobs.cohort_genre_counts],
    ids=lambda job: job.__name__,
)
def test_ratings_are_read_once(spark, sf0001, job):
    scans = [line for line in plan_text(job(spark, sf0001)).splitlines() if "FileScan" in line]
    assert sum("ratings.parquet" in line for line in scans) == 1


MEET_BY_USER = [
    jobs.genre_counts,
    jobs.monthly_ratings,
    jobs.genre_summary,
    jobs.tied_favourite_users,
    jobs.user_genre_shares,
    jobs.favourite_genre,
    jobs.gender_genre_avg_rating,
    jobs.occupation_favourite_genre,
]


@pytest.mark.parametrize("job", MEET_BY_USER, ids=lambda job: job.__name__)
def test_ratings_meet_by_user_only(spark, sf0001, job):
    # No second shuffle lines up the rows of a user and movie.
    assert not re.search(r"hashpartitioning\(user_id#\d+L, movie_id", plan_text(job(spark, sf0001)))


COUNT_GENRES = [
    jobs.favourite_genre,
    jobs.tied_favourite_users,
    jobs.user_genre_shares,
    jobs.genre_summary,
    jobs.gender_genre_avg_rating,
    jobs.occupation_favourite_genre,
]


@pytest.mark.parametrize("job", COUNT_GENRES, ids=lambda job: job.__name__)
def test_genres_are_counted_without_a_row_per_user_and_movie(spark, sf0001, job):
    # A table of all movies of all users would take nearly as much memory as the ratings.
    assert not re.search(r"keys=\[user_id#\d+L, movie_id#\d+L\]", plan_text(job(spark, sf0001)))


def test_holding_out_ratings_joins_by_user_only(spark, sf0001):
    pairs = models.rating_pairs(RatingsData(spark, sf0001).clean_ratings)
    for part in models.holdout_split(pairs):
        assert not re.search(r"hashpartitioning\(user_id#\d+L, movie_id", plan_text(part))


def test_more_rows_make_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_ROWS", 100)
    sizes = {
        rows: [len(part) for part in partitions.spread(spark.range(rows), "id").rdd.glom().collect()]
        for rows in (1000, 10_000)
    }
    assert [len(parts) for parts in sizes.values()] == [10, 100]
    assert all(max(parts) < 200 for parts in sizes.values())
    assert partitions.spread(spark.range(0), "id").count() == 0
