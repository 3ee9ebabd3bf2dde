"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import pandas as pd
import pytest

from reelstats.operators import approx
from reelstats.operators.cleaning import clean_movies, clean_ratings
from reelstats.operators.genres import user_genres
from reelstats.sources.given import read_table


@pytest.fixture(scope="module")
def ratings(spark, sf001):
    return clean_ratings(read_table(spark, sf001, "ratings")).cache()


@pytest.fixture(scope="module")
def exact(ratings) -> pd.DataFrame:
    return ratings.toPandas()


def test_distinct_raters_within_five_percent(ratings, exact):
    got = approx.approx_distinct_raters_per_movie(ratings).toPandas().set_index("movie_id").raters_estimate
    truth = exact.groupby("movie_id").user_id.nunique()
    assert set(got.index) == set(truth.index)
    assert ((got - truth).abs() <= 0.05 * truth).all()


def test_distinct_users_and_movies_within_two_percent(ratings, exact):
    got = {r[0]: r[1] for r in approx.approx_distinct_users(ratings).collect()}
    assert abs(got["users"] - exact.user_id.nunique()) <= 0.02 * exact.user_id.nunique()
    assert abs(got["movies"] - exact.movie_id.nunique()) <= 0.02 * exact.movie_id.nunique()


def test_rating_count_quantiles_within_one_percent_of_rank(ratings, exact):
    counts = exact.groupby("user_id").size()
    n = len(counts)
    for row in approx.approx_rating_count_quantiles(ratings).collect():
        q, v = row["quantile"], row["value"]
        assert v in set(counts)
        assert (counts <= v).sum() >= (q - 0.01) * n
        assert (counts >= v).sum() >= (1 - q - 0.01) * n


def test_movie_medians_within_one_percent_of_rank(ratings, exact):
    got = approx.approx_movie_median_rating(ratings).toPandas().set_index("movie_id")
    for movie_id, g in exact.groupby("movie_id"):
        n, med = len(g), got.loc[movie_id, "median_rating"]
        assert got.loc[movie_id, "rating_count"] == n
        assert med in set(g.rating)
        assert (g.rating <= med).sum() >= (0.5 - 0.01) * n
        assert (g.rating >= med).sum() >= (0.5 - 0.01) * n


def test_heavy_hitters_cover_every_movie_above_one_percent(ratings, exact):
    got = approx.approx_heavy_hitter_movies(ratings).toPandas().set_index("movie_id").count_estimate
    counts = exact.groupby("movie_id").size()
    n = len(exact)
    assert set(counts[counts > 0.01 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.009 * n].index) & set(got.index)
    for movie_id, c in got.items():
        assert abs(c - counts[movie_id]) <= 0.001 * n


def test_sampled_genre_means_track_exact_means(spark, sf001, ratings):
    movies = clean_movies(read_table(spark, sf001, "movies"))
    fanned = user_genres(ratings, movies, keep_rating=True).toPandas()
    exact_mean = fanned.groupby("genre").rating.mean()
    sizes = fanned.groupby("genre").size()
    got = approx.sampled_avg_rating_by_genre(ratings, movies, 0.01).toPandas().set_index("genre")
    assert set(got.index) <= set(sizes.index)
    assert got.sample_rows.sum() > 0
    for genre, row in got.iterrows():
        if sizes[genre] >= 100_000:
            assert abs(row.avg_rating - exact_mean[genre]) <= 0.05
            assert abs(row.sample_rows - 0.01 * sizes[genre]) <= 0.1 * 0.01 * sizes[genre]
