"""Hand-built raw files with boundary cases, run through parsing and every operator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.ranking import number_rows
from reelstats.operators import cleaning, genres, merge, movies, users
from reelstats.sources import lines

USER_LINES = [
    "1|19|F|student|00501",
    "2|20|M|student|K1A0B",
    "3|30|F|scientist|10001",
    "4|40|M|scientist|10002",
    "5|29|M|scientist|10003",
    "6|41|F|scientist|10004",
    "7|35|M|Scientist|10005",
    "1|19|F|student|00501",
]

_FLAGS = {
    10: ["Action", "Drama"],
    20: ["Comedy"],
    30: ["unknown"],
    40: ["Drama"],
    50: ["Western"],
}
_TITLES = {
    10: "Long Road, The (1990)",
    20: 'Café "Nord" (1991)',
    30: "Untitled",
    40: "Long Road, The (1990)",
    50: "Unseen (1993)",
}


def _movie_line(movie_id: int) -> str:
    from reelstats.schemas import FLAG_COLUMNS

    flags = ["1" if c in _FLAGS[movie_id] else "0" for c in FLAG_COLUMNS]
    date = "" if movie_id == 30 else f"01-Jan-{1960 + movie_id}"
    url = "" if movie_id == 30 else f"http://example.org/{movie_id}"
    return "|".join([str(movie_id), _TITLES[movie_id], date, "", url] + flags)


RATING_LINES = [
    "1\t10\t5\t100", "1\t20\t3\t101", "1\t40\t5\t102", "2\t10\t5\t103", "2\t10\t5\t103", "2\t20\t4\t104",
    "3\t30\t5\t105", "3\t99\t2\t106", "4\t20\t1\t107", "4\t20\t2\t108", "5\t40\t5\t109", "6\t40\t5\t110",
]


@pytest.fixture(scope="module")
def tables(spark):
    u = lines.parse_users(spark.createDataFrame([(x,) for x in USER_LINES], "value string"))
    m = lines.parse_movies(spark.createDataFrame(
        [(_movie_line(i).encode("iso-8859-1"),) for i in sorted(_FLAGS)], "value binary"
    ))
    r = lines.parse_ratings(spark.createDataFrame([(x,) for x in RATING_LINES], "value string"))
    clean = (
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(u)),
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(m)),
        cleaning.drop_duplicate_rows(cleaning.drop_incomplete(r)),
    )
    return tuple(df.cache() for df in clean)


def test_cleaning_keeps_empty_fields_and_rerating(tables):
    cu, cm, cr = tables
    assert (cu.count(), cm.count(), cr.count()) == (7, 5, 11)


def test_cohorts_respect_boundaries(tables):
    cu, _, _ = tables
    young = [tuple(r) for r in users.young_users(cu, 20).collect()]
    assert young == [(1, 19, "F", "student", "00501")]
    assert sorted(r["user_id"] for r in users.occupation_cohort(cu).collect()) == [3, 4]


def test_genres_leave_out_unknown(tables):
    _, cm, _ = tables
    got = sorted((r["movie_id"], r["genre"]) for r in genres.movie_genres(cm).collect())
    assert got == [(10, "Action"), (10, "Drama"), (20, "Comedy"), (40, "Drama"), (50, "Western")]


def test_averages_include_unlisted_movies_only_without_titles(tables):
    _, cm, cr = tables
    avg = {r[0]: r[1] for r in movies.movie_avg_rating(cr).collect()}
    assert avg == {10: 5.0, 20: 2.5, 30: 5.0, 40: 5.0, 99: 2.0}
    with_title = {r[0]: r[2] for r in movies.movie_avg_rating_with_title(cr, cm).collect()}
    assert with_title == {10: 5.0, 20: 2.5, 30: 5.0, 40: 5.0}


def test_top_movies_break_ties(tables):
    _, cm, cr = tables
    stats = movies.movie_rating_stats(cr, cm)
    assert [r["movie_id"] for r in movies.top_movies(stats, 2).orderBy("rank").collect()] == [10, 30]
    top2 = movies.top_movies_with_counts(stats, 2).orderBy("rank").collect()
    assert [(r["movie_id"], r["rating_count"]) for r in top2] == [(40, 3), (10, 2)]


def test_active_users_count_rows_not_movies(tables):
    _, _, cr = tables
    got = {r[0]: r[1] for r in users.active_users(cr, 2).collect()}
    assert got == {1: 3, 2: 2, 3: 2, 4: 2}


def test_genre_chain_counts_and_favourites(tables):
    _, cm, cr = tables
    assert genres.user_genres(cr, cm).count() == 11
    assert genres.active_user_genres(cr, cm, 2).count() == 9
    counts = genres.genre_counts(cr, cm, 2)
    assert counts.count() == 7
    fav = genres.favourite_genre(counts)
    ordered = [tuple(r) for r in genres.favourites_by_frequency(fav).orderBy("position").collect()]
    assert ordered == [(1, 1, "Drama", 2), (2, 4, "Comedy", 2), (3, 2, "Action", 1)]


def test_keyed_store_keeps_latest_row(tables):
    _, _, cr = tables
    stored = {(r[0], r[1]): r[2] for r in merge.latest_per_key(cr).collect()}
    assert len(stored) == 10 and stored[(4, 20)] == 2.0


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS g").repartition(5)
    numbered = number_rows(df, [F.col("g"), F.col("id")], "pos").toPandas()
    assert sorted(numbered.pos) == list(range(1, 1001))
    ordered = numbered.sort_values("pos")
    assert list(zip(ordered.g, ordered.id)) == sorted(zip(ordered.g, ordered.id))
