"""Graph and model jobs against brute-force computations on small inputs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

from reelstats.functions.components import connected_components
from reelstats.operators import graph, models
from reelstats.operators.cleaning import clean_movies, clean_ratings, complete_ratings
from reelstats.plans import jobs
from reelstats.schemas import FLAG_COLUMNS, GENRES, MOVIES_SCHEMA
from reelstats.sources.given import read_table

RATING_SCHEMA = "user_id long, movie_id long, rating int, timestamp long"

# Two components; user 7 rates a large share of all rows, movie ids overlap user ids.
EDGES = [
    (1, 10, 5, 1), (1, 11, 3, 2), (2, 11, 4, 3), (3, 12, 2, 4), (7, 10, 1, 5), (7, 11, 2, 6),
    (7, 13, 4, 7), (7, 14, 5, 8), (7, 15, 3, 9), (7, 1, 2, 10), (4, 20, 5, 11), (5, 20, 1, 12),
    (5, 21, 3, 13), (3, 13, 4, 14), (1, 10, 2, 15),
]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("user", u)), find(("movie", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "user")
        for n in members:
            out[n] = label
    return out


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, RATING_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in graph.co_rating_components(clean_ratings(df)).collect()}
    assert got == union_find({(u, m) for u, m, _, _ in EDGES})


def dense_pagerank(edges, damping=0.85):
    nodes = sorted({("user", u) for u, _ in edges} | {("movie", m) for _, m in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    a = np.zeros((n, n))
    for u, m in edges:
        a[index[("user", u)], index[("movie", m)]] = 1
        a[index[("movie", m)], index[("user", u)]] = 1
    deg = a.sum(axis=0)
    m = damping * a / deg[None, :]
    r = np.linalg.solve(np.eye(n) - m, np.full(n, (1 - damping) / n))
    return {node[1]: r[i] for node, i in index.items() if node[0] == "movie"}, r.sum()


def test_pagerank_matches_linear_solve(spark):
    df = spark.createDataFrame(EDGES, RATING_SCHEMA)
    got = {r[0]: r[1] for r in graph.movie_pagerank(clean_ratings(df)).collect()}
    expected, total = dense_pagerank({(u, m) for u, m, _, _ in EDGES})
    assert abs(total - 1.0) < 1e-12
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-12


def test_pagerank_needs_about_as_many_steps_as_movies_at_most(spark):
    df = spark.createDataFrame(EDGES, RATING_SCHEMA)
    assert graph.movie_pagerank(clean_ratings(df), max_iterations=12).count() == 9


def test_baseline_predictor_matches_formula(spark):
    df = spark.createDataFrame(EDGES, RATING_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in models.baseline_predictor(clean_ratings(df)).collect()}
    pdf = pd.DataFrame(EDGES, columns=["user_id", "movie_id", "rating", "timestamp"]).drop_duplicates()
    mu = pdf.rating.mean()
    b_m = pdf.groupby("movie_id").rating.apply(lambda s: (s - mu).sum() / (25 + len(s)))
    pdf["res"] = pdf.rating - mu - pdf.movie_id.map(b_m)
    b_u = pdf.groupby("user_id").res.apply(lambda s: s.sum() / (10 + len(s)))
    assert abs(got[("global", 0)] - mu) < 1e-12
    for k, v in b_m.items():
        assert abs(got[("movie", k)] - v) < 1e-12
    for k, v in b_u.items():
        assert abs(got[("user", k)] - v) < 1e-12


def test_held_out_predictions_beat_movie_means(spark, sf001):
    ratings = clean_ratings(read_table(spark, sf001, "ratings"))
    train, held = models.holdout_split(models.rating_pairs(ratings))
    model = models.BaselineModel.fit(train)
    ours = models.rmse(model.predict(held))
    movie_means = models.rmse(models.movie_mean_predictions(train, held))
    assert ours <= 0.98 * movie_means


def test_recommendations_are_unrated_distinct_and_ordered(spark, sf001):
    ratings = clean_ratings(read_table(spark, sf001, "ratings"))
    movies = clean_movies(read_table(spark, sf001, "movies"))
    train, held = models.holdout_split(models.rating_pairs(ratings))
    active = ratings.groupBy("user_id").count().where("count >= 50").select("user_id")
    recs = models.recommend_by_taste(train, active, movies, k=10).toPandas()
    assert recs.groupby("user_id").size().eq(10).all()
    assert len(recs.user_id.unique()) == active.count()
    assert not recs.duplicated(["user_id", "movie_id"]).any()
    rated = train.select("user_id", "movie_id").toPandas()
    assert recs.merge(rated, on=["user_id", "movie_id"]).empty
    catalogue = set(movies.select("movie_id").toPandas().movie_id)
    assert set(recs.movie_id) <= catalogue
    for _, g in recs.sort_values(["user_id", "rank"]).groupby("user_id"):
        assert list(g["rank"]) == list(range(1, 11))
        assert (np.diff(g.score.to_numpy()) <= 1e-12).all()

    # Held-out movies are found about as often as by recommending the most rated ones.
    last = dict(held.select("user_id", "movie_id").toPandas().itertuples(index=False))
    hits = sum(last.get(r.user_id) == r.movie_id for r in recs.itertuples())
    seen = rated.groupby("user_id").movie_id.agg(set).to_dict()
    popular = rated[rated.movie_id.isin(catalogue)].groupby("movie_id").size()
    by_count = sorted(catalogue, key=lambda m: (-popular.get(m, 0), m))
    plain = 0
    for user in recs.user_id.unique():
        unseen = [m for m in by_count if m not in seen.get(user, set())]
        plain += last.get(user) in unseen[:10]
    assert hits >= plain - max(2, 0.05 * plain)


def test_recommendations_look_only_as_far_down_a_list_as_the_user_rated_it(spark, monkeypatch):
    k, prior, genres = 10, 100.0, GENRES[:6]
    rows = [(m, "", "", "", "", *[int(flag == genres[m % 6]) for flag in FLAG_COLUMNS]) for m in range(600)]
    movies = spark.createDataFrame(rows, MOVIES_SCHEMA)
    mine = {*range(0, 180, 6), 1, 2, 3, 4, 5}
    pairs = [(1, movie) for movie in mine] + [(user, movie) for user in range(2, 40) for movie in range(0, 600, user)]
    scored = []
    best = models.top_k_per_group

    def recorded(df, *args):
        scored.append(df.count())
        return best(df, *args)

    monkeypatch.setattr(models, "top_k_per_group", recorded)
    train = spark.createDataFrame(pairs, "user_id long, movie_id long")
    got = models.recommend_by_taste(train, spark.createDataFrame([(1,)], "user_id long"), movies, k, prior)
    popular = Counter(movie for _, movie in pairs)
    of_genre, own = Counter(movie % 6 for _, movie in pairs), Counter(movie % 6 for movie in mine)
    score = {
        m: popular[m] / len(pairs) * (own[m % 6] * len(pairs) / of_genre[m % 6] + prior) / (len(mine) + prior)
        for m in range(600) if m not in mine
    }
    expected = sorted(score, key=lambda m: (-round(score[m], 12), m))[:k]
    assert [row.movie_id for row in got.orderBy("rank").collect()] == expected
    assert scored[0] <= sum(k + own[genre] for genre in range(6)) + k + len(mine)


def test_taste_clusters_group_equal_tastes(spark):
    rows = [(1, "drama", 4), (2, "drama", 9), (3, "comedy", 5), (4, "comedy", 1), (4, "drama", 1)]
    counts = spark.createDataFrame(rows, "user_id long, genre string, freq long")
    got = {r.user_id: r for r in models.taste_clusters(counts, ["drama", "comedy"], k=8).collect()}
    assert got[1].cluster == got[2].cluster
    assert len({r.cluster for r in got.values()}) == 3
    assert all(abs(r.distance) < 1e-9 for r in got.values())
    assert models.taste_clusters(counts.limit(0), ["drama", "comedy"], k=8).count() == 0


def test_pagerank_of_no_ratings_is_empty(spark):
    empty = spark.createDataFrame([], "user_id long, movie_id long, rating float, timestamp long")
    assert graph.movie_pagerank(empty).count() == 0


def test_fewer_users_than_clusters(spark, sf0001):
    assert jobs.user_taste_clusters(spark, sf0001).count() == jobs.active_users(spark, sf0001).count()


def test_components_of_a_giant_star_and_a_chain(spark):
    star = [(7, other) for other in range(1000, 4000)]
    chain = [(at, at + 1) for at in range(100, 160)]
    edges = spark.createDataFrame([*star, *chain, (5, 5), (3999, 3)], "a long, b long").repartition(6)
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {node: 3 for pair in [*star, (3, 7)] for node in pair} | {node: 100 for node in range(100, 161)} | {5: 5}


def test_components_are_searched_among_first_raters_only(spark, monkeypatch):
    searched = []

    def search(links):
        searched.extend(tuple(row) for row in links.collect())
        return connected_components(links)

    monkeypatch.setattr(graph, "connected_components", search)
    rated = [(user, 1, 3.0, 0) for user in range(1, 50)] + [(50, 2, 3.0, 0), (49, 2, 3.0, 0), (60, 3, 3.0, 0)]
    ratings = spark.createDataFrame(rated, "user_id long, movie_id long, rating float, timestamp long")
    found = {(row["node_type"], row["node_id"]): row["component"] for row in graph.co_rating_components(ratings).collect()}
    assert found == {("user", user): 1 for user in range(1, 51)} | {
        ("movie", 1): 1, ("movie", 2): 1, ("user", 60): 60, ("movie", 3): 60
    }
    assert sorted(searched) == [(1, 1), (49, 1), (49, 49), (60, 60)]
