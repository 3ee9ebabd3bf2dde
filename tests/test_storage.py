"""Keyed table store, CSV round trip and keyed merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from reelstats.operators import merge
from reelstats.sources.csv_files import export_csv, read_csv_export
from reelstats.sources.table_store import TableStore

TITLE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
])

ODD_TITLES = [
    (1, "Long Road, The (1990)", 1 / 3),
    (2, 'Café "Nord" (1991)', 2.0),
    (3, "", 0.1 + 0.2),
    (4, "  spaced  ", 4.125),
    (5, None, 1e-300),
    (6, '東京物語 "x", y', 3.0),
    (7, "line\nbreak", 5.0),
    (8, "\\N", 1.0),
    (9, '"', 2.5),
    (10, ",", 3.5),
]


def test_csv_export_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ODD_TITLES, TITLE_SCHEMA)
    path = export_csv(df, f"{scratch}/export")
    csv_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(csv_files) == 1
    with open(os.path.join(path, csv_files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "movie_id,title,avg_rating"
    back = read_csv_export(spark, path, TITLE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_store_replace_hides_incomplete_versions(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    df = spark.createDataFrame(ODD_TITLES[:3], TITLE_SCHEMA).withColumnRenamed("title", "Title")
    store.replace("t", df)
    assert store.read("t").columns == ["movie_id", "title", "avg_rating"]
    # A write stopped part-way leaves a newer version folder without a commit marker.
    partial = f"{store.table_dir('t')}/v99999999999999999999-stopped"
    spark.createDataFrame(ODD_TITLES, TITLE_SCHEMA).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert store.read("t").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def test_store_rejects_colliding_names(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    df = spark.createDataFrame([(1, 2)], "a int, A int")
    with pytest.raises(ValueError, match="collide"):
        store.replace("t", df)


def test_upsert_is_idempotent_and_batch_wins(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    base = spark.createDataFrame([(1, 10, 5.0, 100), (1, 20, 3.0, 101)], "user_id long, movie_id long, rating float, timestamp long")
    batch = spark.createDataFrame(
        [(1, 10, 1.0, 50), (2, 30, 4.0, 102), (2, 30, 5.0, 103)],
        "user_id long, movie_id long, rating float, timestamp long",
    )
    store.upsert("ratings", base, ["user_id", "movie_id"], ["timestamp", "rating"])
    store.upsert("ratings", batch, ["user_id", "movie_id"], ["timestamp", "rating"])
    once = sorted(store.read("ratings").collect())
    store.upsert("ratings", batch, ["user_id", "movie_id"], ["timestamp", "rating"])
    twice = sorted(store.read("ratings").collect())
    assert once == twice
    assert [tuple(r) for r in once] == [(1, 10, 1.0, 50), (1, 20, 3.0, 101), (2, 30, 5.0, 103)]


def test_merge_rules_on_hand_built_rows(spark):
    schema = "user_id long, movie_id long, rating int, timestamp long"
    stored = merge.stored_ratings(spark.createDataFrame(
        [(1, 1, 3, 100), (1, 1, 4, 200), (1, 2, 2, 100), (2, 2, 5, 100), (2, 2, 5, 100)], schema
    ))
    batch = spark.createDataFrame(
        [(1, 1, 1, 150),            # late: loses by event time, wins by upsert
         (1, 2, 4, 100), (1, 2, 3, 100),  # equal time in batch: greater rating; ties stored time
         (3, 3, 5, 1), (3, 3, 5, 1),      # new key, duplicated
         (None, 3, 5, 1), (4, 4, None, 1)],  # rejected
        schema,
    )
    accepted, rejected = merge.split_batch(batch)
    assert rejected.count() == 2
    up = {(r[0], r[1]): (r[2], r[3]) for r in merge.upsert_ratings(stored, accepted).collect()}
    ev = {(r[0], r[1]): (r[2], r[3]) for r in merge.merge_by_event_time(stored, accepted).collect()}
    assert up == {(1, 1): (1.0, 150), (1, 2): (4.0, 100), (2, 2): (5.0, 100), (3, 3): (5.0, 1)}
    assert ev == {(1, 1): (4.0, 200), (1, 2): (4.0, 100), (2, 2): (5.0, 100), (3, 3): (5.0, 1)}
    again = merge.upsert_ratings(merge.upsert_ratings(stored, accepted), accepted)
    assert sorted(again.collect()) == sorted(merge.upsert_ratings(stored, accepted).collect())


def test_strict_ingest_fails_before_any_write(spark, scratch):
    from reelstats.plans import ratings_job

    users = spark.createDataFrame([("1|19|F|student|00501",)], "value string")
    movies = spark.createDataFrame([], "value binary")
    ratings = spark.createDataFrame([("1\t10\t5\t100",), ("1\t10\t3.5\t100",)], "value string")
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(ValueError, match="malformed ratings line"):
        ratings_job.ingest_raw_files(spark, users, movies, ratings, store, mode="strict")
    assert not store.exists("users") and not store.exists("ratings")
    report = {r[0]: r[1] for r in ratings_job.ingest_raw_files(spark, users, movies, ratings, store).collect()}
    assert report == {"users": 1, "movies": 0, "ratings": 1}
    assert store.read("rejected_lines").count() == 1
