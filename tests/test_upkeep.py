"""Refreshed and cleared tables equal rebuilt ones; outside stores and documents hold what they should."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from reelstats.functions import partitions, workspace
from reelstats.operators import documents, history, merge, models, users
from reelstats.plans.ratings_job import RESULT_TABLES, movie_stats_from_files
from reelstats.plans.tables import RatingsData
from reelstats.sources.publication import publish, publish_tables
from reelstats.sources.table_store import TableStore, read_external
from tests.compare import assert_same_rows


def _rows(df):
    return sorted((tuple(row) for row in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(params=["odd_dir", "sf0001"])
def data(request, spark):
    return RatingsData(spark, request.getfixturevalue(request.param))


def test_publishing_again_replaces_rows(spark, scratch):
    options = {"path": f"{scratch}/outside"}
    first = spark.createDataFrame([(1, "a", None), (2, "", 1)], "Movie_ID long, Title string, War int")
    second = spark.createDataFrame([(2, " b", 0), (3, "é", 1)], "Movie_ID long, Title string, War int")
    for rows in (first, second, second):
        publish(rows, ["Movie_ID"], "parquet", options)
    found = read_external(spark, "parquet", **options)
    assert found.columns == ["movie_id", "title", "war"]
    assert _rows(found) == _rows(spark.createDataFrame([(1, "a", None), (2, " b", 0), (3, "é", 1)], found.schema))
    with pytest.raises(ValueError, match="collide"):
        publish(spark.createDataFrame([(1, 2)], "a int, A int"), ["a"], "parquet", {"path": f"{scratch}/other"})


def test_stored_tables_are_published_by_name(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    keys = {"users": ["user_id"], "ratings": ["user_id", "movie_id"]}
    store.replace("users", spark.range(3).withColumnRenamed("id", "user_id").withColumn("age", F.lit(1)))
    store.replace("ratings", spark.range(4).selectExpr("id % 2 as user_id", "id as movie_id", "1.0 as rating"))
    options = {name: {"path": f"{scratch}/outside/{name}"} for name in keys}
    for _ in range(2):
        publish_tables(store, keys, "parquet", options)
    assert [read_external(spark, "parquet", **options[name]).count() for name in keys] == [3, 4]


def test_only_a_line_feed_ends_a_line(spark, scratch):
    # Made-up lines: carriage returns inside and at the end, accents, a repeated movie and a broken rating.
    flags = "|".join(["0"] * 19)
    files = {
        "users": "1|30|F|artist|12345\n2|x|F|artist|1\n".encode(),
        "ratings": b"1\t10\t5\t100\r\n1\t10\t2\t200\n1\t10\t2\t200\n2\t99\t3\t1\n1\t11\tx\t1\n",
        "movies": (
            f"10|Amélie\r, \"le film\" |01-Jan-2001||u|{flags}\n10|Amélie\r, \"le film\" |01-Jan-2001||v|{flags}\n\n11|No ratings||||{flags}\n"
        ).encode("iso-8859-1"),
    }
    for name, content in files.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(content)
    store = TableStore(spark, f"{scratch}/store")
    found = movie_stats_from_files(spark, f"{scratch}/users", f"{scratch}/ratings", f"{scratch}/movies", store)
    assert [tuple(row) for row in found.collect()] == [(10, 'Amélie\r, "le film" ', 3.5, 2)]
    assert store.read("rejected_lines").count() == 3


def test_user_documents(spark, data, scratch):
    found = documents.user_documents(data.clean_users, data.clean_ratings, data.clean_movies)
    as_text = F.array_join(F.transform("genres", lambda g: F.concat_ws(":", g["genre"], g["ratings"].cast("string"))), ",")
    assert_same_rows(found.withColumn("genres", as_text), data.data_dir, documents.USER_DOCUMENTS_SQL)
    documents.write_documents(found, f"{scratch}/documents")
    assert _rows(spark.read.schema(found.schema).json(f"{scratch}/documents")) == _rows(found)
    part = next(name for name in os.listdir(f"{scratch}/documents") if name.endswith(".json"))
    with open(f"{scratch}/documents/{part}", encoding="utf-8") as lines:
        assert set(json.loads(next(lines))) == set(found.columns)


def test_a_late_event_splits_a_version(spark):
    rows = [(1, 1, 5.0, 10, 0), (1, 1, 5.0, 30, 0), (1, 1, 3.0, 20, 1), (1, 1, 4.0, 30, 1)]
    events = spark.createDataFrame(rows, "user_id long, movie_id long, rating float, timestamp long, batch int")
    versions = [tuple(row)[2:] for row in history.rating_history(events).orderBy("version").collect()]
    assert versions == [(1, 5.0, 10, 20), (2, 3.0, 20, 30), (3, 4.0, 30, None)]


def test_tuning_writes_the_pairs_once(spark, sf0001, monkeypatch):
    written = []

    def store(df, label):
        written.append(label)
        return workspace.stored(df, label)

    monkeypatch.setattr(models, "stored", store)
    models.tune_baseline(RatingsData(spark, sf0001).clean_ratings, [(5.0, 5.0)])
    assert written == ["tuning-pairs"]


def test_merging_more_rows_makes_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_ROWS", 100)
    held = spark.range(2000).selectExpr("id AS user_id", "1L AS movie_id", "3F AS rating", "0L AS timestamp")
    for merged in (
        merge.upsert_ratings(held, held.limit(10)),
        merge.upsert_by_key(held, held.limit(10), ["user_id"], ["timestamp"]),
    ):
        sizes = [len(part) for part in merged.rdd.glom().collect()]
        assert sum(sizes) == 2000 and max(sizes) < 200
