"""Text files and outside stores are read as they are, and compared with stored tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from reelstats.plans import ratings_job
from reelstats.plans.tables import RatingsData
from reelstats.sources import lines
from reelstats.sources.table_store import TableStore, read_external, write_external


def test_text_files_keep_their_characters(spark, scratch):
    path = os.path.join(scratch, "films.txt")
    with open(path, "wb") as out:
        out.write("1|Amélie, \"x\" |\n2||\n".encode("iso-8859-1"))
    found = [row.value for row in lines.read_lines(spark, path, "ISO-8859-1").collect()]
    assert found == ['1|Amélie, "x" |', "2||"]
    with open(path, "w") as out:
        out.write("1\ta\n2\tb\n")
    table = lines.read_delimited(spark, path, "\t")
    assert table.dtypes == [("_c0", "int"), ("_c1", "string")]
    assert [tuple(row) for row in table.collect()] == [(1, "a"), (2, "b")]


def test_outside_store_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, "", 2.5), (2, " é", None)], "Movie_ID long, Title string, score double")
    write_external(rows, "parquet", path=f"{scratch}/outside")
    back = read_external(spark, "parquet", path=f"{scratch}/outside")
    assert back.columns == ["movie_id", "title", "score"]
    assert {tuple(row) for row in back.collect()} == {tuple(row) for row in rows.collect()}


@pytest.mark.parametrize("empty_files", [False, True])
def test_reconciled_counts_match_sets(spark, odd_dir, scratch, empty_files):
    d = RatingsData(spark, odd_dir)
    raw = [d.raw(name).limit(0) if empty_files else d.raw(name) for name in ("user_lines", "movie_lines", "rating_lines")]
    files = ratings_job.parse_and_clean(*raw)
    tables = ratings_job.clean_given(d.users, d.movies, d.ratings)
    store = TableStore(spark, f"{scratch}/store")
    report = {row.table_name: tuple(row)[1:] for row in ratings_job.reconcile(files, tables, store).collect()}
    for name, width in (("users", 1), ("movies", 1), ("ratings", 2)):
        columns = getattr(tables, name).columns
        left, right = ({tuple(r) for r in getattr(side, name).select(*columns).collect()} for side in (files, tables))
        at = [columns.index(key) for key in ("user_id", "movie_id") if key in columns][:width]
        sides = defaultdict(set)
        for row in left | right:
            sides[tuple(row[i] for i in at)].add((row in left, row in right))
        conflicts = sum(found == {(True, False), (False, True)} for found in sides.values())
        assert report[name] == (len(left & right), len(left - right), len(right - left), conflicts)
        assert store.read(f"one_sided_{name}").count() == len(left ^ right)
