"""The end-to-end ratings job: stopped and rerun, it stores what one run stores."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import ratings_job
from reelstats.sources.given import read_table
from reelstats.sources.lines import parse_ratings
from reelstats.sources.table_store import TableStore


class Stop(Exception):
    pass


def _run(spark, data_dir, store, export_root, on_step=None):
    return ratings_job.run_ratings_job(
        spark,
        read_table(spark, data_dir, "user_lines"),
        read_table(spark, data_dir, "movie_lines"),
        read_table(spark, data_dir, "rating_lines"),
        store,
        export_root,
        on_step=on_step,
    )


def _contents(store):
    names = ratings_job.BASE_TABLES + ratings_job.RESULT_TABLES
    return {name: sorted(tuple(r) for r in store.read(name).collect()) for name in names}


def test_rerun_after_stop_stores_what_one_run_stores(spark, sf0001, scratch):
    stop_at = "favourite_genre"
    once = TableStore(spark, os.path.join(scratch, "once"))
    report_once = sorted(tuple(r) for r in _run(spark, sf0001, once, os.path.join(scratch, "csv1")).collect())

    store = TableStore(spark, os.path.join(scratch, "stopped"))

    def stop(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        _run(spark, sf0001, store, os.path.join(scratch, "csv2"), stop)
    report = sorted(tuple(r) for r in _run(spark, sf0001, store, os.path.join(scratch, "csv2")).collect())
    assert report == report_once
    assert _contents(store) == _contents(once)
    assert {r[1] for r in report} == {"ok"}
    assert [r[3] for r in report if r[0] == "movies"] == [24]
    pairs = parse_ratings(read_table(spark, sf0001, "rating_lines")).select("user_id", "movie_id").distinct()
    assert [r[2] for r in report if r[0] == "ratings"] == [pairs.count()]
    again = sorted(tuple(r) for r in _run(spark, sf0001, store, os.path.join(scratch, "csv2")).collect())
    assert again == report_once
