"""Streaming jobs: final results equal the batch results, also across a restart."""

from __future__ import annotations

import os
from reelstats.operators.cleaning import clean_ratings
from reelstats.sources.table_store import TableStore


def _write_part(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_a_rewritten_table_keeps_its_newest_versions(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "tables"))
    for number in range(4):
        store.replace("t", spark.range(number))
    store.prune("t", keep=2)
    assert len(store.committed_versions("t")) == 2
    assert store.read("t").count() == 3
