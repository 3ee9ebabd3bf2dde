"""A folder of keyed Parquet tables whose writes become visible only when complete.

Layout: ``<root>/<table>/<version>/part-*.parquet``. Every write goes to a new
version folder; Spark's job commit writes the ``_SUCCESS`` marker last, and
readers take the newest version that has it. So a reader never sees a
half-written table, a stopped write leaves the previous complete contents
in place, and a rerun simply commits another version. Versions are numbered on
from the highest one, complete or not, so no clock decides which is newest.

Replacing writes a whole new version; upserting merges a batch into the
current version by key (batch rows win) and writes the result as the next
version. Adding changes writes only the changed rows, with the number of their
batch; readers take the latest row of each key. Column names are stored lower-cased, and names that collide when
lower-cased are rejected.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cleaning import lowercase_columns
from reelstats.operators.merge import upsert_by_key

SUCCESS_MARKER = "_SUCCESS"
BATCH_COLUMN = "changed_in_batch"


class TableStore:
    """Keyed tables under one root folder (any Hadoop-compatible filesystem)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- filesystem helpers (Hadoop FileSystem, so HDFS and object stores work)
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _list_dirs(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory()]

    # -- versions
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        base = self.table_dir(name)
        names = sorted(v for v in self._list_dirs(base) if v.startswith("v"))
        return [v for v in names if self._exists(f"{base}/{v}/{SUCCESS_MARKER}")]

    def current_path(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return f"{self.table_dir(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _new_version_path(self, name: str) -> str:
        numbers = [int(found[1]) for v in self._list_dirs(self.table_dir(name)) if (found := re.match(r"v(\d+)-", v))]
        return f"{self.table_dir(name)}/v{max(numbers, default=0) + 1:020d}-{uuid.uuid4().hex[:8]}"

    def prune(self, name: str, keep: int = 2) -> None:
        """Delete complete versions of ``name`` that this store object wrote, but for the newest ``keep``.

        Versions from other runs are left to whoever runs the store.
        """
        for version in self.committed_versions(name)[:-keep or None]:
            path = f"{self.table_dir(name)}/{version}"
            if path in self._written:
                self._fs(path).delete(self._path(path), True)
                self._written.discard(path)

    # -- reading and writing
    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next complete version of ``name``; returns its folder."""
        path = self._new_version_path(name)
        lowercase_columns(df).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def add_changes(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Add the current rows of the keys that a batch changed; other rows are not touched."""
        path = f"{self.table_dir(name)}/changes-{batch_id:020d}-{uuid.uuid4().hex[:8]}"
        lowercase_columns(rows).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.parquet(path)

    def read_latest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """The row of each key from the latest batch that changed it."""
        base = self.table_dir(name)
        parts = [f"{base}/{d}" for d in self._list_dirs(base) if d.startswith("changes-")]
        complete = [part for part in parts if self._exists(f"{part}/{SUCCESS_MARKER}")]
        if not complete:
            raise FileNotFoundError(f"table {name!r} has no complete changes under {self.root}")
        rows = self.spark.read.parquet(*complete)
        values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
        latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("latest"))
        return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values])

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
        """Merge ``batch`` into ``name`` by ``keys``; batch rows replace stored ones.

        Within the batch, the row with the greatest ``order_by`` values wins
        for each key. The table is created if absent.
        """
        batch = lowercase_columns(batch)
        keys = [k.lower() for k in keys]
        order_by = [c.lower() for c in order_by]
        if self.exists(name):
            existing = self.read(name)
        else:
            existing = self.spark.createDataFrame([], batch.schema)
        merged = upsert_by_key(existing, batch.select(*existing.columns), keys, order_by)
        return self.replace(name, merged)


def write_external(df: DataFrame, data_format: str, mode: str = "append", **options: str) -> None:
    """Write to a table of an external store through its Spark connector.

    The target table (with its key) is created beforehand in that store; a
    keyed store such as Cassandra treats an append of an existing key as an
    upsert. Column names are lower-cased first, as such stores fold them.
    """
    lowercase_columns(df).write.format(data_format).mode(mode).options(**options).save()


def read_external(spark: SparkSession, data_format: str, **options: str) -> DataFrame:
    """Scan a table of an external store through its Spark connector."""
    return spark.read.format(data_format).options(**options).load()
