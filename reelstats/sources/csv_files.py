"""Headered CSV export that reads back to exactly the rows written.

The options make the round trip exact: quotes are escaped by doubling,
leading and trailing spaces are kept, an empty string is written quoted and
a null is written as a NUL character, which cannot be confused with text. Each export
goes to a new version folder, whose ``_SUCCESS`` marker shows it is complete;
readers take the newest complete export. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.sources.table_store import TableStore

# Nulls are written as a NUL character, which never occurs in the text fields.
NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def export_csv(df: DataFrame, folder: str, single_file: bool = True) -> str:
    """Export ``df`` under ``folder`` as a new complete version; returns its path.

    ``single_file`` funnels the last stage into one task so the export is one
    file; keep it for result-sized tables and turn it off for large ones.
    """
    path = f"{folder.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def latest_export(spark: SparkSession, folder: str) -> str | None:
    """The newest complete export under ``folder``."""
    store = TableStore(spark, folder.rstrip("/").rsplit("/", 1)[0])
    name = folder.rstrip("/").rsplit("/", 1)[1]
    return store.current_path(name)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the same options and the declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
