"""Publish keyed tables to an outside store through any Spark data source.

The caller names the data source and its options; they are passed on unchanged, for
writing as for reading. A store with keys of its own, such as Cassandra, replaces a
row when its key is written again, so rows are only appended. Other sources would
repeat the row. For them the held and the new rows are merged by key first, and the
merged table replaces the old one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.workspace import new_work_dir
from reelstats.operators.cleaning import lowercase_columns
from reelstats.operators.merge import upsert_by_key
from reelstats.sources.table_store import TableStore, read_external, write_external


def _held(spark: SparkSession, data_format: str, options: Mapping[str, str]) -> DataFrame | None:
    """What the outside table holds; nothing before the first publication."""
    try:
        return read_external(spark, data_format, **options)
    except AnalysisException:
        return None


def publish(
    df: DataFrame, keys: Sequence[str], data_format: str, options: Mapping[str, str], has_keys: bool = False
) -> None:
    """Add the rows of ``df`` to an outside table; a key that it holds already is replaced.

    Column names are lower-cased, and names that then collide are refused.
    ``has_keys`` says that the store replaces rows by key itself.

    Without it, the merged rows are kept in the shared folder before the outside table is
    overwritten. If that is cut short, the error names their folder, so nothing is lost.
    """
    rows = lowercase_columns(df)
    if has_keys:
        write_external(rows, data_format, "append", **options)
        return
    held = _held(df.sparkSession, data_format, options)
    keys = [key.lower() for key in keys]
    merged = upsert_by_key(rows.limit(0) if held is None else held.select(*rows.columns), rows, keys, [])
    path = new_work_dir(df.sparkSession, "publication")
    merged.write.parquet(path)
    kept = df.sparkSession.read.schema(merged.schema).parquet(path)
    try:
        # The first publication must not overwrite a table that couldn't be read.
        write_external(kept, data_format, "errorifexists" if held is None else "overwrite", **options)
    except Exception as error:
        error.add_note(f"The rows to publish are complete in {path}.")
        raise


def publish_tables(
    store: TableStore,
    keys: Mapping[str, Sequence[str]],
    data_format: str,
    options: Mapping[str, Mapping[str, str]],
    has_keys: bool = False,
) -> None:
    """Publish stored tables by their keys; ``options`` has the data source's options for each."""
    for name, key in keys.items():
        publish(store.read(name), key, data_format, options[name], has_keys)
