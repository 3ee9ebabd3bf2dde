"""Who holds a repeated key first, without a join on the key.

Each document lists its keys that may repeat. A grouped minimum finds the first
holder of every key, and the keys go back to that holder alone. A document then
knows that any listed key it did not get back is held by an earlier one. Keys
shared by a large part of the corpus meet only the grouped minimum, which
combines rows before the shuffle.

A document is named by its id and a number. The number is 0 if it has an id. Rows
without one share the last id and have numbers of their own, so each is a document
by itself and comes after all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.llm.texts import holder_of

KEY_SCHEMA = "holder long, number long, high long, low long"


def with_numbers(docs: DataFrame, id_col: str, column: str) -> DataFrame:
    """``docs`` with ``column``: 0 for rows with an id, and for each other row a number of its own.

    Rows without an id are stored, because their numbers could differ when worked out again.
    """
    unnamed = docs.where(docs[id_col].isNull()).withColumn(column, F.monotonically_increasing_id() + 1)
    named = docs.where(docs[id_col].isNotNull()).withColumn(column, F.lit(0).cast("long"))
    return named.union(stored(unnamed, "unnamed"))


def attach_first_keys(docs: DataFrame, id_col: str, number_col: str, keys: DataFrame, column: str) -> DataFrame:
    """``docs`` with the array ``column``: the low halves of the keys that the document holds first.

    ``docs`` comes from ``with_numbers``, and ``keys`` has the columns of ``KEY_SCHEMA``.
    Documents with the same id count as one.
    """
    # Only holders with the last id have other numbers than 0, so both minima belong to one holder.
    first = keys.groupBy("high", "low").agg(F.min("holder").alias("holder"), F.min("number").alias("number"))
    own = first.groupBy("holder", "number").agg(F.collect_list("low").alias(column))
    same = (holder_of(id_col) == own["holder"]) & (docs[number_col] == own["number"])
    joined = docs.join(own, same, "left")
    return joined.select(*[docs[name] for name in docs.columns], own[column])
