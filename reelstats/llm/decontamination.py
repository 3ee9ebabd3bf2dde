"""Find passages of benchmark items in documents.

Winnowing picks fingerprints: a text's short word runs are hashed, and every
window keeps its smallest hash. Equal windows keep equal hashes, so a window that
a document shares with an item always shows as a shared fingerprint, while only a
fraction of the runs takes part in the join. Documents with a shared fingerprint
are then read again, and each window behind it is compared word by word.

Everything runs in DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.workspace import stored

# Everything in ASCII that is neither a letter nor a digit.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RUN_WORDS = 4


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _each(count: Column, make: Callable[[Column], Column]) -> Column:
    """``make(i)`` for the positions i from 0 below ``count``."""
    return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array()), make)


def _minima(words: Column, span: int) -> Column:
    """For each window of ``span`` words the smallest hash of the short runs in it."""
    run = min(span, _RUN_WORDS)
    within = range(span - run + 1)
    # Single elements are read by position: slicing an array copies all of it.
    hashes = _each(
        F.size(words) - run + 1, lambda i: F.xxhash64(F.lit(span), *[F.get(words, i + at) for at in range(run)])
    )

    def smallest(hashes: Column, i: Column) -> Column:
        found = [F.get(hashes, i + at) for at in within]
        return F.least(*found) if len(found) > 1 else found[0]

    return _bind(hashes, lambda found: _each(F.size(words) - span + 1, lambda i: smallest(found, i)))


def _window(words: Column, i: Column, span: int) -> Column:
    return F.array(*[F.get(words, i + at) for at in range(span)])


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``(span, window, items)``: the windows of all items; a shorter item is a window itself."""
    words = items.select("item", _words(F.col("text")).alias("words")).where(F.size("words") > 0)

    def windows(span: int) -> Column:
        count = F.size("words") - span + 1
        fits = F.lit(span == window_words) | (count == 1)
        return F.when(fits, _each(count, lambda i: _window(F.col("words"), i, span))).otherwise(F.array())

    every = F.concat(*[windows(span) for span in range(1, window_words + 1)])
    found = words.select("item", F.explode(every).alias("window"))
    return found.groupBy(F.size("window").alias("span"), "window").agg(F.collect_set("item").alias("items"))


def _candidates(docs: DataFrame, windows: DataFrame, spans: Sequence[int]) -> DataFrame:
    """``(id, n_words, shared)`` for each id: the fingerprints that its text shares with an item."""
    prints = reduce(
        DataFrame.union,
        [windows.where(F.col("span") == n).select(_minima(F.col("window"), n)[0].alias("print")) for n in spans],
    )
    # The null entry keeps a row for documents that share nothing.
    nothing = F.array(F.lit(None).cast("long"))
    profile = _bind(
        _words(F.col("text")),
        lambda words: F.struct(
            F.coalesce(F.size(words), F.lit(0)).cast("long").alias("n_words"),
            F.concat(nothing, *[F.array_distinct(_minima(words, n)) for n in spans]).alias("prints"),
        ),
    )
    rows = docs.select("id", profile.alias("profile")).select(
        "id", "profile.n_words", F.explode("profile.prints").alias("print")
    )
    known = broadcast_if_small(prints.distinct().withColumn("known", F.lit(True)))
    return (
        rows.join(known, "print", "left")
        .where("known or print is null")
        .groupBy("id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("print").alias("shared"))
    )


def _places(words: Column, shared: Column, span: int) -> Column:
    """The windows of a text whose fingerprint is shared, with the position of their first word."""
    marked = F.transform(_minima(words, span), lambda least, i: F.when(F.array_contains(shared, least), i))
    return F.transform(
        F.array_compact(marked),
        lambda i: F.struct(i.alias("start"), F.lit(span).alias("span"), _window(words, i, span).alias("window")),
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """One row for each document id: ``n_words``, ``n_hit`` and the ``items`` found in it.

    A window is ``window_words`` consecutive words of an item; an item with fewer
    words is one window. A document's word is hit if it lies in any occurrence of a
    window. ``items`` lists the ids of items with a window in the document. Words
    are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

    Null and empty texts have no words and no hits, and such items match nothing.
    Rows with equal ids, and all rows without one, share a result row: the longest
    text counts the words. Items without an id are found but not listed.
    """
    named = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    windows = stored(_item_windows(named, window_words), "item-windows")
    # At most ``window_words`` different lengths; without items, one that matches nothing.
    spans = sorted(row["span"] for row in windows.select("span").distinct().collect()) or [window_words]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    candidates = stored(_candidates(source, windows, spans), "candidates")

    sharing = candidates.where(F.size("shared") > 0).select(F.col("id").alias("sharing_id"), "shared")
    places = _bind(
        _words(F.col("text")), lambda words: F.concat(*[_places(words, F.col("shared"), n) for n in spans])
    )
    near = source.join(broadcast_if_small(sharing), F.col("id").eqNullSafe(F.col("sharing_id"))).select(
        "id", F.explode(places).alias("place")
    )
    hits = near.select("id", "place.*").join(broadcast_if_small(windows), ["span", "window"])
    inside = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)))
    found = hits.groupBy("id").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    ).withColumnRenamed("id", "hit_id")
    empty = F.array().cast(found.schema["items"].dataType)
    return candidates.join(found, candidates["id"].eqNullSafe(found["hit_id"]), "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", empty).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item.

    Each row is judged by its own text, whatever its id: a digest of the text names it.
    """
    digest = F.sha2(docs[text_col], 256)
    texts = docs.select(digest.alias("digest"), docs[text_col].alias("text"))
    hits = benchmark_hits(texts, benchmark, "digest").where("n_hit > 0").select(F.col("digest").alias("hit"))
    hits = broadcast_if_small(stored(hits, "hits"))
    return docs.join(hits, digest == hits["hit"], "left_anti")
