"""Learn to tell good documents from bad ones with few or no human labels.

Several simple labellers vote on each document, or abstain. Expectation-maximisation
compares their votes over the whole corpus and estimates how each of them votes on
good and on bad documents, without being told which are which. That gives every
pattern of votes a probability of being good. Linear scorers over hashed words then
learn from these probabilities, one for the form of a text and one for its tone, and so
also judge documents on which the labellers are silent or wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.workspace import stored
from reelstats.llm.texts import as_bytes, picked, schema_with, with_arrays

BAD, GOOD, SILENT = 0, 1, 2
# Labellers of the form of a text and of its tone. Each group has a hidden truth of
# its own; a document is good if both are.
FORM = ("symbols", "repetition", "capitals", "prose", "human_quality")
TONE = ("marked_term", "several_marked_terms", "human_tone")
LABELLERS = FORM + TONE
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_FEATURE_BITS = 18
_STEM_BYTES = 5
# Marked terms are whole words and stems of these lengths: short roots with many endings, and
# longer ones. A whole word ends with a line break, so that it differs from an equal stem.
_TERM_BYTES = (5, 7)
_WORD_END = b"\n"


def _votes(text: bytes, marked: frozenset[bytes]) -> list[int]:
    """The votes of all labellers in order; those of humans are zero, to be added later."""
    words = text.split()
    size = max(1, len(text))
    symbols = 1 - len(text.translate(None, _SYMBOLS)) / size
    capitals = 1 - len(text.translate(None, _CAPITALS)) / size
    distinct = len(set(words)) / max(1, len(words))
    repeats = len(words) >= 50 and distinct < 0.3
    terms = sum(
        word + _WORD_END in marked or any(word[:n] in marked for n in _TERM_BYTES) for word in set(text.lower().split())
    )
    prose = len(words) >= 10 and symbols < 0.01 and capitals < 0.2 and not repeats
    return [
        BAD if symbols > 0.03 else SILENT,
        BAD if repeats else SILENT,
        BAD if capitals > 0.4 else SILENT,
        GOOD if prose else BAD,
        0,
        BAD if terms else GOOD,
        BAD if terms > 1 else GOOD,
        0,
    ]


def marked_terms(labelled: DataFrame, min_documents: int = 5, min_ratio: float = 20.0) -> frozenset[bytes]:
    """Words and word stems that toxic documents have far more often than others.

    ``labelled`` has the columns ``text`` and ``toxic``.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    starts = [F.transform(words, lambda w, n=n: F.substring(w.cast("binary"), 1, n)) for n in _TERM_BYTES]
    whole = F.transform(words, lambda w: F.concat(w.cast("binary"), F.lit(_WORD_END)))
    terms = F.array_distinct(F.concat(whole, *starts))
    totals = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return frozenset()
    counts = labelled.select("toxic", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    ratio = (F.col("toxic") / totals["toxic"]) / ((F.col("clean") + 0.5) / totals["clean"])
    found = counts.where((F.col("toxic") >= min_documents) & (ratio >= min_ratio))
    return frozenset(bytes(row["term"]) for row in found.select("term").collect())


def good_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being good for each pattern of votes, by expectation-maximisation.

    It starts from the share of good votes among those cast, and stops after
    ``rounds`` or once nothing moves.
    """
    votes = np.eye(3)[patterns]
    cast = votes[:, :, :2].sum(axis=1)
    good = (cast[:, GOOD] + 0.5) / (cast.sum(axis=1) + 1)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        share = weights.sum(axis=1) / counts.sum()
        habits = np.einsum("cp,plv->clv", weights, votes) + 1.0
        habits /= habits.sum(axis=2, keepdims=True)
        logs = np.log(share + 1e-12) + np.einsum("plv,clv->pc", votes, np.log(habits))
        new = 1 / (1 + np.exp(np.clip(logs[:, BAD] - logs[:, GOOD], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return new


def _feature(value: bytes) -> int:
    return xxhash.xxh3_64_intdigest(value) >> (64 - _FEATURE_BITS)


def _features(text: bytes) -> np.ndarray:
    """Cells of the distinct words and word stems of a text."""
    words = set(text.lower().split())
    words |= {b"\n" + word[:_STEM_BYTES] for word in words}
    return np.array(sorted({_feature(word) for word in words}), np.int32)


def _fit(rows: list[np.ndarray], target: np.ndarray, steps: int = 100, min_rows: int = 5, shrink: float = 3e-4) -> np.ndarray:
    """Weights of a logistic model over hashed features; the last one is the constant.

    Only features of at least ``min_rows`` rows get a weight, and ``shrink`` pulls each
    weight to zero. So a few telling words decide, not the sum of many common ones.
    """
    n, size = len(rows), 2**_FEATURE_BITS
    cells, owner = np.concatenate(rows), np.repeat(np.arange(n), [len(row) for row in rows])
    used = np.bincount(cells, minlength=size)[cells] >= min_rows
    features, cells = np.unique(cells[used], return_inverse=True)
    # The constant is a feature that every row has.
    last = len(features)
    cells, owner = np.append(cells, np.full(n, last)), np.append(owner[used], np.arange(n))
    pull = np.append(np.full(last, shrink), 0.0)
    weights, seen = np.zeros(last + 1), np.full(last + 1, 1e-8)
    for _ in range(steps):
        margin = np.bincount(owner, weights=weights[cells], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.bincount(cells, weights=error[owner], minlength=last + 1) / n
        seen += slope**2
        step = 0.3 / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * pull)
    result = np.zeros(size + 1)
    result[np.append(features, size)] = weights
    return result


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 8_000,
) -> DataFrame:
    """One row a document with ``score`` and ``kept`` (a score of at least a half).

    ``labels`` has ``quality`` and ``toxic`` (0 or 1) for some documents; it may be
    empty. A document is good if its quality is and it is not toxic; ``score`` is the
    lower of the probabilities of good form and of good tone. The votes of the whole
    corpus set the probabilities. Marked terms are learned from about ``sample_rows``
    labelled documents and the scorers from as many of all, picked by a hash of their id.

    Null and empty texts have no words and are judged by the scorers' constants
    alone. Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    human = (
        labels.where("quality is not null and toxic is not null")
        .groupBy(F.col(id_col).alias("labelled_id"))
        .agg(F.min("quality").cast("int").alias("quality"), F.max("toxic").cast("int").alias("toxic"))
    )
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    # Texts are never shuffled: they meet the ids of a small sample, and votes are narrow.
    shown = F.broadcast(human.where(picked("labelled_id", sample_rows, human.count())))
    labelled = source.join(shown, source[id_col] == shown["labelled_id"]).selectExpr("text", "toxic = 1 as toxic")
    terms = spark.sparkContext.broadcast(marked_terms(stored(labelled, "labelled")))
    schema = schema_with(source.drop("text"), pattern=T.IntegerType())
    powers = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [_votes(text, terms.value) for text in as_bytes(batch.column("text"))]
            patterns = np.array(votes, np.int32).reshape(-1, len(LABELLERS)) @ powers
            yield with_arrays(batch, {"pattern": pa.array(patterns, pa.int32())}, schema.names)

    cast = source.mapInArrow(vote, schema).groupBy(id_col, "pattern").count()
    human_votes = F.coalesce("quality", F.lit(SILENT)) * int(powers[LABELLERS.index("human_quality")]) + F.coalesce(
        1 - F.col("toxic"), F.lit(SILENT)
    ) * int(powers[LABELLERS.index("human_tone")])
    votes = stored(
        cast.join(human, cast[id_col] == human["labelled_id"], "left").select(
            cast[id_col].alias("voted_id"), (F.col("pattern") + human_votes).cast("int").alias("pattern"), "count"
        ),
        "votes",
    )
    # At most 3 to the number of labellers different patterns.
    seen = votes.groupBy("pattern").agg(F.sum("count").alias("count")).toPandas()
    chances: dict[int, list[float]] = {}
    if len(seen):
        patterns = seen["pattern"].to_numpy()[:, None] // powers % 3
        counts = seen["count"].to_numpy()
        groups = (patterns[:, : len(FORM)], patterns[:, len(FORM) :])
        good = np.stack([good_probabilities(group, counts) for group in groups], axis=1)
        chances = dict(zip(seen["pattern"].tolist(), good.tolist()))
    shared = spark.sparkContext.broadcast(chances)
    chosen = F.broadcast(votes.where(picked("voted_id", sample_rows, int(seen["count"].sum()))).dropDuplicates(["voted_id"]))
    sampled = source.join(chosen, source[id_col] == chosen["voted_id"])

    known = schema_with(chosen.select("voted_id"), cells=T.BinaryType(), good=T.ArrayType(T.DoubleType()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(text).tobytes() for text in as_bytes(batch.column("text"))]
            good = [shared.value[pattern] for pattern in batch.column("pattern").to_pylist()]
            new = {"cells": pa.array(found, pa.binary()), "good": pa.array(good, pa.list_(pa.float64()))}
            yield with_arrays(batch, new, known.names)

    # One row an id, however often it occurs, so that what reaches the driver stays small.
    rows = sampled.mapInArrow(features, known).dropDuplicates(["voted_id"]).collect()
    weights = np.zeros((2**_FEATURE_BITS + 1, 2))
    if rows:
        cells = [np.frombuffer(row["cells"], np.int32) for row in rows]
        weights = np.stack([_fit(cells, target) for target in np.array([row["good"] for row in rows]).T], axis=1)
    model = spark.sparkContext.broadcast(weights)
    result = schema_with(source.drop("text"), score=T.DoubleType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = model.value
        for batch in batches:
            sums = [values[_features(text)].sum(axis=0) + values[-1] for text in as_bytes(batch.column("text"))]
            margins = np.array(sums).reshape(-1, 2).min(axis=1)
            found = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield with_arrays(batch, {"score": pa.array(found, pa.float64())}, result.names)

    return source.mapInArrow(score, result).withColumn("kept", F.col("score") >= 0.5)
