"""Score documents by the likelihood of their words under subword pieces.

A public subword vocabulary gives the pieces. A word can be cut into pieces in many
ways; its probability is the sum over all of them, found by a forward recursion in
log space. Pieces do not reach across words, so a document's probability is the
product over its words.

Words that training documents hold are one more way through the lattice: a single
arc as likely as their count, less a discount. The discounts add up to the weight of
the ways through smaller pieces, which matter most for words never seen. How likely
each piece is comes from the distinct training words, since common ones have their
own arc.

A word is scored once for the whole corpus. The most frequent words are broadcast,
at most ``frequent`` of them. Only rarer words are joined, so no key of that join is
held by many rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.llm.texts import as_bytes, as_text

# The token that ends a document; no word holds a line break.
_END = "\n"
# Distinct words that a task counts before it passes them on.
_HELD_WORDS = 500_000
# Added to the count of each piece, so that unused pieces keep a chance.
_PIECE_PRIOR = 0.1


class _Pieces:
    """The pieces of a vocabulary with their log probabilities."""

    def __init__(self, model: bytes, log_probs: np.ndarray) -> None:
        names = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(names.get_piece_size())
        self.bytes = {int(names.id_to_piece(i)[3:5], 16): float(log_probs[i]) for i in size if names.is_byte(i)}
        self.log_probs = {
            names.id_to_piece(i): float(log_probs[i])
            for i in size
            if not (names.is_byte(i) or names.is_control(i) or names.is_unknown(i))
        }
        self.longest = max(map(len, self.log_probs))

    def score(self, word: str) -> float:
        """Natural log of the summed probability of all ways to cut ``word``."""
        text = "▁" + word
        find = self.log_probs.get
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                found = find(text[start:end])
                if found is not None:
                    ways.append(reached[start] + found)
            if find(text[end - 1]) is None:
                spelled = text[end - 1].encode("utf-8", "replace")
                ways.append(reached[end - 1] + sum(self.bytes[byte] for byte in spelled))
            most = max(ways)
            reached.append(most if len(ways) == 1 else most + math.log(sum([math.exp(way - most) for way in ways])))
        return reached[-1]


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, trained)``: how often each word of the corpus stands in training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        other: set[bytes] = set()

        def flush() -> pa.RecordBatch:
            only_held_out = [word for word in other if word not in seen]
            words = pa.array([*seen, *only_held_out], pa.binary()).cast(pa.string(), safe=False)
            times = pa.array([*seen.values(), *[0] * len(only_held_out)], pa.int64())
            return pa.RecordBatch.from_arrays([words, times], ["word", "trained"])

        for batch in batches:
            for text, held_out in zip(as_bytes(batch.column("text")), batch.column("held_out").to_pylist()):
                (other if held_out else seen).update(text.lower().split())
                if len(seen) + len(other) > _HELD_WORDS:
                    yield flush()
                    seen, other = Counter(), set()
        yield flush()

    return docs.select("text", "held_out").mapInArrow(count, "word string, trained long").groupBy("word").agg(
        F.sum("trained").alias("trained")
    )


def _piece_log_probs(words: DataFrame, model: bytes) -> np.ndarray:
    """Log probabilities of all pieces, counted once for each distinct training word."""
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        totals = np.zeros(size, np.int64)
        for batch in batches:
            words = [word.decode("utf-8", "replace") for word in as_bytes(batch.column("word"))]
            found = pieces.encode(words, num_threads=1)
            totals += np.bincount([i for ids in found for i in ids], minlength=size)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "times"])

    rows = words.where("trained > 0").select("word").mapInArrow(count, "piece long, times long")
    totals = np.full(size, _PIECE_PRIOR)
    for row in rows.groupBy("piece").agg(F.sum("times").alias("times")).collect():
        totals[row["piece"]] += row["times"]
    return np.log(totals / totals.sum())


def score_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 200_000,
) -> DataFrame:
    """One row a document with ``score``, the log10 probability of its whole text.

    Documents whose id has a CRC-32 of 1 modulo 5 are ``held_out``: they are scored,
    but the model learns nothing from them. ``vocabulary`` is the path of a
    sentencepiece model, read where the job is planned. Words are separated by ASCII
    white space, with A-Z in lower case, and each document ends with one more token.
    ``n_tokens`` counts them, ``n_known`` those that training documents have, and
    ``train_tokens`` all training tokens. ``base_score`` is the log10 probability
    under plain word counts, each raised by a half.

    Null and empty texts hold the end token only. Rows without an id are trained on.
    Repeated rows are scored, and counted, one by one.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        model = file.read()
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    words = stored(_word_counts(source), "word-counts")

    documents = source.where("not held_out").count()
    count = F.col("trained")
    trained = words.agg(
        F.coalesce(F.sum(count), F.lit(0)).alias("n"),
        F.count_if(count > 0).alias("kinds"),
        F.count_if(count == 1).alias("once"),
        F.count_if(count == 2).alias("twice"),
    ).first()
    tokens, kinds = trained["n"] + documents, trained["kinds"] + (documents > 0)
    # The usual estimate of how much smaller a count would be in new text.
    discount = (trained["once"] + 1) / (trained["once"] + 2 * trained["twice"] + 2)
    # Whole words, words in pieces and the end token share one unit of probability.
    in_pieces = (1 + discount * trained["kinds"]) / (tokens + 2)
    shared = spark.sparkContext.broadcast((model, _piece_log_probs(words, model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(*shared.value)
        for batch in batches:
            words = [word.decode("utf-8", "replace") for word in as_bytes(batch.column("word"))]
            whole = np.maximum(batch.column("trained").to_numpy() - discount, 0) / (tokens + 2)
            cut = np.array([pieces.score(word) for word in words]) + math.log(in_pieces)
            with np.errstate(divide="ignore"):
                found = np.logaddexp(np.log(whole), cut) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["word", "trained", "score"])

    scored = stored(words.mapInArrow(score, "word string, trained long, score double"), "word-scores")
    divisor = tokens + 0.5 * (kinds + 1)
    top = scored.orderBy(F.desc("trained"), "word").limit(frequent).toPandas()
    known = {_END.encode(): (documents, math.log10((documents + 1) / (tokens + 2)))}
    known |= {word.encode(): entry for word, *entry in top.itertuples(index=False, name=None)}
    common = spark.sparkContext.broadcast({
        word: (math.log10((count + 0.5) / divisor), value, int(count > 0)) for word, (count, value) in known.items()
    })

    schema = (
        "row long, id long, held_out boolean, tokens long, word string, n long, base double, own double, known double"
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with the sums over its frequent words, then one for each rarer word.

        The first row's word is a line break and the row's number: it matches no
        word and no other row, so these rows spread evenly in the join.
        """
        entries = common.value
        end_of_text = entries[_END.encode()]
        for batch in batches:
            rows: list[tuple] = []
            ids = (batch.column(name).to_pylist() for name in ("row", "id", "held_out"))
            for row, own_id, is_held_out, text in zip(*ids, as_bytes(batch.column("text"))):
                words = text.lower().split()
                found = list(map(entries.get, words))
                values = np.array([end_of_text, *filter(None, found)]).sum(axis=0).tolist()
                rows.append((row, own_id, is_held_out, len(words) + 1, f"{_END}{row}".encode(), 1, *values))
                rare = Counter([word for word, entry in zip(words, found) if entry is None])
                rows += [(row, None, None, 0, word, n, 0.0, 0.0, 0.0) for word, n in rare.items()]
            if rows:
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), None, pa.int64(), *[pa.float64()] * 3]
                arrays = [as_text(c) if kind is None else pa.array(c, kind) for c, kind in zip(columns, kinds)]
                names = ["row", "id", "held_out", "tokens", "word", "n", "base", "own", "known"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    numbered = source.select("text", "held_out", F.col("id").cast("long"), F.monotonically_increasing_id().alias("row"))
    parts = numbered.mapInArrow(sums, schema).join(scored, "word", "left")
    rare = F.col("score").isNotNull()
    base = F.when(rare, F.col("n") * F.log10((F.col("trained") + 0.5) / divisor)).otherwise(F.col("base"))
    return (
        parts.groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.max("held_out").alias("held_out"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(F.when(rare, F.when(F.col("trained") > 0, F.col("n")).otherwise(0)).otherwise(F.col("known")))
            .cast("long").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(base).alias("base_score"),
            F.sum(F.when(rare, F.col("n") * F.col("score")).otherwise(F.col("own"))).alias("score"),
        )
        .drop("row")
    )
