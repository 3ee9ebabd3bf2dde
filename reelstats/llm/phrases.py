"""Find the phrases whose words occur together more often than they would by chance.

Texts are dealt into shards, and each shard gets an FM-index over word numbers: the
word before every place in the order of what follows it, and the same for the
reversed text. All occurrences of a phrase are one interval in either order. Taking
in the word before the phrase, or the one after it, narrows both intervals, and the
size of an interval is the phrase's count.

Phrases grow one word at a time, to both sides. A shard keeps what it reaches from
either side: those phrases whose beginning and end may both be frequent. It reports
their counts, which are then summed over the shards.

A sketch of summed counts comes first. It tells which phrases can't be frequent over
all shards, so that these are neither extended nor reported. No frequent phrase can be
missed, however rare it is in a shard. The sketch has a fixed size; if a corpus outgrows
it, more phrases are reported and the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ranking import top_k_per_group
from reelstats.functions.workspace import stored
from reelstats.llm.sketches import SLICE_BITS, BloomCells, RepeatSketch, pack_sorted, unpack_sorted
from reelstats.llm.texts import as_bytes, as_text, hash_pairs, in_parts, mix

# Lowers A-Z and makes every mark that ends a piece a full stop.
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9
)
_STOP = b"."
_SHARD_WORDS = 2_000_000


def _order(numbers: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text, ordered by the ``depth`` words that start there."""
    ranks, covered = numbers.astype(np.int64), 1
    while covered < depth:
        step = min(covered, depth - covered)
        following = np.concatenate([ranks[step:], np.zeros(step, np.int64)])
        pairs = ranks * (int(ranks.max()) + 1) + following
        order = np.argsort(pairs, kind="stable")
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.concatenate([[0], np.diff(pairs[order]) != 0]))
        covered += step
    return np.argsort(ranks, kind="stable")


def _longer_keys(keys: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word at the end."""
    return mix(keys) + next_words


class _Shard(dict):
    """Texts of one language as word numbers; number 0 ends a piece."""

    def __init__(self) -> None:
        super().__init__({_STOP: 0})
        self.parts: list[np.ndarray] = [np.zeros(1, np.int32)]
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def add(self, text: bytes) -> None:
        words = text.translate(_TABLE).replace(_STOP, b" . ").split()
        self.parts += [np.fromiter(map(self.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
        self.size += len(words)

    def numbers(self) -> np.ndarray:
        return np.concatenate(self.parts)

    def word_keys(self, lang: str) -> np.ndarray:
        """A key for each word number, different in every language."""
        language = lang.encode() + b" "
        return hash_pairs([language + word for word in self])[:, 0]


def _phrase_keys(numbers: np.ndarray, words: np.ndarray, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two words and so on: where they start, and their keys."""
    starts = np.flatnonzero(numbers)
    keys = words[numbers[starts]]
    yield starts, keys
    for size in range(2, max_words + 1):
        # A stop ends the text, so the next place always exists.
        following = numbers[starts + size - 1]
        goes_on = following > 0
        starts, keys = starts[goes_on], _longer_keys(keys[goes_on], words[following[goes_on]])
        yield starts, keys


def _shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[tuple[str, _Shard]]:
    """The texts of a task by language, in shards of bounded size."""
    shards: dict[str, _Shard] = {}
    for batch in in_parts(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), as_bytes(batch.column("text"))):
            shards.setdefault(lang, _Shard()).add(text)
            if sum(shard.size for shard in shards.values()) >= shard_words:
                yield from shards.items()
                shards = {}
    yield from shards.items()


def _count_sketch(docs: DataFrame, max_words: int, least: int, shard_words: int, cells: BloomCells) -> RepeatSketch:
    """Tells which phrases may occur ``least`` times."""
    slices = 2 ** max(0, cells.cell_bits - SLICE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches, shard_words):
            phrases = _phrase_keys(shard.numbers(), shard.word_keys(lang), max_words)
            touched = np.concatenate([cells.of(keys).astype(np.uint32).ravel() for _, keys in phrases])
            found, times = np.unique(touched, return_counts=True)
            times = np.minimum(times, least).astype(np.uint32)
            ends = np.searchsorted(found >> np.uint32(SLICE_BITS), np.arange(slices + 1))
            for number, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    inside = pack_sorted(found[start:end] & np.uint32(2**SLICE_BITS - 1))
                    values = [[number], [inside], [zstandard.compress(times[start:end].tobytes(), 1)]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["slice", "cells", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, inside, times in zip(*(column.to_pylist() for column in batch.columns)):
                total = sums.setdefault(number, np.zeros(2**SLICE_BITS, np.uint32))
                touched = unpack_sorted(inside)
                added = total[touched] + np.frombuffer(zstandard.decompress(times), np.uint32)
                total[touched] = np.minimum(added, least)
        for number, total in sums.items():
            if (total >= least).any():
                packed = zstandard.compress(np.packbits(total >= least, bitorder="little").tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([packed])], ["slice", "bits"])

    merged = docs.mapInArrow(count, "slice long, cells binary, times binary").repartition(slices, "slice")
    # At most one bit for each cell reaches the driver.
    found = {row["slice"]: bytes(row["bits"]) for row in merged.mapInArrow(merge, "slice long, bits binary").collect()}
    return RepeatSketch(cells, docs.sparkSession.sparkContext.broadcast(found))


def _extend(
    symbols: np.ndarray, counts: np.ndarray, low: np.ndarray, other_low: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Take in one more word at the side that ``symbols`` lists.

    For each interval and word: the interval's number, the word, the new intervals in
    this order and in the other one, and the count.
    """
    # The place of a word's n-th occurrence among all places that start with a word.
    target = np.empty(len(symbols), np.int64)
    target[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    owner = np.repeat(np.arange(len(low)), n)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    keys, first, found = np.unique(owner * len(counts) + symbols[places], return_index=True, return_counts=True)
    grown, word = np.divmod(keys, len(counts))
    # In the other order, the interval is sorted by the word taken in.
    ahead = np.cumsum(found) - found
    starts = np.searchsorted(grown, np.arange(len(low)))
    inner = ahead - ahead[starts[grown]]
    return grown, word, target[places[first]], other_low[grown] + inner, found


@dataclass(frozen=True)
class _Phrases:
    """Phrases of one length in a shard: their words, keys and counts, and where their intervals start."""

    words: np.ndarray
    keys: np.ndarray
    n: np.ndarray
    low: np.ndarray
    back_low: np.ndarray

    def where(self, chosen: np.ndarray) -> _Phrases:
        return _Phrases(self.words[chosen], self.keys[chosen], self.n[chosen], self.low[chosen], self.back_low[chosen])


class _Index:
    """An FM-index of a text and of its reverse; number 0 ends a piece."""

    def __init__(self, text: np.ndarray, words: np.ndarray, depth: int) -> None:
        back = text[::-1]
        self.words, self.counts = words, np.bincount(text, minlength=len(words))
        self.before = np.roll(text, 1)[_order(text, depth)]
        self.after = np.roll(back, 1)[_order(back, depth)]

    def single_words(self) -> _Phrases:
        low = (np.cumsum(self.counts) - self.counts)[1:]
        return _Phrases(np.arange(1, len(self.words))[:, None], self.words[1:], self.counts[1:], low, low)

    def longer(self, phrases: _Phrases) -> _Phrases:
        """The phrases of one more word whose beginning and end are both among ``phrases``."""
        low, back_low, n = phrases.low, phrases.back_low, phrases.n
        end, before, at, back_at, found = _extend(self.before, self.counts, low, back_low, n)
        beginning, after, _, reached, _ = _extend(self.after, self.counts, back_low, low, n)
        # Both sides reach a phrase at the same place: from its end, and from its beginning.
        _, left, right = np.intersect1d(
            np.where(before > 0, at, -1), np.where(after > 0, reached, -2), return_indices=True
        )
        start, last = beginning[right], phrases.words[end[left], -1]
        return _Phrases(
            np.column_stack([phrases.words[start], last]),
            _longer_keys(phrases.keys[start], self.words[last]),
            found[left],
            at[left],
            back_at[left],
        )


def _shard_counts(
    lang: str, shard: _Shard, max_words: int, may_be_frequent: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """The phrases of a shard that may be frequent, their number of words and their counts.

    The empty phrase comes first, once for each word.
    """
    numbers, words = shard.numbers(), shard.word_keys(lang)
    yield pa.array([""]), 0, np.array([np.count_nonzero(numbers)])
    often = may_be_frequent(words).astype(bool)
    often[0] = False
    frequent = np.flatnonzero(often)
    entries = list(shard)
    spelled = as_text([_STOP, *[entries[at] for at in frequent.tolist()]])
    yield spelled[1:], 1, np.bincount(numbers, minlength=len(words))[frequent]
    if max_words < 2 or not len(frequent):
        return

    _, (starts, pairs) = _phrase_keys(numbers, words, 2)
    together = np.zeros(len(numbers) + 1, bool)
    together[starts + 1] = may_be_frequent(pairs).astype(bool) & often[numbers[starts]] & often[numbers[starts + 1]]
    # A stop stands wherever two words can't be a frequent pair; words alone between stops go.
    kept = together[:-1] | together[1:]
    renumbered = np.where(often, np.cumsum(often), 0)
    stops = np.where(together[:-1], -1, 0)
    cut = np.stack([stops, renumbered[numbers]], axis=1)[kept].ravel()
    text = np.concatenate([[0], cut[cut >= 0], [0]])

    index = _Index(text, np.concatenate([words[:1], words[frequent]]), max_words)
    phrases = index.single_words()
    for size in range(2, max_words + 1):
        phrases = index.longer(phrases)
        phrases = phrases.where(may_be_frequent(phrases.keys).astype(bool))
        if not len(phrases.n):
            return
        yield pc.binary_join_element_wise(*[spelled.take(pa.array(column)) for column in phrases.words.T], " "), size, phrases.n


def frequent_phrases(
    docs: DataFrame,
    max_words: int,
    least: int,
    lang_col: str,
    text_col: str,
    shard_words: int = _SHARD_WORDS,
    cells: BloomCells = BloomCells(cell_bits=29, hashes=1),
) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, total)`` for phrases of up to ``max_words`` words, and ``(lang, n)`` for all words."""
    source = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")
    )
    sketch = _count_sketch(source, max_words, least, shard_words, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_be_frequent = sketch.reader()
        for lang, shard in _shards(batches, shard_words):
            for phrases, size, n in _shard_counts(lang, shard, max_words, may_be_frequent):
                columns = {
                    "lang": pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int32))),
                    "phrase": phrases,
                    "size": pa.array(np.full(len(phrases), size, np.int32)),
                    "n": pa.array(n.astype(np.int64)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    counted = source.mapInArrow(count, "lang string, phrase string, size int, n long")
    totals = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("total"))
    found = stored(totals.where((F.col("total") >= least) | (F.col("size") == 0)), "phrases")
    return found.where("size > 0"), found.where("size = 0").select("lang", F.col("total").alias("n"))


def mine_phrases(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_words: int = 5,
    least: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to ``max_words`` words of one piece of text and occurs ``a`` times, at
    least ``least``. Cut in two, its parts occur ``l`` and ``r`` times, and the score is
    1000 * a * n / (l * r), rounded down, with ``n`` words in the language. The cut with
    the lowest score counts, the earliest of equal ones. A phrase that always stands
    inside the same longer one is left out.

    Words are separated by spaces and tabs, pieces by ``. , ; : ! ?`` and line breaks,
    and A-Z are lowered. Documents without a language count as ``und``; null and empty
    texts have no words. Repeated documents count each time.
    """
    phrases, languages = frequent_phrases(docs, max_words, least, lang_col, text_col)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2").select(
        "lang",
        F.explode(F.array(*[F.array_join(F.slice(words, at, F.col("size") - 1), " ") for at in (1, 2)])).alias("phrase"),
        F.col("total"),
    )
    candidates = phrases.where("size > 1").join(longer.distinct(), ["lang", "phrase", "total"], "left_anti")
    every_cut = F.explode(F.expr("sequence(1, size - 1)")).alias("cut")
    cuts = candidates.select("lang", "phrase", "size", F.col("total").alias("a"), every_cut).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"),
    )
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("total").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("total").alias("r"))
    # Products may pass 64 bits.
    score = F.expr(
        "(1000 * cast(a as decimal(18,0)) * cast(n as decimal(17,0)))"
        " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    )
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(languages, "lang")
        .select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("parts"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("n").alias("n"), F.min("parts").alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.withColumn("rank", F.col("rank").cast("long"))
