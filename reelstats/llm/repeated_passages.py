"""Remove passages that an earlier place in the corpus already has.

A passage is a window of consecutive words. Counting every window would cost as
much as the corpus itself, so each window is represented by its anchor: the run
of ``anchor_words`` words in it with the smallest hash. Equal windows have equal
anchors at the same place in the window, and neighbouring windows mostly share
one, so a seventh of the positions stands for all of them. A count-min sketch,
merged from the partitions, overestimates how often each anchor occurs. Only
windows whose anchor may repeat are grouped exactly, by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.first_holders import KEY_SCHEMA, attach_first_keys, with_numbers
from reelstats.llm.sketches import CountMinCells, repeat_sketch
from reelstats.llm.texts import (
    as_bytes, as_text, covered, free_name, hash_pairs, holder_of, mix, schema_with, span_hashes, with_arrays,
)


class _Windows:
    """The windows of one text, their anchors and their hashes."""

    def __init__(self, words: list[bytes], length: int, anchor_words: int) -> None:
        self.length = length
        self.hashes = hash_pairs(words)
        self.anchors = mix(span_hashes(self.hashes[:, 0], anchor_words))
        choices = sliding_window_view(self.anchors, length - anchor_words + 1)
        self.anchor_of = choices.argmin(axis=1) + np.arange(len(choices))

    def anchor_keys(self) -> np.ndarray:
        return self.anchors[np.unique(self.anchor_of)]

    def suspected(self, may_repeat) -> tuple[np.ndarray, np.ndarray]:
        """Starts and 128-bit keys of the windows that may repeat."""
        places = np.unique(self.anchor_of)
        repeated = np.zeros(len(self.anchors), bool)
        repeated[places] = may_repeat(self.anchors[places])
        starts = np.flatnonzero(repeated[self.anchor_of])
        if not len(starts):
            return starts, self.hashes[:0]
        return starts, span_hashes(self.hashes, self.length)[starts]


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 20,
    anchor_words: int = 8,
    cells: CountMinCells = CountMinCells(),
) -> DataFrame:
    """``docs`` without the words of repeated windows, plus ``n_words`` and ``n_removed``.

    A word goes if any window over it has a word sequence that also starts
    earlier: in a document with a smaller id, or before it in the same text.
    Windows are judged on the input, not on what is left. Words are separated by
    ASCII white space and compared unchanged; the kept ones are joined by one
    space.

    A null text stays null and has no words. A text shorter than a window stays
    whole. Rows with equal ids count as one document, so copies of a row keep
    the same words; rows without an id come last, each as a document of its own.
    Input columns named ``n_words`` or ``n_removed`` are replaced.
    """
    number = free_name(docs, "row_number")
    numbered = with_numbers(docs, id_col, number)
    source = numbered.select(
        holder_of(id_col).alias("holder"), F.col(number).alias("number"), F.col(text_col).alias("text")
    )

    def windows_of(texts: pa.Array) -> Iterator[tuple[int, _Windows]]:
        for row, text in enumerate(as_bytes(texts)):
            words = text.split()
            if len(words) >= window_words:
                yield row, _Windows(words, window_words, anchor_words)

    def anchor_keys(batch: pa.RecordBatch) -> np.ndarray:
        keys = [windows.anchor_keys() for _, windows in windows_of(batch.column("text"))]
        return np.concatenate(keys) if keys else np.empty(0, np.uint64)

    sketch = repeat_sketch(source, anchor_keys, cells)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = sketch.reader()
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty((0, 2), np.uint64))]
            for row, windows in windows_of(batch.column("text")):
                keys = windows.suspected(may_repeat)[1]
                keys = keys[np.unique(keys[:, 1], return_index=True)[1]]
                found.append((np.full(len(keys), row), keys))
            keys = np.concatenate([keys for _, keys in found]).view(np.int64)
            rows = np.concatenate([row for row, _ in found])
            names = [batch.column(name).to_numpy()[rows] for name in ("holder", "number")]
            columns = [pa.array(c) for c in (*names, keys[:, 0], keys[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["holder", "number", "high", "low"])

    first_keys = free_name(docs, "first_keys")
    joined = attach_first_keys(numbered, id_col, number, source.mapInArrow(suspects, KEY_SCHEMA), first_keys)
    schema = schema_with(docs, n_words=T.LongType(), n_removed=T.LongType())

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = sketch.reader()
        for batch in batches:
            own = batch.column(first_keys)
            texts, n_words, n_removed = [], [], []
            for row, text in enumerate(as_bytes(batch.column(text_col))):
                words = text.split()
                n_words.append(len(words))
                gone = 0
                if len(words) >= window_words:
                    windows = _Windows(words, window_words, anchor_words)
                    starts, keys = windows.suspected(may_repeat)
                    if len(starts):
                        low = keys[:, 1]
                        held = np.array(own[row].as_py() or [], np.int64).view(np.uint64)
                        first = np.zeros(len(low), bool)
                        first[np.unique(low, return_index=True)[1]] = True
                        drop = covered(starts[~(first & np.isin(low, held))], window_words, len(words))
                        gone = int(drop.sum())
                        words = [word for word, dropped in zip(words, drop.tolist()) if not dropped]
                texts.append(b" ".join(words))
                n_removed.append(gone)
            valid = batch.column(text_col).is_valid().to_pylist()
            new = {
                text_col: as_text([text if known else None for text, known in zip(texts, valid)]),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
            }
            yield with_arrays(batch, new, schema.names)

    return joined.mapInArrow(clean, schema)
