"""Sketches that tell which keys of a corpus may occur more than once.

Every partition counts its keys into numbered cells and sends only the cells it
touched. The merged counts stop at two, and one bit a cell is left: "touched
twice or more". That is at most ``2 ** cell_bits / 8`` bytes, whatever the size
of the corpus, and it is broadcast. A key that occurs twice always finds all its
cells touched twice, so a reader loses no repeated key. When a corpus outgrows
the sketch, more single keys look repeated and the exact step that follows has
more to do; its result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from reelstats.llm.texts import mix

# Cells in one slice; slices are merged apart from each other.
SLICE_BITS = 22
# Keys that a task holds before it sends its cells.
_HELD_KEYS = 4_000_000


@dataclass(frozen=True)
class CountMinCells:
    """A count-min layout: each hash function has a row of counters of its own."""

    cell_bits: int = 29
    rows_log2: int = 1

    def of(self, keys: np.ndarray) -> np.ndarray:
        width = self.cell_bits - self.rows_log2
        rows = [
            (mix(keys + np.uint64(row + 1)) >> np.uint64(64 - width)) + np.uint64(row << width)
            for row in range(2**self.rows_log2)
        ]
        return np.stack(rows)


@dataclass(frozen=True)
class BloomCells:
    """A Bloom layout: all hash functions share one row of cells."""

    cell_bits: int = 28
    hashes: int = 3

    def of(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(64 - self.cell_bits)
        return np.stack([mix(keys + np.uint64(row + 1)) >> shift for row in range(self.hashes)])


Cells = CountMinCells | BloomCells


class RepeatSketch:
    """Answers, inside a task, which keys may occur more than once."""

    def __init__(self, cells: Cells, slices: Broadcast) -> None:
        self.cells, self.slices = cells, slices

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Unpack the sketch once for a task and return a test for arrays of keys."""
        bits = np.zeros(max(1, 2**self.cells.cell_bits // 8), np.uint8)
        size = 2**SLICE_BITS // 8
        for number, packed in self.slices.value.items():
            part = np.frombuffer(zstandard.decompress(packed), np.uint8)[: len(bits)]
            bits[number * size : number * size + len(part)] = part

        def may_repeat(keys: np.ndarray) -> np.ndarray:
            at = self.cells.of(keys)
            return np.all((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1, axis=0)

        return may_repeat


def pack_sorted(cells: np.ndarray) -> bytes:
    """Ascending cell numbers as compressed steps."""
    steps = np.diff(cells.astype(np.uint32), prepend=np.uint32(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack_sorted(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _partition_rows(cells: np.ndarray) -> pa.RecordBatch:
    """One row for each slice: the cells touched once, and those touched more often."""
    found, times = np.unique(cells, return_counts=True)
    number = found >> np.uint64(SLICE_BITS)
    rows = []
    for part in np.unique(number):
        low, high = np.searchsorted(number, [part, part + np.uint64(1)])
        inside, again = found[low:high] & np.uint64(2**SLICE_BITS - 1), times[low:high] > 1
        rows.append((int(part), pack_sorted(inside[~again]), pack_sorted(inside[again])))
    slices, once, more = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(slices, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
        ["slice", "once", "more"],
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, once, more in zip(*(column.to_pylist() for column in batch.columns)):
            seen = counts.setdefault(number, np.zeros(2**SLICE_BITS, np.uint8))
            cells = unpack_sorted(once)
            seen[cells] = np.minimum(seen[cells] + 1, 2)
            seen[unpack_sorted(more)] = 2
    for number, seen in counts.items():
        if (seen > 1).any():
            packed = zstandard.compress(np.packbits(seen > 1, bitorder="little").tobytes(), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([packed], pa.binary())], ["slice", "bits"]
            )


def repeat_sketch(df: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], cells: Cells) -> RepeatSketch:
    """Count the 64-bit keys that ``keys_of`` finds in each batch of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(keys_of(batch))
            size += len(held[-1])
            if size >= _HELD_KEYS:
                yield _partition_rows(cells.of(np.concatenate(held)))
                held, size = [], 0
        if size:
            yield _partition_rows(cells.of(np.concatenate(held)))

    slices = max(1, 2 ** (cells.cell_bits - SLICE_BITS))
    merged = (
        df.mapInArrow(count, "slice int, once binary, more binary")
        .repartition(slices, "slice")
        .mapInArrow(_merge, "slice int, bits binary")
    )
    # At most one bit for each cell reaches the driver.
    found = {row["slice"]: bytes(row["bits"]) for row in merged.collect()}
    return RepeatSketch(cells, df.sparkSession.sparkContext.broadcast(found))
