"""Helpers for operators that work on whole texts inside Arrow batches.

Texts are handled as UTF-8 bytes: ``bytes.split``, ``strip`` and ``lower`` then
act on ASCII white space and the letters A-Z only.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows without an id come after all others.
LAST_ID = 2**63 - 1

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


class Memory(dict):
    """Results by word, worked out when first asked for and bounded in bytes.

    ``trim`` sets all words aside once they take too much, and forgets those set aside
    before. A word that is met again comes back, so frequent words stay. Very long
    words are never kept.
    """

    MAX_BYTES = 32 * 2**20
    MAX_WORD = 1000
    _SLOT = 100

    def __init__(self, work: Callable[[Hashable], bytes]) -> None:
        super().__init__()
        self.work, self.size, self.aside = work, 0, {}

    def __missing__(self, word: str | bytes) -> bytes:
        found = self.aside.get(word)
        if found is None:
            found = self.work(word)
        if len(word) <= self.MAX_WORD:
            self[word] = found
            self.size += sys.getsizeof(word) + sys.getsizeof(found) + self._SLOT
        return found

    def trim(self) -> None:
        if self.size > self.MAX_BYTES:
            self.aside, self.size = dict(self), 0
            self.clear()


def in_parts(batches: Iterable[pa.RecordBatch], max_bytes: int = 4 * 2**20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``, so that a task turns few texts into objects at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_lists(found: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of 32-bit integers as an Arrow column of lists."""
    ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))


def joined_entries(entries: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """For each list of ids the entries that they number, joined; null gives no bytes."""
    # The entries of all ids lie in one buffer, which the rows share.
    found = entries.take(ids.flatten())
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))])
    tokens = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = starts[np.concatenate([[0], np.cumsum(tokens)]).astype(np.int64)].astype(np.int32)
    buffers = [None, pa.py_buffer(ends), found.buffers()[2] or pa.py_buffer(b"")]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null becomes an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def as_text(values: Sequence[bytes | None]) -> pa.Array:
    """UTF-8 bytes as an Arrow string column."""
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def with_arrays(batch: pa.RecordBatch, new: Mapping[str, pa.Array], names: Iterable[str]) -> pa.RecordBatch:
    """The columns ``names``, taken from ``new`` where it has them and else from ``batch``."""
    names = list(names)
    return pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names)


def schema_with(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` with further columns; one of the same name, in any case, is replaced."""
    replaced = {name.lower() for name in added}
    kept = [field for field in df.schema.fields if field.name.lower() not in replaced]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def holder_of(id_col: str) -> Column:
    """A document's place in the order of ids; null comes last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def picked(id_col: str, rows: int, total: int) -> Column:
    """Whether a row is among about ``rows`` of ``total``, by a hash of its id; never if that is null."""
    limit = min(2**63 - 1, 2**63 * rows // max(1, total))
    return F.col(id_col).isNotNull() & (F.shiftrightunsigned(F.xxhash64(id_col), 1) <= limit)


def hash_pairs(values: Sequence[bytes]) -> np.ndarray:
    """A 128-bit hash of each value as two unsigned 64-bit columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8").reshape(-1, 2)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and every bit look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` neighbouring entries, built from runs of doubling size."""
    if len(hashes) < length:
        return hashes[:0]
    block, size, out, covered = hashes, 1, None, 0
    while True:
        factor = np.uint64(pow(_MULTIPLIER, size, _MASK + 1))
        if length & size:
            if out is None:
                out = block
            else:
                tail = block[covered:]
                out = out[: len(tail)] * factor + tail
            covered += size
        if covered == length:
            return out[: len(hashes) - length + 1]
        block = block[:-size] * factor + block[size:]
        size *= 2


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a run of ``length`` from one of the distinct ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0
