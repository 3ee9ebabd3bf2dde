"""Compress vectors to short codes by product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a small codebook for its position. Codebooks are learned by
rounds of assigning and averaging, in whole numbers, so that every run on every
cluster gives the same result.

The nearest entry is found with a geometric near-neighbour access tree over the
entries. A node holds a few split points; every other entry belongs to the closest
of them, and the node knows between which distances from each split point the
entries of each child lie. A part's distances to the split points then rule out whole
children. Distances are rounded outwards and a child is left out only if it is
strictly too far, so ties are kept and settled on exact squared distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.llm.texts import in_parts

_SPLITS = 4


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    steps = points - entry
    return np.einsum("ij,ij->i", steps, steps)


def _under(squares: np.ndarray) -> np.ndarray:
    """A whole number below the root of each square."""
    return np.sqrt(squares).astype(np.int64) - 1


def _over(squares: np.ndarray) -> np.ndarray:
    """A whole number above the root of each square."""
    return np.sqrt(squares).astype(np.int64) + 2


class EntryTree:
    """Finds the nearest entry of a codebook; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.entries, self.splits = entries, self._spread(entries, numbers)
        rest = np.setdiff1d(numbers, self.splits)
        to_splits = np.array([_squares(entries[rest], entries[s]) for s in self.splits])
        closest = to_splits.argmin(axis=0) if len(rest) else rest
        self.children = []
        for number in np.unique(closest):
            inside = closest == number
            nearest, farthest = _under(to_splits[:, inside].min(axis=1)), _over(to_splits[:, inside].max(axis=1))
            self.children.append((EntryTree(entries, rest[inside]), nearest[:, None], farthest[:, None]))

    @staticmethod
    def _spread(entries: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Split points that lie far from each other, found one after the other."""
        chosen = [numbers[0]]
        gap = _squares(entries[numbers], entries[chosen[0]])
        while len(chosen) < _SPLITS and gap.max() > 0:
            chosen.append(numbers[gap.argmax()])
            gap = np.minimum(gap, _squares(entries[numbers], entries[chosen[-1]]))
        return np.array(chosen)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the number of the nearest entry and the squared distance to it."""
        best = np.full(len(points), len(self.entries))
        square = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), best, square)
        return best, square

    def _search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, square: np.ndarray) -> None:
        found = np.array([_squares(points[rows], self.entries[s]) for s in self.splits])
        for number, squares in zip(self.splits, found):
            closer = (squares < square[rows]) | ((squares == square[rows]) & (number < best[rows]))
            best[rows[closer]], square[rows[closer]] = number, squares[closer]
        under, over = _under(found), _over(found)
        for child, nearest, farthest in self.children:
            reach = _over(square[rows])
            possible = ((under - reach <= farthest) & (over + reach >= nearest)).all(axis=0)
            if possible.any():
                child._search(points, rows[possible], best, square)


@dataclass(frozen=True)
class Codebooks:
    """The entries for every part position, as (part, entry, component)."""

    entries: np.ndarray
    trees: list[EntryTree] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "trees", [EntryTree(part) for part in self.entries if len(part)])

    def digest(self) -> str:
        """SHA-256 over all components in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def parts_of(self, vectors: np.ndarray) -> np.ndarray:
        """Whole vectors as (part, vector, component)."""
        return vectors.reshape(len(vectors), len(self.entries), -1).transpose(1, 0, 2)


def _whole_numbers(column: pa.ListArray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and these in whole steps of ``2 ** -bits``."""
    if not size:
        return np.zeros(len(column), bool), np.empty((0, 0), np.int64)
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = lengths == size
    values = column.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    steps = np.floor(values.reshape(-1, size) * 2.0**bits)
    # Squared distances of whole vectors must fit in 63 bits.
    small = (np.abs(steps) < np.sqrt(2.0**60 / size)).all(axis=1)
    fits[fits] = small
    return fits, steps[small].astype(np.int64)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, bits: int) -> tuple[DataFrame, int]:
    """The usable vectors as packed whole numbers, stored, and how many components they have."""
    source = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    lengths = source.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            fits, steps = _whole_numbers(batch.column("vector"), size, bits)
            kept = batch.filter(pa.array(fits))
            packed = pa.array([row.tobytes() for row in steps], pa.binary())
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), packed], ["id", "label", "steps"])

    label = source.schema["label"].dataType.simpleString()
    return stored(source.mapInArrow(pack, f"id long, label {label}, steps binary"), "vectors"), size


def _unpack(column: pa.BinaryArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, size)


def learn_codebooks(packed: DataFrame, size: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks for stored vectors, learned from all of them.

    They start as the parts of the vectors with the smallest ids. Each round replaces
    every entry by the mean of the parts nearest to it, rounded down; entries without
    parts stay. A round sends one sum for each component of the codebooks to the driver.
    """
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    first = [row["steps"] for row in packed.orderBy("id", "steps").limit(entries).collect()]
    start = np.frombuffer(b"".join(map(bytes, first)), np.int64).reshape(len(first), parts, size // parts)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    if not first:
        return books
    for _ in range(rounds):
        shared = packed.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current = shared.value
            # The last component counts the parts.
            sums = np.zeros((*current.entries.shape[:2], current.entries.shape[2] + 1), np.int64)
            for batch in in_parts(batches):
                for part, points in enumerate(current.parts_of(_unpack(batch.column("steps"), size))):
                    nearest = current.trees[part].nearest(points)[0]
                    np.add.at(sums[part], nearest, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

        found = packed.select("steps").mapInArrow(add_up, "place long, value long")
        totals = found.groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect()
        sums = np.zeros((*books.entries.shape[:2], books.entries.shape[2] + 1), object)
        for row in totals:
            sums.flat[row["place"]] = int(row["value"])
        counts = sums[:, :, -1:]
        means = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books.entries)
        books = Codebooks(means.astype(np.int64))
        shared.unpersist()
    return books


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    bits: int = 12,
) -> tuple[DataFrame, Codebooks]:
    """A row for each usable vector, with its id, ``label``, ``code`` and ``error``, and the codebooks.

    Components are rounded down to steps of ``2 ** -bits``. ``code`` has two hex digits
    for each part, the number of its entry. ``error`` is the squared distance, in steps,
    between the vector and its entries.

    Vectors that are null or have a null or infinite component or NaN are left out, as
    are those of another length than most and those too large for exact distances.
    Repeated rows each count. With fewer vectors than ``entries``, codebooks are smaller.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    packed, size = whole_vectors(vectors, id_col, vector_col, label_col, bits)
    books = learn_codebooks(packed, size, parts, entries, rounds)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            points = shared.value.parts_of(_unpack(batch.column("steps"), size))
            found = [tree.nearest(part) for tree, part in zip(shared.value.trees, points)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = np.sum([square for _, square in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                [id_col, "label", "code", "error"],
            )

    label = packed.schema["label"].dataType.simpleString()
    return packed.mapInArrow(assign, f"`{id_col}` long, label {label}, code string, error long"), books
