"""Find documents that are nearly the same.

Texts are compared by the Jaccard similarity of their sets of word shingles.
Documents with equal sets form one class, and one document stands for it. MinHash
tables propose which classes to compare. A table's key joins two half keys, one
from each of two small collections, so ``t`` half keys on either side give
``t * t`` tables: the minhashes grow with the square root of the tables. Several
such blocks of tables are used, each with minhashes of its own, because keys that
share a half key miss together: with the default settings a pair at the threshold
is missed once in ten thousand times, and closer pairs far less often.

Every proposed group is then compared on the full sets. A pair is only skipped if
both sides are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.components import connected_components
from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.workspace import stored
from reelstats.llm.sketches import BloomCells, repeat_sketch
from reelstats.llm.texts import as_bytes, hash_pairs, mix, span_hashes


@dataclass(frozen=True)
class Tables:
    """How many minhash tables there are: ``blocks * halves ** 2``."""

    blocks: int = 6
    halves: int = 4
    hashes_per_half: int = 3

    def minhashes(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of every hash function, as (block, side, half, hash)."""
        shape = (self.blocks, 2, self.halves, self.hashes_per_half)
        seeds = mix(np.arange(1, 2 * np.prod(shape) + 1, dtype=np.uint64))
        factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]
        least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), 2048):
            part = shingles[start : start + 2048, None] * factors + shifts
            least = np.minimum(least, part.min(axis=0))
        return least.reshape(shape)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key for every table: all pairs of a left and a right half key of the same block."""
        halves = span_hashes(np.moveaxis(self.minhashes(shingles), -1, 0), self.hashes_per_half)[0]
        left, right = mix(halves[:, 0, :, None]), halves[:, 1, None, :]
        numbers = np.arange(self.blocks * self.halves**2, dtype=np.uint64)
        return mix(mix((left + right).ravel()) + numbers)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Hash pairs of the distinct word runs of a text; a shorter text is one run."""
    found = text.lower().split()
    if not found:
        return np.empty((0, 2), np.uint64)
    runs = span_hashes(hash_pairs(found), min(words, len(found)))
    return runs[np.unique(runs[:, 0], return_index=True)[1]]


def _links(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """Connect sets that are similar enough; returns the number of each set's group.

    ``known`` numbers the groups that are connected already. The most central set
    is compared with all others first. Later only sets outside its group are, each
    with every other set, so no link between two groups is missed.
    """
    sizes = np.array([len(s) for s in sets])
    shingle, posting = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = owner[np.argsort(posting, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(posting, minlength=len(shingle)))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    spread = np.diff(begin)[posting]
    groups = known.copy()

    def compare(at: int) -> None:
        own = posting[first[at] : first[at + 1]]
        shared = np.zeros(len(sets), np.int64)
        lists = [by_shingle[begin[s] : begin[s + 1]] for s in own.tolist()]
        shared += np.bincount(np.concatenate(lists), minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[at] - shared)
        groups[np.isin(groups, groups[near])] = groups[at]

    centre = int(np.argmax(np.add.reduceat(spread, first[:-1])))
    compare(centre)
    for at in range(len(sets)):
        if groups[at] != groups[centre]:
            compare(at)
    return groups


def _compared(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges found by comparing the members of each (hub, block) on their full sets.

    ``members`` has hub, block, id and the component that is known so far.
    """
    rows = (
        members.join(texts, "id")
        .repartition("hub", "block")
        .sortWithinPartitions("hub", "block")
        .select("hub", "block", "id", "component", "text")
    )

    def edges_of(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        known = np.unique(components, return_inverse=True)[1]
        groups = _links(sets, known, percent)
        order = np.lexsort((ids, groups))
        heads = np.concatenate([[True], np.diff(groups[order]) != 0])
        roots = ids[order][np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        return ids[order][~heads], roots[~heads]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, components, sets = None, [], [], []

        def finish() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                found = edges_of(np.array(ids), np.array(components), sets)
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in found], ["a", "b"])

        for batch in batches:
            hub, block, own, component = (batch.column(i).to_pylist() for i in range(4))
            for row, text in enumerate(as_bytes(batch.column("text"))):
                if (hub[row], block[row]) != at:
                    yield from finish()
                    at, ids, components, sets = (hub[row], block[row]), [], [], []
                ids.append(own[row])
                components.append(component[row])
                sets.append(shingle_set(text, words)[:, 0])
        yield from finish()

    return rows.mapInArrow(compare, "a long, b long")


def _pairs_of_blocks(placed: DataFrame, block_shingles: int) -> DataFrame:
    """The members of each hub dealt to pairs of blocks, so that every link still unknown lies in a pair.

    ``placed`` has hub, id, n_shingles and component. A hub's largest component is
    linked already, so two blocks of it need not meet; all other pairs do.
    """
    sizes = placed.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    totals = sizes.groupBy("hub").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.max_by("size", F.struct("n", "component")).alias("main_size"),
        F.sum("size").alias("size"),
    )
    counts = totals.where("size > main_size").select(
        "hub",
        "main",
        F.ceil(F.col("main_size") / block_shingles).alias("inner"),
        F.ceil((F.col("size") - F.col("main_size")) / block_shingles).alias("outer"),
    )
    total = F.col("inner") + F.col("outer")
    own = F.expr("if(component = main, pmod(xxhash64(id), inner), inner + pmod(xxhash64(id), outer))")
    first_partner = F.when(F.col("component") == F.col("main"), F.col("inner")).otherwise(F.lit(0).cast("long"))
    dealt = placed.join(counts, "hub").select(
        "hub", "id", "component", total.alias("total"), own.alias("own"),
        F.explode(F.sequence(first_partner, total - 1)).alias("partner"),
    )
    pair = F.least("own", "partner") * F.col("total") + F.greatest("own", "partner")
    return dealt.where("own != partner").select("hub", "id", "component", pair.alias("block"))


def _texts_of(texts: DataFrame, members: DataFrame, cells: BloomCells) -> DataFrame:
    """``texts`` without most of those that no member asks for, so that few are shuffled.

    A Bloom filter of bounded size holds the members' ids, so none of theirs is lost.
    """

    def twice(batch: pa.RecordBatch) -> np.ndarray:
        # The sketch tells what was counted twice; counting all ids twice makes it a plain filter.
        return np.repeat(batch.column("id").to_numpy().view(np.uint64), 2)

    wanted = repeat_sketch(members.select("id").distinct(), twice, cells)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_member = wanted.reader()
        for batch in batches:
            ids = batch.column("id").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(is_member(ids).astype(bool)))

    return texts.mapInArrow(choose, texts.schema)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    tables: Tables = Tables(),
    block_shingles: int = 4_000_000,
    member_cells: BloomCells = BloomCells(),
) -> DataFrame:
    """One row a document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the shared shingles are at least ``min_percent``
    of all their shingles. ``component_id`` is the smallest id that links lead to,
    and ``kept`` marks the document that has it. Words are separated by ASCII white
    space, with A-Z in lower case; a text of fewer words is a single shingle.

    Null and empty texts are linked with nothing, not even each other. An id names
    one text: repeated rows get equal results. Rows without an id can't be named as
    a partner; they get no component and are kept.

    Groups that hold more than ``block_shingles`` are compared in blocks. The
    members that this leaves outside the main group are then dealt to blocks of
    their own, and each of these is compared with every other block. So no more
    than two blocks are held at once.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys = [], [], []
            for text in as_bytes(batch.column("text")):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                sums.append(mix(shingles).sum(axis=0, dtype=np.uint64))
                keys.append(tables.keys(shingles[:, 0]) if len(shingles) else np.empty(0, np.uint64))
            high, low = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64).T
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(sizes, pa.int64()), pa.array(high), pa.array(low),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["id", "n_shingles", "high", "low", "keys"],
            )

    schema = "id long, n_shingles long, high long, low long, keys array<long>"
    profiles = stored(source.mapInArrow(profile, schema), "profiles")
    named = profiles.where("id is not null and n_shingles > 0")
    classes = named.groupBy("high", "low").agg(F.min("id").alias("class_id"))

    # The smallest class of each table entry is the hub that its other members meet at.
    entry = Window.partitionBy("key").orderBy("id")
    pairs = (
        named.groupBy("high", "low")
        .agg(F.min(F.struct("id", "n_shingles", "keys")).alias("first"))
        .select("first.id", "first.n_shingles", F.explode("first.keys").alias("key"))
        .withColumn("hub", F.first("id").over(entry))
        .where("hub < id")
        .groupBy("hub", "id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    pairs = stored(pairs, "pairs")
    large = (
        pairs.groupBy("hub").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > block_shingles)
        .select("hub", F.ceil(F.col("size") / block_shingles).cast("int").alias("blocks"))
    )
    # Few groups are that large, so pairs needn't be dealt by hub to find theirs.
    large = broadcast_if_small(stored(large, "large-groups"))
    blocked = pairs.join(large, "hub", "left").select(
        "hub", "id", "n_shingles", "blocks", F.expr("if(blocks is null, 0, pmod(xxhash64(id), blocks))").cast("int").alias("block")
    )
    hubs = blocked.select("hub", "block").distinct().select("hub", "block", F.col("hub").alias("id"))
    members = blocked.select("hub", "block", "id").union(hubs).withColumn("component", F.col("id"))
    texts = _texts_of(source.where("id is not null"), pairs.select("id").union(pairs.select("hub")), member_cells)
    edges = stored(_compared(members, texts, shingle_words, min_percent), "links")

    split = stored(blocked.where("blocks is not null"), "split")
    if not split.isEmpty():
        known = connected_components(edges)
        placed = split.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        spread = _pairs_of_blocks(placed, block_shingles)
        edges = edges.union(_compared(spread, texts, shingle_words, min_percent))

    components = connected_components(edges).withColumnRenamed("node", "class_id")
    linked = (
        named.select("id", "high", "low").distinct()
        .join(classes, ["high", "low"])
        .join(components, "class_id", "left")
        .select("id", F.coalesce("component", "class_id").alias("component_id"))
    )
    return (
        profiles.select("id", "n_shingles")
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.expr("component_id is null or component_id = id").alias("kept"),
        )
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of every group of near duplicates."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where("not kept").select(F.col(id_col).alias("dropped_id")).distinct()
    dropped = broadcast_if_small(stored(dropped, "dropped"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
