"""Drop lines that an earlier document already has, such as menus and notices.

Two Bloom filters are merged from the partitions: hashes seen once, and hashes
seen in a second document. Only lines that the second filter suspects are
shuffled, to confirm the repeat and to find the first document that has the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.first_holders import KEY_SCHEMA, attach_first_keys, with_numbers
from reelstats.llm.sketches import BloomCells, repeat_sketch
from reelstats.llm.texts import as_bytes, as_text, free_name, hash_pairs, holder_of, schema_with, with_arrays


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def _lines(text: bytes, min_chars: int) -> tuple[list[bytes], list[int], np.ndarray]:
    """All lines, the numbers of those long enough to judge, and a hash pair for each of these."""
    lines = text.split(b"\n")
    keys = [line.strip().lower() for line in lines]
    judged = [number for number, key in enumerate(keys) if _long_enough(key, min_chars)]
    return lines, judged, hash_pairs([keys[number] for number in judged])


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    cells: BloomCells = BloomCells(),
    only_text: bool = False,
) -> DataFrame:
    """``docs`` without lines that an earlier document has, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of at least ``min_chars`` characters that several documents
    have stays only in the one with the smallest id, as often as it stands there.

    A null or empty text counts as one empty line, and null stays null. Rows with
    equal ids count as one document; rows without an id come last, each
    as a document of its own. Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    With ``only_text`` no column but the text changes, and none is added.
    """
    number = free_name(docs, "row_number")
    numbered = with_numbers(docs, id_col, number)
    source = numbered.select(
        holder_of(id_col).alias("holder"), F.col(number).alias("number"), F.col(text_col).alias("text")
    )

    def distinct_keys(text: bytes) -> np.ndarray:
        hashes = _lines(text, min_chars)[2]
        return hashes[np.unique(hashes[:, 1], return_index=True)[1]]

    def line_keys(batch: pa.RecordBatch) -> np.ndarray:
        keys = [distinct_keys(text)[:, 1] for text in as_bytes(batch.column("text"))]
        return np.concatenate(keys) if keys else np.empty(0, np.uint64)

    seen = repeat_sketch(source, line_keys, cells)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = seen.reader()
        for batch in batches:
            keys = [distinct_keys(text) for text in as_bytes(batch.column("text"))]
            rows = np.repeat(np.arange(len(keys)), [len(found) for found in keys])
            keys = np.concatenate([*keys, np.empty((0, 2), np.uint64)])
            chosen = may_repeat(keys[:, 1]).astype(bool)
            found = keys[chosen].view(np.int64)
            names = [batch.column(name).to_numpy()[rows[chosen]] for name in ("holder", "number")]
            columns = [pa.array(c, pa.int64()) for c in (*names, found[:, 0], found[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["holder", "number", "high", "low"])

    first_keys = free_name(docs, "first_keys")
    joined = attach_first_keys(numbered, id_col, number, source.mapInArrow(suspects, KEY_SCHEMA), first_keys)
    schema = docs.schema if only_text else schema_with(docs, n_lines=T.LongType(), n_dropped=T.LongType())

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = seen.reader()
        for batch in batches:
            own = batch.column(first_keys)
            texts, n_lines, n_dropped = [], [], []
            for row, text in enumerate(as_bytes(batch.column(text_col))):
                lines, judged, hashes = _lines(text, min_chars)
                low = hashes[:, 1]
                held = np.array(own[row].as_py() or [], np.int64).view(np.uint64)
                drop = may_repeat(low).astype(bool) & ~np.isin(low, held)
                gone = {judged[at] for at in np.flatnonzero(drop).tolist()}
                texts.append(b"\n".join([line for number, line in enumerate(lines) if number not in gone]))
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            valid = batch.column(text_col).is_valid().to_pylist()
            new = {text_col: as_text([text if known else None for text, known in zip(texts, valid)])}
            if not only_text:
                new |= {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield with_arrays(batch, new, schema.names)

    return joined.mapInArrow(clean, schema)
