"""Encode texts with a byte-level BPE vocabulary, and decode them again.

The vocabulary file lists byte strings with their ranks. A sentencepiece BPE
model is written from it directly, without training: every byte becomes one
character, every entry a piece, and its score is the negative rank, so that
sentencepiece merges in the order of the ranks. Texts are first cut into
pre-tokens by a pattern, and each pre-token is encoded for itself.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm.texts import Memory, as_lists, in_parts, joined_entries, schema_with, with_arrays

# How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character with number 256 + b: none of them is a
# space or changes under normalisation.
_CHARACTERS = {byte: 256 + byte for byte in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one line an entry: the bytes in base64, then the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


def _characters(value: bytes) -> str:
    return value.decode("latin-1").translate(_CHARACTERS)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model for a vocabulary whose ranks are 0, 1, 2, ...

    An entry's piece number is its rank. The unknown piece, which the format asks
    for, comes after them and is never used, since every single byte has an entry.
    """
    entries = sorted(ranks, key=ranks.__getitem__)
    if [ranks[entry] for entry in entries] != list(range(len(entries))):
        raise ValueError("the ranks of a vocabulary must be 0, 1, 2, ... without gaps")
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs an entry for each of the 256 bytes")
    # Fields of a piece: 1 text, 2 score, 3 type (2: unknown).
    pieces = [
        _message(1, _message(1, _characters(entry).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
        for rank, entry in enumerate(entries)
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + _number(3, 2)))
    # Trainer fields: 3 model type (2: BPE), 4 vocabulary size.
    trainer = _message(2, _number(3, 2) + _number(4, len(pieces)))
    # Normaliser fields: 1 name; 3, 4, 5 dummy prefix, removal and escaping of spaces, all off.
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join(pieces) + trainer + normaliser


class _UnevenSpace(Exception):
    """A text has white space next to a space, so it can't be cut at every space."""


class _Encoder:
    """Encodes texts, with the tokens of each word packed in bytes and remembered.

    A single space between two other characters always starts a pre-token, so the
    stretch from one such space to the next has the same tokens in every text.
    """

    def __init__(self, model: bytes, ranks: dict[bytes, int]) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cut = re.compile(r"(?<=\S) (?=\S)").split
        self.words = Memory(self._word)

    def _tokens(self, stretch: str) -> bytes:
        found: list[int] = []
        for token in self.split(stretch):
            value = token.encode()
            whole = self.ranks.get(value)
            found += [whole] if whole is not None else self.pieces.encode(_characters(value))
        return array("i", found).tobytes()

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnevenSpace
        return self._tokens(" " + word)

    def encode(self, text: str) -> np.ndarray:
        self.words.trim()
        start, *words = text.split(" ")
        try:
            if start[-1:].isspace() or not start:
                raise _UnevenSpace
            packed = [self._tokens(start), *map(self.words.__getitem__, words)]
        except _UnevenSpace:
            start, *words = self.cut(text)
            packed = [self._tokens(start), *(self.words.get(word) or self._tokens(" " + word) for word in words)]
        return np.frombuffer(b"".join(packed), np.int32)


def encode_texts(
    docs: DataFrame,
    vocabulary: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the array ``ids_col``: the tokens of the whole text, without special tokens.

    With ``decoded_col``, the tokens are decoded again in the same pass, and this
    binary column has the bytes that they stand for. ``vocabulary`` is the path of a
    rank file, read where the job is planned. A null or empty text has no tokens. Input
    columns with the names of new ones are replaced.
    """
    ranks = read_ranks(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((sentencepiece_model(ranks), ranks))
    added = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.BinaryType()} if decoded_col else {})
    schema = schema_with(docs, **added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*shared.value)
        entries = pa.array(sorted(encoder.ranks, key=encoder.ranks.__getitem__), pa.binary())
        for batch in in_parts(batches):
            ids = as_lists([encoder.encode(text or "") for text in batch.column(text_col).to_pylist()])
            new = {ids_col: ids} | ({decoded_col: joined_entries(entries, ids)} if decoded_col else {})
            yield with_arrays(batch, new, schema.names)

    return docs.mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, vocabulary: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``df`` with the binary column ``out_col``: the bytes that the tokens stand for.

    No tokens, or null, give no bytes. Token numbers outside the vocabulary fail.
    An input column named ``out_col`` is replaced.
    """
    ranks = read_ranks(vocabulary)
    entries = df.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.__getitem__))
    schema = schema_with(df, **{out_col: T.BinaryType()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(entries.value, pa.binary())
        for batch in batches:
            yield with_arrays(batch, {out_col: joined_entries(vocabulary, batch.column(ids_col))}, schema.names)

    return df.mapInArrow(decode, schema)
