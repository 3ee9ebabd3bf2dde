"""Encode texts with a sentencepiece vocabulary of merge type, and decode them again.

The model file gives the pieces and their scores. A text starts as single
characters. An agenda holds every pair of neighbours that forms a piece, ordered by
score and then by place; the best pair is merged, and the pairs that the new symbol
forms with its neighbours join the agenda. Characters that end up outside the
vocabulary are spelled in bytes.

No piece has a space mark after another character, so nothing merges across the
start of a word. Each word is therefore merged once and remembered. The new words of
every batch are also given to the sentencepiece library, and a difference fails the job.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm.texts import Memory, as_lists, in_parts, joined_entries, schema_with, with_arrays

# Stands for a space inside pieces.
MARK = "▁"

# Bytes that are no character are decoded one by one.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PieceVocabulary:
    """Pieces, scores and byte pieces of a model, with the agenda that merges by them."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        spelled = [n for n in numbers if library.is_byte(n)]
        special = {n for n in numbers if library.is_control(n) or library.is_unknown(n)}
        plain = [n for n in numbers if n not in special and not library.is_byte(n)]
        if len(spelled) != 256 or any(library.is_unused(n) for n in numbers):
            raise ValueError("the vocabulary must spell unknown characters in bytes and have no unused pieces")
        self.bytes = spelled
        self.number = {library.id_to_piece(n): n for n in plain}
        # The agenda takes its smallest entry first.
        self.cost = {piece: -library.get_score(n) for piece, n in self.number.items()}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.number):
            raise ValueError("the vocabulary must not have pieces that go on after the end of a word")
        self.prefixed = library.normalize("a").startswith(MARK)
        self.entries = [b""] * len(numbers)
        for piece, n in self.number.items():
            self.entries[n] = piece.replace(MARK, " ").encode()
        for value, n in enumerate(spelled):
            self.entries[n] = bytes([value])

    def merge(self, word: str) -> list[str]:
        """The symbols left when no two neighbours form a piece."""
        cost, end = self.cost, len(word)
        symbols = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # What each symbol and the one after it would form; empty once it is merged away.
        joined = list(map(add, symbols, symbols[1:]))
        agenda = [(cost[pair], at, pair) for at, pair in enumerate(joined) if pair in cost]
        joined.append("")
        heapify(agenda)
        while agenda:
            _, at, piece = heappop(agenda)
            if joined[at] != piece:
                continue
            gone = after[at]
            following = after[at] = after[gone]
            symbols[at], symbols[gone], joined[gone] = piece, "", ""
            if following < end:
                before[following] = at
                joined[at] = pair = piece + symbols[following]
                if pair in cost:
                    heappush(agenda, (cost[pair], at, pair))
            else:
                joined[at] = ""
            previous = before[at]
            if previous >= 0:
                joined[previous] = pair = symbols[previous] + piece
                if pair in cost:
                    heappush(agenda, (cost[pair], previous, pair))
        return list(filter(None, symbols))

    def encode_word(self, word: str) -> list[int]:
        """The numbers of a word's pieces; ``word`` is normalised, with its space mark."""
        symbols = self.merge(word)
        try:
            return [self.number[symbol] for symbol in symbols]
        except KeyError:
            found: list[int] = []
            for symbol in symbols:
                known = self.number.get(symbol)
                found += [self.bytes[value] for value in symbol.encode()] if known is None else [known]
            return found

    def check(self, found: dict[str, bytes]) -> None:
        """Compare the tokens of words with those of the library."""
        # The library puts a mark before each text itself, but none before an empty one.
        found.pop(MARK, None)
        texts = [word[1:] if self.prefixed else word for word in found]
        for (word, ours), theirs in zip(found.items(), self.library.encode(texts, num_threads=1)):
            if ours != array("i", theirs).tobytes():
                raise ValueError(f"the sentencepiece library encodes {word!r} as {theirs}")

    def decode(self, entries: pa.BinaryArray, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of token numbers stand for."""
        values = joined_entries(entries, ids).to_pylist()
        start = b" " if self.prefixed else b""
        return pa.array([value.removeprefix(start).decode("utf-8", "each-byte") for value in values], pa.string())


class _Encoder:
    """Encodes texts word by word."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = Memory(self._word)
        self.new: dict[str, bytes] = {}
        self.cut = re.compile(f"(?<=[^{MARK}])(?={MARK})").split

    def _word(self, word: str) -> bytes:
        packed = self.new[word] = array("i", self.vocabulary.encode_word(word)).tobytes()
        return packed

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        self.words.trim()
        self.new = {}
        found = []
        for text in texts:
            normal = self.vocabulary.library.normalize(text) if text else ""
            words = self.cut(normal) if normal else []
            found.append(np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32))
        self.vocabulary.check(self.new)
        return found


def encode_pieces(
    docs: DataFrame,
    model: str,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the array ``ids_col``: the tokens of the whole text, without begin or end marks.

    ``model`` is the path of a sentencepiece model of merge type whose unknown
    characters fall back to bytes, read where the job is planned. With
    ``decoded_col``, the same pass also decodes the tokens into this text column. A
    null or empty text has no tokens and decodes to an empty one. Input columns with
    the names of new ones are replaced.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.StringType()} if decoded_col else {})
    schema = schema_with(docs, **added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(shared.value)
        encoder, entries = _Encoder(vocabulary), pa.array(vocabulary.entries, pa.binary())
        for batch in in_parts(batches):
            ids = as_lists(encoder.encode(batch.column(text_col).to_pylist()))
            new = {ids_col: ids} | ({decoded_col: vocabulary.decode(entries, ids)} if decoded_col else {})
            yield with_arrays(batch, new, schema.names)

    return docs.mapInArrow(encode, schema)
