"""Reject documents that a tokeniser finds hard or dull.

A public subword vocabulary, made from ordinary text, spends few tokens on text
like it. Three measures follow: characters per token, the share of tokens that
stand for a bare byte, and the entropy of the tokens in the text. Each language
has a band in which its documents should lie. General bands hold for any corpus;
``learn_bands`` narrows them to where the good documents of a corpus lie. Counts of repeated word runs,
lines and markup characters come from the same pass.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.joins import broadcast_if_small
from reelstats.llm.texts import (
    Memory, as_bytes, covered, hash_pairs, in_parts, schema_with, span_hashes, with_arrays,
)

_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Where a document must lie to be kept.

    Entropy is in bits a token. A short text can't reach the entropy of a long
    one, so the bound is a share of the most that its number of tokens allows,
    up to ``full_tokens``.
    """

    min_chars_per_token: float = 1.2
    max_chars_per_token: float = 8.0
    max_byte_share: float = 0.1
    min_entropy_share: float = 0.7
    full_tokens: int = 256


@dataclass(frozen=True)
class Rules:
    """Limits that hold for all languages; percentages are of the words of a text."""

    min_words: int = 10
    run_words: int = 5
    max_repeat_percent: int = 20


MEASURES = {
    "n_words": T.LongType(),
    "word_chars": T.LongType(),
    "n_symbols": T.LongType(),
    "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(),
    "chars_per_token": T.DoubleType(),
    "byte_share": T.DoubleType(),
    "token_entropy": T.DoubleType(),
    "base_failed": T.BooleanType(),
    "kept": T.BooleanType(),
}


class _Words(Memory):
    """Token numbers by word, packed in bytes."""

    def __init__(self, model: bytes) -> None:
        super().__init__(self._tokens_of)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def _tokens_of(self, word: bytes) -> bytes:
        return array("i", self.pieces.encode(word.decode("utf-8", "replace"))).tobytes()

    def tokens(self, words: list[bytes]) -> np.ndarray:
        self.trim()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(words: list[bytes], run: int) -> int:
    """Words in runs that the text holds twice or more, the first included."""
    if len(words) <= run:
        return 0
    runs = span_hashes(hash_pairs(words), run)[:, 0]
    number, times = np.unique(runs, return_inverse=True, return_counts=True)[1:]
    return int(covered(np.flatnonzero(times[number] > 1), run, len(words)).sum())


def _measure(text: bytes, band: Band, rules: Rules, vocabulary: _Words) -> tuple:
    words = text.split()
    n_words = len(words)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    repeated = _repeated_words(words, rules.run_words)
    failed = n_words < rules.min_words or 100 * repeated > rules.max_repeat_percent * n_words
    tokens = vocabulary.tokens(words)
    if not len(tokens):
        return n_words, word_chars, n_symbols, _repeated_lines(text), repeated, 0.0, 0.0, 0.0, failed, False
    shares = np.unique(tokens, return_counts=True)[1] / len(tokens)
    entropy = float(-(shares * np.log2(shares)).sum())
    fertility = word_chars / len(tokens)
    byte_share = float(vocabulary.is_byte[tokens].mean())
    inside = (
        band.min_chars_per_token <= fertility <= band.max_chars_per_token
        and byte_share <= band.max_byte_share
        and entropy >= band.min_entropy_share * np.log2(min(len(tokens), band.full_tokens))
    )
    return (
        n_words, word_chars, n_symbols, _repeated_lines(text), repeated,
        fertility, byte_share, entropy, failed, bool(inside and not failed),
    )


# Bands by the language code of a document; other languages get the general one.
# Public vocabularies hold few pieces for these scripts: a character can take a
# token or several bytes.
_DENSE = Band(min_chars_per_token=0.3, max_chars_per_token=4.0, max_byte_share=0.6)
BANDS = {
    "en": Band(),
    "fr": Band(),
    "es": Band(),
    "de": Band(max_chars_per_token=10.0),
    "zh": _DENSE,
    "ja": _DENSE,
    "ko": _DENSE,
}


class _Meter:
    """Measures the texts of a batch with one vocabulary and one set of limits."""

    def __init__(self, model: bytes, lang_col: str, bands: Mapping[str, Band], other: Band, rules: Rules) -> None:
        self.words = _Words(model)
        self.lang_col, self.bands, self.other, self.rules = lang_col, bands, other, rules

    def rows(self, batch: pa.RecordBatch, text_col: str) -> Iterator[tuple]:
        texts = as_bytes(batch.column(text_col))
        known = self.lang_col in batch.schema.names
        languages = batch.column(self.lang_col).to_pylist() if known else [None] * len(texts)
        for text, language in zip(texts, languages):
            yield _measure(text, self.bands.get(language, self.other), self.rules, self.words)


def measure_quality(
    docs: DataFrame,
    vocabulary: str,
    text_col: str = "text",
    lang_col: str = "lang",
    bands: Mapping[str, Band] = BANDS,
    other: Band = Band(),
    rules: Rules = Rules(),
    only_kept: bool = False,
) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, or only the kept ones as they came.

    ``vocabulary`` is the path of a sentencepiece model, read where the job is
    planned. ``base_failed`` marks texts with too few words or too many repeated
    runs; ``kept`` also needs the measures to lie in the band of the language.
    With ``only_kept`` the result has the kept documents and no new columns.

    Null and empty texts have no words and are not kept. Documents without a
    language, or with one that has no band, are held against ``other``. Input
    columns named like a measure are replaced, or untouched with ``only_kept``.
    """
    with open(vocabulary, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = docs.schema if only_kept else schema_with(docs, **MEASURES)
    arrow = {T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = _Meter(model.value, lang_col, bands, other, rules)
        for batch in in_parts(batches):
            rows = list(meter.rows(batch, text_col))
            if only_kept:
                yield batch.filter(pa.array([row[-1] for row in rows], pa.bool_()))
                continue
            columns = zip(*rows) if rows else [()] * len(MEASURES)
            new = {
                name: pa.array(values, arrow[type(kind)])
                for (name, kind), values in zip(MEASURES.items(), columns)
            }
            yield with_arrays(batch, new, schema.names)

    return docs.mapInArrow(measure, schema)


def learn_bands(
    docs: DataFrame,
    labels: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    bands: Mapping[str | None, Band] = BANDS,
    other: Band = Band(),
    tail: float = 0.01,
    general_documents: int = 10,
) -> dict[str | None, Band]:
    """``bands``, narrowed for each language to where its good documents lie.

    ``labels`` has ``quality`` (0 or 1) for some documents. Of those that are good and
    pass the base rules, each bound leaves out the share ``tail``. All of them count, with
    measures rounded to four places, so that a language has a limited number of different values. The
    general band counts like ``general_documents`` more, so the fewer documents a language has, the
    closer it stays to that. The byte share keeps its general bound if good documents have
    no bare bytes, as that doesn't tell how many are too many.
    """
    good = labels.where("quality is not null").groupBy(F.col(id_col).alias("good_id")).agg(F.min("quality").alias("quality"))
    good = good.where("quality = 1").select("good_id")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    shown = source.join(broadcast_if_small(good), F.col("id") == F.col("good_id"), "left_semi").select("text", "lang")
    measured = measure_quality(shown, vocabulary).where("not base_failed and chars_per_token > 0")
    n_tokens = F.round(F.col("word_chars") / F.col("chars_per_token"))
    most = F.nullif(F.log2(F.least(n_tokens, F.lit(other.full_tokens))), F.lit(0.0))
    found = measured.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.round("chars_per_token", 4), F.lit(tail)).alias("min_chars_per_token"),
        F.percentile(F.round("chars_per_token", 4), F.lit(1 - tail)).alias("max_chars_per_token"),
        F.percentile(F.round("byte_share", 4), F.lit(1 - tail)).alias("max_byte_share"),
        F.percentile(F.round(F.col("token_entropy") / most, 4), F.lit(tail)).alias("min_entropy_share"),
    )
    learned = dict(bands)
    for row in found.collect():
        bounds = row.asDict()
        language, documents = bounds.pop("lang"), bounds.pop("n")
        general = bands.get(language, other)
        bounds["max_byte_share"] = bounds["max_byte_share"] or general.max_byte_share
        weight = documents / (documents + general_documents)
        for name, bound in bounds.items():
            usual = getattr(general, name)
            bounds[name] = usual if bound is None else usual + weight * (bound - usual)
        learned[language] = replace(general, **bounds, full_tokens=other.full_tokens)
    return learned
