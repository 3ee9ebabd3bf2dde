"""Piece encoding, vector codes and phrases agree with plain versions, odd rows included.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from reelstats.llm.phrases import frequent_phrases, mine_phrases
from reelstats.llm.piece_bpe import PieceVocabulary, encode_pieces
from reelstats.llm.sketches import BloomCells
from reelstats.llm.vector_codes import EntryTree, compress_vectors
from tests.llm import plain

TEXTS = [
    None, "", " ", "  two  spaces ", "\n\nlines\n", "▁ mark ▁▁", "aaaaaaaaaaaaaaaaaaa", "naïve café, 日本語 😀\x00\x01",
    "Hello, hello world! " * 500, "x" * 3000, "trailing ", "\ttab\tseparated\t",
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Piece_Ids string")
    got = encode_pieces(docs, model, decoded_col="decoded").select("doc_id", "piece_ids", "decoded").collect()
    assert len(got) == len(rows)
    for doc, ids, decoded in got:
        want = library.encode(rows[doc][1] or "")
        assert ids == want
        assert decoded == (library.decode(want) if want else "")
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_random_strings_merge_like_the_library(model):
    with open(model, "rb") as file:
        vocabulary = PieceVocabulary(file.read())
    rng = random.Random(1)
    for _ in range(2000):
        word = "".join(rng.choice("aeinrst'-éß") for _ in range(rng.randrange(1, 25)))
        assert vocabulary.encode_word("▁" + word) == vocabulary.library.encode(word)


def test_a_difference_from_the_library_fails(model):
    with open(model, "rb") as file:
        vocabulary = PieceVocabulary(file.read())
    with pytest.raises(ValueError, match="library encodes"):
        vocabulary.check({"▁the": b"\0\0\0\0"})


def _vectors() -> dict[int, list[float]]:
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(5)]
    vectors = {i: [x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for i in range(300)}
    # Equal vectors and halves make ties.
    vectors |= {i: vectors[i % 7] for i in range(300, 330)} | {400: [0.0] * 16, 401: [0.5, -0.5] * 8}
    return vectors


def test_vector_codes(spark):
    vectors = _vectors()
    odd = [
        (900, None, 1), (901, [None] + [0.1] * 15, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, 1),
        (904, [], 1), (905, [0.1] * 8, 1), (906, [1e30] * 16, None),
    ]
    rows = odd + [(i, v, i % 3 or None) for i, v in vectors.items()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = compress_vectors(df)
    codes, components = plain.vector_codes(vectors)
    assert {row["vec_id"]: (row["code"], row["error"]) for row in coded.collect()} == codes
    assert books.entries.ravel().tolist() == components


@pytest.mark.parametrize("kept", [0, 3])
def test_vector_codes_of_few_vectors(spark, kept):
    vectors = dict(list(_vectors().items())[:kept])
    df = spark.createDataFrame([(i, v, "a") for i, v in vectors.items()], "vec_id long, embedding array<float>, label string")
    assert compress_vectors(df)[0].count() == kept


def test_the_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(3)
    for spread in (1, 3, 50, 10**7):
        entries = rng.integers(-spread, spread + 1, (40, 3))
        points = np.concatenate([entries, rng.integers(-2 * spread, 2 * spread + 1, (500, 3))])
        squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, square = EntryTree(entries).nearest(points)
        assert (best == squares.argmin(axis=1)).all()
        assert (square == squares.min(axis=1)).all()


def _phrase_docs() -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    words = [*"abcdefgh", "New", "york", "city", "É", "#x"]

    def text() -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(60))

    docs = [(rng.choice(["en", "fr", None]), text()) for _ in range(150)]
    return docs + [("en", "one two three four five six")] * 30 + [("en", None), ("fr", ""), (None, " . "), ("und", "a b " * 40)]


# Small shards make most phrases rare in each of them; one cell for all keys makes all words look frequent.
@pytest.mark.parametrize("shard_words, bits", [(300, 24), (300, 0), (2_000_000, 24)])
def test_frequent_phrases_over_shards(spark, shard_words, bits):
    docs = spark.createDataFrame(_phrase_docs(), "lang string, text string").repartition(3)
    found, sizes = frequent_phrases(docs, 5, 20, "lang", "text", shard_words, BloomCells(bits, 1))
    got = {(r["lang"], r["phrase"]): r["total"] for r in found.collect()}
    assert len(got) == found.count()
    for lang, _, phrase, a, left, right, n, _ in plain.phrases(_phrase_docs(), 20):
        assert got[lang, phrase] == a
        assert {left, right} <= set(got.values())
        assert sizes.where(F.col("lang") == lang).first()["n"] == n


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases(spark, top):
    docs = spark.createDataFrame([(*row, 1) for row in _phrase_docs()], "lang string, text string, total int")
    assert {tuple(row) for row in mine_phrases(docs, least=20, top=top).collect()} == plain.phrases(_phrase_docs(), 20, top)


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(docs).count() == 0
