"""The corpus pipeline keeps clean documents, drops the rest, and leaves other columns alone.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import pytest
import tiktoken

import corpus_pipeline
from reelstats.llm import byte_bpe, queries

WORDS = """river road morning water house garden window letter summer winter music table paper stone bridge forest
    market school doctor valley mountain island animal picture kitchen hammer village shoulder teacher station
    harbour captain butter candle mirror pocket ladder saddle thunder blanket walked opened carried followed
    quietly slowly never always under behind across before after while because""".split()

NOTICE = "All rights reserved by the made-up archive."


def _prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = _prose(900, 30)
    texts = {i: _prose(i) for i in range(40)} | {
        100: f"{_prose(100)}\n{NOTICE}",
        101: f"{_prose(101)}\n{NOTICE}",
        102: _prose(5),
        103: " ".join([*_prose(6).split()[:-1], "changed"]),
        104: f"{_prose(104)} {item} {_prose(105)}",
        106: "buy now " * 60,
        107: None,
        108: "",
    }
    # These names are also used inside the stages.
    names = ["hit", "dropped_id", "n_tokens", "n_lines"]
    rows = [(i, text, "en", *[f"{name} {i}" for name in names]) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    return texts, {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}


def test_clean_documents_stay_and_others_go(kept):
    texts, found = kept
    assert not {103, 104, 106, 107, 108} & set(found)
    assert {100, 101} <= set(found)
    # All lines of a copy stand in the first document, so nothing of it is left.
    assert found[102]["text"] == ""
    # A few of the good documents may lie outside the bands that are learned from them.
    assert len(set(range(40)) & set(found)) >= 37


def test_texts_tokens_and_other_columns(kept):
    texts, found = kept
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(queries.byte_vocabulary()), special_tokens={}
    )
    for doc, row in found.items():
        text = {101: texts[101].replace(f"\n{NOTICE}", ""), 102: ""}.get(doc, texts[doc])
        assert row["text"] == text
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(row["token_ids"])
        assert (row["hit"], row["dropped_id"], row["n_lines"]) == (f"hit {doc}", f"dropped_id {doc}", f"n_lines {doc}")
