"""Lattice scores, archives and host levels agree with plain versions.

All texts, pages and hosts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import host_reputation, lattice_scores, queries
from reelstats.llm.warc_bundles import read_records, write_bundles
from tests.llm import plain


@pytest.fixture(scope="module")
def pieces():
    with open(queries.piece_vocabulary(), "rb") as file:
        model = file.read()
    size = 32_000
    weights = np.random.default_rng(5).random(size) + 0.1
    return lattice_scores._Pieces(model, np.log(weights / weights.sum()))


def test_a_word_scores_the_sum_over_all_ways_to_cut_it(pieces):
    def every_way(text: str) -> float:
        if not text:
            return 1.0
        total = sum(
            math.exp(pieces.log_probs[text[:end]]) * every_way(text[end:])
            for end in range(1, len(text) + 1) if text[:end] in pieces.log_probs
        )
        if text[0] not in pieces.log_probs:
            total += math.exp(sum(pieces.bytes[byte] for byte in text[0].encode())) * every_way(text[1:])
        return total

    for word in ("the", "stations", "naïve", "a😀b", "x"):
        assert pieces.score(word) == pytest.approx(math.log(every_way("▁" + word)))


def test_base_scores_and_counts(spark):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["The", "the", "cat", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(30))) for i in range(60)}
    texts |= {60: None, 61: ""}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    tokens = {i: [*plain.words_of(plain.lower(text or "")), "\n"] for i, text in texts.items()}
    trained = Counter(token for i, found in tokens.items() if not held_out[i] for token in found)
    total = sum(trained.values())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in lattice_scores.score_documents(docs, queries.piece_vocabulary()).collect():
        own = tokens[row["doc_id"]]
        base = sum(math.log10((trained[t] + 0.5) / (total + 0.5 * (len(trained) + 1))) for t in own)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out[row["doc_id"]], len(own), total)
        assert row["n_known"] == sum(trained[t] > 0 for t in own)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_archived_pages_like_plain(spark, scratch):
    rng = random.Random(7)
    payloads = [None, "", "x" * 99, "x" * 100, "é" * 50, "é" * 49, *(f"<p>{i}" * 40 for i in range(5))]
    rows = {i: rng.choice(payloads) for i in range(200)}
    pages = spark.createDataFrame([(i, "http://a/", html) for i, html in rows.items()], "page_id long, url string, html string")
    index = write_bundles(pages, f"file://{scratch}/bundles", frame_bytes=2000, bundle_bytes=3000)
    found = {int(row["record_id"]): row for row in read_records(index).collect()}
    assert set(found) == set(rows)
    for page, html in rows.items():
        payload = (html or "").encode()
        first = min(other for other, text in rows.items() if (text or "").encode() == payload)
        again = len(payload) >= 100 and first < page
        row = found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", str(first)) if again else ("response", None))


def test_suffix_and_domain_of_hosts(spark):
    expected = {
        "www.shop.co.uk": ("co.uk", "shop.co.uk"), "a.b.or.jp": ("or.jp", "b.or.jp"), "x.gob.mx:8080": ("gob.mx", "x.gob.mx"),
        "deep.name.example.com": ("com", "example.com"), "localhost": ("localhost", "localhost"),
        "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"), "t.co": ("co", "t.co"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    found = hosts.withColumns(host_reputation._levels(F.col("host"))).collect()
    assert {row["host"]: (row["suffix"], row["domain"]) for row in found} == expected
