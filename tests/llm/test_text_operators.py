"""The text operators agree with plain versions, and define a result for odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, host_reputation, lattice_scores, near_duplicates, quality_rules, weak_quality
from reelstats.llm.decontamination import benchmark_hits, drop_contaminated
from reelstats.llm.repeated_lines import drop_repeated_lines
from reelstats.llm.repeated_passages import remove_repeated_passages
from reelstats.llm.sketches import BloomCells, CountMinCells
from reelstats.llm.warc_bundles import read_records, write_bundles
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, n_words string, holder string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "Of", "and", *(f"w{rng.randrange(3000)}" for _ in range(7))]) for _ in range(words))


def _texts() -> dict[int, str | None]:
    shared, base = _prose(1, 60), _prose(2, 200)
    words = base.split()
    texts = {
        1: base,
        2: base,
        3: " ".join([*words[:150], "changed", *words[151:]]),
        4: f"{_prose(3, 80)} {shared} {_prose(4, 30)}",
        5: f"{shared}\n{_prose(5, 90)}\nAll rights reserved today.",
        6: f"x\n  ALL rights reserved today.\t\n{_prose(6, 50)}",
        7: "a a " * 40,
        8: "",
        9: None,
        10: " \n\t ",
        11: "three short words",
        12: "Three short WORDS",
        13: "é" * 9 + "\n" + "é" * 10 + "\n#|#",
        14: "é" * 9 + "\n" + "é" * 10,
        15: f"{_prose(7, 30)} " * 300,
    }
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "clash", "clash") for i, text in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _kept(df, *columns):
    rows = df.select("doc_id", *columns, F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


# One cell for all keys makes every key look repeated: only the exact step is left.
@pytest.mark.parametrize("bits", [3, 22])
def test_repeated_passages(docs, empty, bits):
    cells = CountMinCells(cell_bits=bits)
    got = _kept(remove_repeated_passages(docs, cells=cells), "n_words", "n_removed")
    assert got == plain.repeated_passages(_texts().items())
    assert remove_repeated_passages(empty, cells=cells).count() == 0


@pytest.mark.parametrize("bits", [3, 22])
def test_repeated_lines(docs, empty, bits):
    cells = BloomCells(cell_bits=bits)
    got = _kept(drop_repeated_lines(docs, cells=cells), "n_lines", "n_dropped")
    assert got == plain.repeated_lines(_texts().items())
    assert drop_repeated_lines(empty, cells=cells).count() == 0


def test_rows_without_an_id_come_last_and_repeated_rows_agree(spark):
    passage = _prose(8, 25)
    rows = spark.createDataFrame([(None, passage), (4, passage), (4, passage), (7, passage)], "doc_id long, text string")
    got = sorted(map(tuple, remove_repeated_passages(rows).select("doc_id", "n_removed").collect()), key=str)
    assert got == [(4, 0), (4, 0), (7, 25), (None, 25)]
    assert sorted(r[0] for r in drop_repeated_lines(rows).select("n_dropped").collect()) == [0, 0, 1, 1]
    groups = near_duplicates.near_duplicate_groups(rows).collect()
    assert sorted((tuple(r)[0] or 0, tuple(r)[2], r["kept"]) for r in groups if r[0]) == [(4, 4, True), (4, 4, True), (7, 4, False)]
    assert [(r["component_id"], r["kept"]) for r in groups if r[0] is None] == [(None, True)]


# Small blocks split the groups, so that links are found between blocks too.
@pytest.mark.parametrize("block", [300, 4_000_000])
def test_near_duplicates(spark, docs, empty, block):
    texts = _texts()
    words = _prose(9, 100).split()
    for step in range(12):  # a chain: each text differs a little from the one before
        texts[100 + step] = " ".join([f"new{i}" if i < 3 * step else word for i, word in enumerate(words)])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(rows, block_shingles=block).collect()}
    assert got == plain.near_duplicates(texts.items())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_benchmark_hits(spark, docs, empty):
    texts = _texts()
    items = {1: " ".join(texts[4].split()[85:110]), 2: "short, WORDS!", 3: None, 4: "...", 10: texts[1], 5: _prose(77, 15)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    hits = benchmark_hits(docs, benchmark)
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    rows = hits.select("doc_id", "n_words", "n_hit", F.size("items"), F.sha2(ids, 256), F.col("n_hit") > 0).collect()
    want = plain.benchmark_hits(texts.items(), items.items())
    assert {row[0]: tuple(row)[1:] for row in rows} == want
    left = {row["doc_id"] for row in drop_contaminated(docs, benchmark).collect()}
    assert left == {doc for doc, row in want.items() if not row[-1]}
    assert benchmark_hits(empty, benchmark).count() == 0
    assert benchmark_hits(docs, benchmark.where("item_id = 3")).where("n_hit > 0").count() == 0


def test_byte_level_tokens(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    odd = [" ", "\n", "\t", " ", "　", "a", "'s", "'ll", "B.", "12", "é", "漢字", "🙂", "\x1c"]
    texts = {**_texts(), **{i: "".join(rng.choices(odd, k=rng.randrange(12))) for i in range(100, 900)}}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    both = byte_bpe.decode_tokens(byte_bpe.encode_texts(rows, path), path).collect()
    for row in both:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    assert byte_bpe.encode_texts(empty, path).count() == 0
    ids = spark.createDataFrame([(1, None), (2, []), (3, known.encode_ordinary("é b")), (4, None)], "n int, token_ids array<int>")
    assert {row.n: bytes(row.decoded).decode() for row in byte_bpe.decode_tokens(ids.coalesce(1), path).collect()} == {
        1: "", 2: "", 3: "é b", 4: ""
    }
    assert byte_bpe.decode_tokens(ids.where("n < 3"), path).where("decoded = X''").count() == 2


def _pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_quality_counts_and_verdicts(docs, empty):
    rows = quality_rules.measure_quality(docs, _pieces()).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {
        doc: plain.quality_counts(text) for doc, text in _texts().items()
    }
    kept = quality_rules.measure_quality(docs, _pieces(), only_kept=True)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    sentence = "The river rose during the night, and by morning the lower road had vanished under brown water."
    plain_rows = [(1, sentence, "en"), (2, sentence, None), (3, sentence.replace(" ", "%% #"), "en"), (4, "the cat " * 30, "en")]
    judged = docs.sparkSession.createDataFrame(plain_rows, "doc_id long, text string, lang string")
    verdicts = quality_rules.measure_quality(judged, _pieces()).select("doc_id", "kept").collect()
    assert dict(map(tuple, verdicts)) == {1: True, 2: True, 3: False, 4: False}
    assert quality_rules.measure_quality(empty, _pieces()).count() == 0


def test_bands_follow_the_good_documents(spark):
    words = """river road morning water house garden window letter summer winter music table paper stone bridge forest
        market school doctor valley mountain island animal picture kitchen hammer village shoulder teacher station
        harbour captain butter candle mirror pocket ladder saddle thunder blanket""".split()
    words += [f"{word}s" for word in words]

    def text(seed: int, choice: int) -> str:
        return " ".join(random.Random(seed).choices(words[:choice], k=80))

    rows = [(i, text(i, 80), "en") for i in range(150)] + [(1000 + i, text(i, 30), "en") for i in range(50)]
    docs = spark.createDataFrame([*rows, (None, text(0, 80), "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(1000, 0), (None, 1)], "doc_id long, quality int")

    def kept(bands) -> tuple[int, int]:
        left = quality_rules.measure_quality(docs, _pieces(), bands=bands, only_kept=True)
        return left.where("doc_id < 1000").count(), left.where("doc_id >= 1000").count()

    assert kept(quality_rules.BANDS)[1] >= 40
    good, dull = kept(quality_rules.learn_bands(docs, labels, _pieces()))
    assert good >= 140 and dull <= 5
    assert quality_rules.learn_bands(docs, labels.limit(0), _pieces()) == quality_rules.BANDS


def test_every_labelled_document_counts_for_the_bands(spark):
    usual = "the river road was long and the morning water was cold near our old house"
    longer = "international communication development understanding government responsibility organization information education university"
    text = F.when(F.col("id") == 3954, longer).otherwise(usual)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))

    def most(rows) -> float:
        return quality_rules.learn_bands(rows, labels, _pieces(), tail=0.0)["en"].max_chars_per_token

    assert most(docs) > most(docs.where("doc_id <> 3954")) + 0.5


def test_document_scores_add_up(spark, docs, empty):
    many = lattice_scores.score_documents(docs, _pieces()).orderBy("doc_id").collect()
    few = lattice_scores.score_documents(docs, _pieces(), frequent=3).orderBy("doc_id").collect()
    assert len(many) == len(_texts())
    for a, b in zip(many, few):
        assert a["n_tokens"] == len(plain.words_of(_texts()[a["doc_id"]])) + 1
        assert (a["n_known"], a["score"], a["base_score"]) == pytest.approx((b["n_known"], b["score"], b["base_score"]))
    assert lattice_scores.score_documents(empty, _pieces()).count() == 0


def test_archives_return_every_page(spark, scratch):
    page = "<p>" + "é" * 60
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "http://c/", "tiny"), (4, "http://d/", "tiny"), (5, "", None), (None, "x", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_bundles(pages, f"file://{scratch}/bundles", frame_bytes=150, bundle_bytes=400)
    found = {r["record_id"]: r for r in read_records(index).collect()}
    assert {name: (r["record_type"], r["refers_to"]) for name, r in found.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("response", None),
        "4": ("response", None), "5": ("response", None), "None": ("response", None),
    }
    assert bytes(found["1"]["payload"]).decode() == page and found["2"]["payload_bytes"] == len(page.encode())
    assert found["1"]["url"] == "http://a/%20b" and found["2"]["url"] is None
    assert read_records(write_bundles(pages.limit(0), f"file://{scratch}/none")).count() == 0


def test_url_rules_and_reputation(spark):
    urls = {1: "https://Bad.Host.com/x?q", 2: "http://good.host2.net", 3: None, 4: "no scheme", 5: "http://a.org/en/1#f", 6: "http://new.host.com/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.host.com", 0)] * 60 + [("good.host2.net", 1)] * 60, "host string, good int")
    rules = {"org/": "allow", "a.org/en/1": "block"}
    got = {r[0]: tuple(r)[1:] for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert got[1] == ("bad.host.com", "/x", None, "block")
    assert got[2] == ("good.host2.net", "", None, "allow")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("a.org", "/en/1", "a.org/en/1", "block")
    unknown = host_reputation.judge_urls(pages, outcomes.limit(0), {})
    assert {r["verdict"] for r in unknown.collect()} == {"allow"}


def test_weak_labels_find_bad_documents(spark, empty):
    good = [(i, _prose(1000 + i, 80)) for i in range(150)]
    bad = [(1000 + i, " ".join(f"{word}***" for word in _prose(5000 + i, 80).split())) for i in range(50)]
    rows = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        kept = {r["doc_id"]: r["kept"] for r in weak_quality.score_quality(rows, known).collect()}
        assert len(kept) == 202
        assert sum(kept[i] for i, _ in good) >= 145 and sum(kept[i] for i, _ in bad) <= 3
    assert weak_quality.score_quality(empty, labels).count() == 0


def test_marked_words_may_begin_like_clean_ones(spark):
    # Made-up insults and harmless words that share their first seven letters.
    rude = [(f"{_prose(i, 20)} grobianisch", True) for i in range(20)]
    clean = [(f"{_prose(100 + i, 20)} grobianzahl", False) for i in range(60)]
    terms = weak_quality.marked_terms(spark.createDataFrame([*rude, *clean], "text string, toxic boolean"))
    vote = weak_quality.LABELLERS.index("marked_term")
    assert {weak_quality._votes(text.encode(), terms)[vote] for text, _ in rude} == {weak_quality.BAD}
    assert {weak_quality._votes(text.encode(), terms)[vote] for text, _ in clean} == {weak_quality.GOOD}


def test_new_hosts_are_judged_by_their_domain(spark):
    outcomes = [(f"{i % 3}.spam.net", 0) for i in range(60)] + [(f"www.fine{i % 20}.net", 1) for i in range(600)]
    pages = spark.createDataFrame([(1, "http://new.spam.net/"), (2, "http://new.fine1.net/"), (3, "http://new.net/")], "page_id long, url string")
    judged = host_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, good int"), {})
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_unlinked_members_of_a_large_group_never_meet_all_at_once(spark, monkeypatch):
    # All share a long passage but are less than 75 % alike, except for one pair.
    shared = _prose(20, 80)
    texts = {i: f"{shared} {_prose(300 + i, 24)}" for i in range(80)}
    texts[80] = f"{texts[41]} end"
    held, compared = [], near_duplicates._compared

    def watched(members, *rest):
        held.append(members.groupBy("hub", "block").count().agg(F.max("count")).first()[0])
        return compared(members, *rest)

    monkeypatch.setattr(near_duplicates, "_compared", watched)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(rows, block_shingles=600).collect()}
    assert got == plain.near_duplicates(texts.items())
    assert len(held) == 2 and held[1] < 40


def test_a_contaminated_row_without_an_id_takes_no_other_with_it(spark):
    item = _prose(30, 15)
    rows = [(None, f"{item} more"), (None, _prose(31, 30)), (None, None), (1, item), (2, _prose(32, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_rows_without_an_id_are_documents_of_their_own(spark):
    passage, last = _prose(33, 25), 2**63 - 1
    rows = spark.createDataFrame([(None, passage)] * 3 + [(None, _prose(34, 25)), (last, _prose(34, 25))], "doc_id long, text string")
    for cleaned, column in ((remove_repeated_passages(rows), "n_removed"), (drop_repeated_lines(rows), "n_dropped")):
        gone = [(r["doc_id"], r[column] > 0) for r in cleaned.collect()]
        assert sorted(gone, key=str) == [(last, False), (None, False), (None, True), (None, True), (None, True)]


def test_all_marked_terms_are_kept(spark):
    # Made-up insults, more than any fixed list would hold.
    rude = " ".join(f"rude{i}" for i in range(1000, 1600))
    labelled = spark.createDataFrame([(rude, True)] * 5 + [(_prose(i, 20), False) for i in range(60)], "text string, toxic boolean")
    assert {f"rude{i}\n".encode() for i in range(1000, 1600)} <= weak_quality.marked_terms(labelled)
