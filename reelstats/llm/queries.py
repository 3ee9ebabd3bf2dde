"""Reports of the text operators over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row a document or page.
Texts are reported as SHA-256 digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.workspace import stored
from reelstats.llm.byte_bpe import encode_texts
from reelstats.llm.decontamination import benchmark_hits
from reelstats.llm.host_reputation import judge_urls, url_host, url_path
from reelstats.llm.lattice_scores import score_documents
from reelstats.llm.near_duplicates import near_duplicate_groups
from reelstats.llm.phrases import mine_phrases
from reelstats.llm.piece_bpe import encode_pieces
from reelstats.llm.quality_rules import learn_bands, measure_quality
from reelstats.llm.repeated_lines import drop_repeated_lines
from reelstats.llm.repeated_passages import remove_repeated_passages
from reelstats.llm.vector_codes import compress_vectors
from reelstats.llm.warc_bundles import archive_folder, read_records, write_bundles
from reelstats.llm.weak_quality import score_quality
from reelstats.sources.given import read_table

# Decisions about urls that do not depend on what is known of a host.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary() -> str:
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def piece_vocabulary() -> str:
    return tokenizer_file("piece_bpe_32k.model")


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256")
    )


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is good, by a scorer that learned from simple labellers."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and report every record as read back from them."""
    pages = read_table(spark, data_dir, "pages")
    records = read_records(write_bundles(pages, archive_folder(pages)))
    return records.select(
        F.expr("try_cast(record_id as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by url rules and by the labels of pages on the same hosts.

    The last number in a page's path is the id of its document, and ``labels`` rates some
    documents. A page is good if its quality is and its text is not toxic.
    """
    pages, labels = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")
    number = F.expr("try_cast(nullif(regexp_extract(path, '([0-9]+)[^0-9]*$', 1), '') as long)")
    rated = labels.where("quality is not null and toxic is not null").select(
        "doc_id", F.expr("int(quality = 1 and toxic = 0)").alias("good")
    )
    located = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    outcomes = located.select("host", number.alias("doc_id")).join(rated, "doc_id").select("host", "good")
    return judge_urls(pages, outcomes, URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, byte_vocabulary(), decoded_col="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a subword model learned from four fifths of them."""
    return score_documents(read_table(spark, data_dir, "documents"), piece_vocabulary())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document an earlier document has, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokeniser measures and verdict of the quality rules for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    bands = learn_bands(docs, read_table(spark, data_dir, "labels"), piece_vocabulary())
    return measure_quality(docs, piece_vocabulary(), bands=bands).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that repeat a benchmark passage, and a digest of the items' ids."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(F.array_compact("items")).cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's pieces, and a digest of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, piece_vocabulary(), decoded_col="decoded").select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of each vector, with the error of its label and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    totals = broadcast_if_small(stored(totals, "label-errors"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
