"""Turn raw documents into training tokens.

Each stage reads the documents that the one before it kept, as a stored table, and
passes on documents with the same columns. The last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored
from reelstats.llm import queries
from reelstats.llm.byte_bpe import encode_texts
from reelstats.llm.decontamination import drop_contaminated
from reelstats.llm.near_duplicates import keep_one_of_each_group
from reelstats.llm.quality_rules import learn_bands, measure_quality
from reelstats.llm.repeated_lines import drop_repeated_lines
from reelstats.sources.given import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    bands = learn_bands(docs, read_table(spark, data_dir, "labels"), queries.piece_vocabulary())
    return measure_quality(docs, queries.piece_vocabulary(), bands=bands, only_kept=True)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return drop_repeated_lines(docs, only_text=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their tokens, and as ``text`` what these decode to."""
    encoded = encode_texts(docs, queries.byte_vocabulary(), decoded_col="text")
    count = F.size("token_ids").cast("long")
    return encoded.withColumn("text", F.col("text").cast("string")).withColumn("n_tokens", count)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
