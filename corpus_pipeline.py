"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` writes every stage's result and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm import exact_dedup, mixing, packing, quality_rules, similarity_join
from llm.tables import corpus_table, documents, written
from llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.drop_rejected(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similarity_join.drop_linked(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target weights."""
    return mixing.mixed(docs, corpus_table(spark, base_dir, "labels"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in sequences of a fixed length."""
    return packing.packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
