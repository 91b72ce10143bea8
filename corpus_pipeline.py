"""Turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, tables) whose result is written as Parquet and
read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import packing, quality_rules, secret_scan, simhash_dedup, source_mix
from shelfcast.llm.documents import read_documents
from shelfcast.llm.queries import tokenizer_path
from shelfcast.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without their faulty lines."""
    return quality_rules.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash_dedup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents of a mix in which each source has its share of all words."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
