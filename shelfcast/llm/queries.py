"""The corpus operations over the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    embedding_dedup,
    hidden_markov,
    importance,
    language_id,
    packing,
    piece_bpe,
    quality_model,
    quality_rules,
    ranked_search,
    secret_scan,
    simhash_dedup,
    source_mix,
    toxicity,
)
from shelfcast.llm.documents import read_documents

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/labels.parquet")


def toxicity_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document."""
    return toxicity.grade_toxicity(read_documents(spark, tables), _labels(spark, tables))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096 tokens."""
    return packing.pack(read_documents(spark, tables), tokenizer_path(), with_ids=False)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read_documents(spark, tables))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: counts by known form, all spans, and a digest of the known ones."""
    found = secret_scan.find_secrets(read_documents(spark, tables))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = secret_scan.span_list(F.filter("spans", lambda x: x["kind"] != "random"))
    return found.select(
        "doc.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(known, 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_documents(spark, tables)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_documents(spark, tables)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.score_quality(read_documents(spark, tables), _labels(spark, tables))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return source_mix.taken_by_document(read_documents(spark, tables))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of every document under a hidden Markov model and under word counts alone."""
    return hidden_markov.score_texts(read_documents(spark, tables))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """How many vectors each embedding is a near-duplicate of, and its group."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.search(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def piece_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = tokenizer_path(PIECE_MODEL)
    decoded = piece_bpe.encode(read_documents(spark, tables).select("doc_id", "text"), model, decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by its words, and its place in a draw by it."""
    docs, target = read_documents(spark, tables).select("doc_id", "text"), spark.read.parquet(f"{tables}/benchmark.parquet")
    return importance.draw(docs, target).select("doc.doc_id", "n_features", "weight", "score", "rank")
