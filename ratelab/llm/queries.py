"""The operators applied to whole tables: each function takes a session and the folder of the tables.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import (
    decontamination,
    filter_audit,
    language_id,
    quality,
    quality_neighbours,
    sentencepieces,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from ratelab.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER, tokenizers)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in one of 40 shards of near-equal size."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give away benchmark items."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def piece_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    encoded = sentencepieces.encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL, tokenizers)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the least id of its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page."""
    return url_filters.judge_urls(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five standard filters remove from each language's documents, in every order of applying them."""
    judged = filter_audit.standard_failures(read_table(spark, data_dir, "documents"))
    return filter_audit.audit(judged, read_table(spark, data_dir, "labels"), "ABCDE")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled good."""
    return quality_neighbours.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
