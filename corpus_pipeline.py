"""From raw documents to encoded training text, stage by stage.

Each stage takes the documents that the stage before it kept and returns those it keeps,
with the same columns; the last returns their SentencePiece ids. ``run`` writes what each
stage returns to the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.llm import decontamination, language_id, quality, sentencepieces, simhash
from ratelab.llm.queries import PIECE_MODEL, tokenizer_path
from ratelab.llm.stored import stored
from ratelab.sources.tables import read_table


LANGUAGES = ("en",)
LEAST_CERTAINTY = 0.5


def wanted_language(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``LEAST_CERTAINTY``.

    Texts without a letter go. If no document says that it is in one of ``languages``, they
    can't be told from others, and all texts with a letter stay.
    """
    model = language_id.train_on(docs)
    if not set(languages) & set(model.languages):
        return docs.where(language_id.with_letter())
    found = language_id.language(model)
    return docs.where(found.lang_pred.isin(*languages) & (found.score >= LEAST_CERTAINTY))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy."""
    ledger = quality.rule_ledger(docs.select(F.struct("*").alias("document"), "text"), keep=["document"])
    return ledger.where(quality.STANDARD.keeps()).select("document.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id if any has one.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = stored(numbered, "numbered-documents")
    rank = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    found = simhash.near_duplicates(rows.select(rank.alias("doc_id"), "document.text"))
    others = found.where("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(others, "row", "left_anti").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that give away no benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_leaks(docs, benchmark).where(F.size("leaks") == 0).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, where the pieces end in its text, and the decoded text."""
    return sentencepieces.encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", wanted_language),
    ("quality_rules", good_quality),
    ("simhash_near_dedup", one_of_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("sentencepiece_encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
