"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as a table before the next one reads it: a lost executor costs one
stage's work at most.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality
from ledgerspark.tables import materialize, read_table

SCORE = "_quality_score"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, name=SCORE).where(F.col(SCORE) >= 0.5).drop(SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    gone = jaccard_join.near_duplicates(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks."""
    return mixing.take_copies(mixing.mix_sources(docs, mixing.word_count(docs["text"])))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with what they decode to checked against the text."""
    ranks = byte_bpe.default_ranks()
    tokens = byte_bpe.encode(docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))), ranks)
    decoded = byte_bpe.decode(tokens.select("doc_id", "source", "text_hash", "ids"), ranks)
    return decoded.select("doc_id", "source", "ids", (F.xxhash64("decoded") == F.col("text_hash")).alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_by_weight),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
