"""From raw documents to training sequences, in five stages.

Every stage takes the documents that the one before it kept. Its result is
written to shared storage and read again, so that a lost executor or a stopped
run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm.credentials import without_secrets
from stocksight.llm.neardup import group_near_duplicates
from stocksight.llm.packing import pack_documents
from stocksight.llm.quality import apply_quality_rules
from stocksight.llm.repeats import remove_repeats
from stocksight.llm.tables import read_documents, stored
from stocksight.llm.tokens import tokenizer_file


def _chosen(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps; rows that share a doc_id stay or go together."""
    kept = judged.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def _with_text(docs: DataFrame, text: Column, names: list[str]) -> DataFrame:
    """``docs`` with a new text, its length, and the columns ``names``."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*names)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the limits of their language and source."""
    return _chosen(docs, apply_quality_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id from each group of near-duplicates."""
    return _chosen(docs, group_near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 250 bytes, some 50 short words, that start at more than one place."""
    return _with_text(remove_repeats(docs, length=250), F.col("text"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens."""
    return _with_text(docs, without_secrets(F.col("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, in the mixture of its sources."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
