"""Prepare a text corpus for training: five stages, each on the documents the one before kept.

``run(spark, base_dir)`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encorec.llm.exact_dedup import drop_exact_copies
from encorec.llm.jobs import documents
from encorec.llm.language import drop_unidentified
from encorec.llm.mixing import mix_corpus
from encorec.llm.near_dedup import drop_near_copies
from encorec.llm.packing import pack_documents, word_tokenizer_file
from encorec.session import scratch_path


def identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents sampled so that sources and languages reach their target weights."""
    return mix_corpus(docs).filter("mix_sampled").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, word_tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages in order; each result is written to the shared scratch folder and read again."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
