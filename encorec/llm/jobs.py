"""Corpus jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.llm import (exact_dedup, infilling, language, line_dedup, mixing, near_dedup, packing, pseudonyms, quality,
                         sketches, toxicity)
from encorec.sources.tables import table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.exact_dedup(documents(spark, base_dir))


def text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mergeable fingerprint of every text, compared with an edited form and the next text."""
    return sketches.fingerprints(documents(spark, base_dir))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for a corpus mixed to target weights."""
    mixed = mixing.mix_corpus(documents(spark, base_dir))
    return mixed.select("doc_id", "mix_source", "mix_lang", "mix_topic", "mix_tokens", "mix_probability", "mix_sampled")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(documents(spark, base_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_report(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(documents(spark, base_dir), packing.word_tokenizer_file())


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_groups(documents(spark, base_dir))


def private_data(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Every text with its personal data replaced by pseudonyms.

    Without a key a random one is drawn and not kept: equal values then agree within this result only,
    and nobody can reverse them.
    """
    return pseudonyms.pseudonymise(documents(spark, base_dir), key or secrets.token_bytes(32))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_report(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))


def site_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page as text without the lines that its site repeats."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return line_dedup.drop_site_lines(pages.select("page_id", line_dedup.host_of(F.col("url")).alias("host"),
                                                   line_dedup.text_lines(F.col("html")).alias("lines")))


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in a missing middle."""
    return infilling.infilling_report(documents(spark, base_dir))
