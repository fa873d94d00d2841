"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its doc_id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_hash() -> Column:
    return F.xxhash64(F.lit(11), "text")


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """doc_id, ``h`` (the hash of the text) and label of the labelled documents; the texts themselves don't move."""
    marks = labels.select(F.col("doc_id").alias("_id"), label)
    return docs.select("doc_id", F.when(F.col("text").isNotNull(), text_hash()).alias("h")).join(
        marks, F.col("doc_id") == F.col("_id")).drop("_id")


def labelled_sample(labelled: DataFrame, label: str, per_class: int, most_chars: int,
                    texts: DataFrame | None = None) -> list[tuple[str, str]]:
    """Up to ``per_class`` (text, label) pairs of each label, chosen by a hash of the text.

    A longer text gives an excerpt of ``most_chars`` characters from a place that the hash
    picks. Equal texts count once. Rows without text or label are left out. ``labelled`` holds the
    texts, or it comes from :func:`with_labels`, and only the chosen ones are read from ``texts``.
    """
    if texts is None:
        labelled = labelled.filter(F.col("text").isNotNull()).withColumn("h", text_hash())
    known = labelled.filter(F.col("h").isNotNull() & F.col(label).isNotNull()).withColumn("label", F.col(label).cast("string"))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return []
    # Only hashes below a limit that leaves some times as many texts as needed are ranked.
    limits = {name: (1 << 64) * min(1.0, 4 * per_class / max(n, 1)) - (1 << 63) for name, n in sizes.items()}
    limit = F.create_map(*[F.lit(v) for name, most in limits.items() for v in (name, float(most))])[F.col("label")]
    low = known.filter(F.col("h").cast("double") <= limit)
    one = low.groupBy("label", "h").agg(F.min("text" if texts is None else "doc_id").alias("one"))
    first = Window.partitionBy("label").orderBy("h")
    chosen = one.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= per_class).select("label", "h", "one")
    if texts is not None:
        held = texts.select("doc_id", "text", text_hash().alias("own"))
        chosen = held.join(F.broadcast(chosen), (F.col("doc_id") == F.col("one")) & (F.col("own") == F.col("h"))).select(
            "label", "h", F.col("text").alias("one"))
    text = F.col("one")
    start = F.pmod(F.xxhash64(F.lit(13), text), F.greatest(F.length(text) - most_chars, F.lit(0)) + 1) + 1
    rows = chosen.select("label", F.substring(text, start.cast("int"), F.lit(most_chars)).alias("text")).distinct().collect()
    return sorted((r.text, r.label) for r in rows)
