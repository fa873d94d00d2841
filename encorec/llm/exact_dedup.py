"""Exact deduplication by content-defined chunks.

Each text is cut where its own characters say so, every distinct chunk gets a short identifier
that is checked against a strong digest, and texts are compared by their ordered lists of
identifiers. A text is read once, by the task that holds it, and never moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encorec.session import reliable, scratch_path

# A cut may follow a space after two characters whose code points are 1 modulo 4; failing that, 16,384 characters.
_CUT = "".join(f"\\x{{{c:x}}}" for c in range(0x21, 0x250) if c % 4 == 1)
CHUNK = rf"(?s).{{256,16384}}?(?:[{_CUT}]{{2}} |\z)|.{{1,16384}}"

# Identifiers found to stand for two different chunks are named one by one up to this number;
# beyond it every identifier is replaced by the strong digest.
NAMED_CLASHES = 10_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def exact_dedup(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normalised forms are. Of equal texts the smallest doc_id stays
    (a null doc_id only when there is no other); of rows that repeat the kept doc_id with an
    equal text each is marked kept, as they cannot be told apart. Null and empty texts are
    equal. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "chunks")
    text = docs.select("doc_id", normalised(F.col("text")).alias("t"))
    (text.select("doc_id", F.sha2("t", 256).alias("text_sha256"),
                 F.transform(F.regexp_extract_all("t", F.lit(CHUNK), F.lit(0)),
                             lambda c: F.struct(identify(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
                 .alias("chunks"))
     .write.parquet(path))
    read = spark.read.parquet(path)

    clashes = (read.select(F.explode("chunks").alias("c")).select("c.*").distinct()
               .groupBy("id").count().filter("count > 1").select("id"))
    named = [r.id for r in clashes.limit(NAMED_CLASHES + 1).collect()]
    recipe = F.transform("chunks", lambda c: _verified(c, named))
    listed = read.select("doc_id", "text_sha256", recipe.alias("recipe"))
    groups = listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (listed.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _verified(chunk: Column, clashing: list[int]) -> Column:
    """The identifier of a chunk, or its digest where the identifier stands for several chunks."""
    if not clashing:
        return chunk["id"]
    clear = F.lit(False) if len(clashing) > NAMED_CLASHES else ~chunk["id"].isin(clashing)
    return F.struct(F.when(clear, chunk["id"]).alias("id"), F.when(~clear, chunk["digest"]).alias("digest"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_dedup` keeps, with all their columns, each once.

    A row is dropped by its doc_id and text, so different texts under one doc_id are judged apart.
    """
    decided = reliable(exact_dedup(docs))
    dropped = decided.filter("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    own_sha = F.sha2(normalised(docs["text"]), 256)
    left = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"]) & (own_sha == dropped["_sha"]), "left_anti")
    if decided.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1").isEmpty():
        return left
    return left.withColumn("_sha", F.sha2(normalised(F.col("text")), 256)).dropDuplicates(["doc_id", "_sha"]).drop("_sha")
