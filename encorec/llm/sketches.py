"""Threshold-scaled document fingerprints: every shingle hash below a fixed fraction is retained.

A sketch of a union is the union of the sketches, so fingerprints of parts merge, and a short
text can be found inside a very long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# One hash in SCALE is retained: about 80 of a text of 2,000 characters.
SCALE = 4
_TOP = (1 << 63) - 1


def _retained(hashes: Column) -> Column:
    """The sorted hashes below the threshold; where there are none, the smallest hash alone."""
    low = F.filter(hashes, lambda h: h < F.lit(_TOP // SCALE))
    return F.when(F.size(low) > 0, F.sort_array(low)).otherwise(F.slice(F.sort_array(hashes), 1, 1))


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text`` as a sorted array of longs.

    Shingles are five words, or all the words of a shorter text.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"\s+"), lambda w: w != "")
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]).bitwiseAND(F.lit(_TOP))
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    return (df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_all", F.array_distinct(F.transform(F.sequence(F.lit(0), last), shingle)))
            .withColumn(name, _retained(F.col("_all"))).drop("_words", "_all"))


def merge(a: Column, b: Column) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return _retained(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(merge(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of the first text that the second has, 0 to 1.

    Null if the first text has no hash below the threshold and the sketches differ: its one hash
    would be missing from a longer text's sketch in any case.
    """
    unknown = (F.get(a, F.lit(0)) >= F.lit(_TOP // SCALE)) & (a != b)
    return F.when(~unknown, F.size(F.array_intersect(a, b)) / F.size(a))


def with_next_text(docs: DataFrame, columns: list[str], splits_per_partition: int = 4) -> DataFrame:
    """Add ``next_<column>`` of the document with the next doc_id; the last is followed by the first.

    doc_ids are cut at quantiles into ranges that are sorted apart; the first document of each
    range is also sent to the end of the range before. A null doc_id comes first, and rows of
    one doc_id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions")) * splits_per_partition
    marks = [k / count for k in range(1, count)]
    found = docs.agg(F.percentile_approx("doc_id", marks, 100 * count).alias("q"), F.min("doc_id").alias("low"),
                     F.count(F.when(F.col("doc_id").isNull(), 1)).alias("nulls")).first()
    splits = sorted({*(found.q or [])} - {found.low})
    first = None if found.nulls else found.low
    # range k holds the ids from splits[k - 1] up to splits[k]
    number = F.coalesce(F.size(F.filter(F.array(*map(F.lit, splits)), lambda s: s <= F.col("doc_id"))),
                        F.lit(0)) if splits else F.lit(0)
    place = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), 0).otherwise(number))
    opens = F.col("doc_id").isin(splits) if splits else F.lit(False)
    copies = F.array_compact(F.array(
        F.struct(F.col("_range").alias("r"), F.lit(False).alias("follows")),
        F.when(opens, F.struct((F.col("_range") - 1).alias("r"), F.lit(True).alias("follows"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(first).cast("long")),
               F.struct(F.lit(len(splits)).alias("r"), F.lit(True).alias("follows")))))
    spread = place.withColumn("_to", F.explode(copies)).withColumns({"_r": F.col("_to.r"), "_f": F.col("_to.follows")})
    order = Window.partitionBy("_r").orderBy("_f", F.col("doc_id").asc_nulls_first(), columns[0])
    return (spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter(~F.col("_f")).drop("_range", "_to", "_r", "_f"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare each with its neighbours.

    The edited text ends with the beginning of the next document in place of its last quarter.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hashes in
    hexadecimal, ascending, joined by commas), near_edited, near_next, and the shares
    of this document's shingles that the edited and the next text contain. Null texts read as
    empty; an empty text has the one hash of no words. Other columns are ignored.
    """
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next_text(add_sketch(base, "text", "sketch"), ["text", "sketch"])
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    near = near.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch",
                       F.concat(F.substring("text", F.lit(1), n - tail),
                                F.substring("next_text", F.lit(1), tail)).alias("edited"))
    near = add_sketch(near, "edited", "edited_sketch")
    mine, edited, after = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")

    def text_of(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda h: F.lower(F.hex(h))), ",")

    return near.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       text_of(mine).alias("fingerprint"), text_of(edited).alias("edited_fingerprint"),
                       resemblance(mine, edited).alias("near_edited"), resemblance(mine, after).alias("near_next"),
                       containment(mine, edited).alias("held_by_edited"),
                       containment(mine, after).alias("held_by_next"))
