"""Partition-independent random ranks and skew-safe running sums.

A window ordered over a whole table, or partitioned by a low-cardinality key such as a
binary label, runs in one task. These helpers split the order into buckets, rank or sum
inside each bucket in parallel, and add offsets taken from the small per-bucket totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encorec.functions.hashing import hash_bucket, seeded_hash
from encorec.operators.relational import broadcast_if_small

# Target number of rows ranked or summed by one window task.
ROWS_PER_BUCKET = 1_000_000


def bucket_bits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash bits giving buckets of about ``rows_per_bucket`` rows (at least 1 bit, at most 24)."""
    return max(1, min(24, math.ceil(math.log2(max(2, n_rows / rows_per_bucket)))))


def hash_rank(df: DataFrame, hash_cols: list[str], seed: int | str, partition_cols: list[str] | None = None,
              rank_col: str = "position", bits: int | None = None) -> DataFrame:
    """0-based rank of each row in a seeded random order, independently per partition group.

    The order is that of the 64-bit hash of (seed, hash_cols), ties broken by hash_cols, so
    it does not depend on how the input is partitioned. ``hash_cols`` should identify a row
    within its group.
    """
    parts = list(partition_cols or [])
    d = df.withColumn("__h", seeded_hash(seed, *hash_cols))
    if bits is None:
        bits = bucket_bits(d.count())
    d = d.withColumn("__b", hash_bucket(F.col("__h"), bits))
    counts = d.groupBy(*parts, "__b").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*parts).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "__b", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off")).cache()
    inner = Window.partitionBy(*parts, "__b").orderBy("__h", *hash_cols)
    ranked = d.withColumn("__rn", F.row_number().over(inner) - 1)
    out = (ranked.join(broadcast_if_small(offsets), [*parts, "__b"])
           .withColumn(rank_col, (F.col("__off") + F.col("__rn")).cast("bigint"))
           .drop("__h", "__b", "__rn", "__off"))
    return out


def prior_sums(df: DataFrame, group_cols: list[str], bucket: Column, order_cols: list[str],
               value_cols: list[str], count_col: str = "prior_count", prefix: str = "prior_") -> DataFrame:
    """For each row, the count and the sums of ``value_cols`` over strictly earlier rows of its
    group in ``order_cols`` order.

    ``bucket`` must not decrease along the order (a day, or position // size). Rows are summed
    within (group, bucket) windows, and the totals of earlier buckets come from a small
    per-(group, bucket) table, so one hot group never lands in a single task.
    """
    d = df.withColumn("__bk", bucket)
    inner = Window.partitionBy(*group_cols, "__bk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = d.select(
        "*",
        F.count(F.lit(1)).over(inner).alias("__lc"),
        *[F.sum(c).over(inner).alias(f"__ls_{c}") for c in value_cols],
    )
    totals = d.groupBy(*group_cols, "__bk").agg(
        F.count(F.lit(1)).alias("__tc"), *[F.sum(c).alias(f"__ts_{c}") for c in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "__bk",
        F.coalesce(F.sum("__tc").over(before), F.lit(0)).alias("__oc"),
        *[F.sum(f"__ts_{c}").over(before).alias(f"__os_{c}") for c in value_cols],
    )
    joined = local.join(offsets, [*group_cols, "__bk"])
    out = joined.withColumn(count_col, (F.col("__oc") + F.col("__lc")).cast("bigint"))
    for c in value_cols:
        total = F.coalesce(F.col(f"__os_{c}"), F.lit(0)) + F.coalesce(F.col(f"__ls_{c}"), F.lit(0))
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(count_col) > 0, total))
    return out.drop("__bk", "__lc", "__oc", *[f"__ls_{c}" for c in value_cols], *[f"__os_{c}" for c in value_cols])


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int | str = 545167,
                     fold_col: str = "fold") -> DataFrame:
    """Assign ``k`` folds by a seeded random rank within each label class, modulo k, so fold
    sizes within a class differ by at most one."""
    ranked = hash_rank(df, [key], seed, [label], rank_col="__rk")
    return ranked.withColumn(fold_col, (F.col("__rk") % k).cast("int")).drop("__rk")


def holdout_split(df: DataFrame, key: str, share: float = 0.25, seed: int | str = 1,
                  flag_col: str = "is_validation") -> DataFrame:
    """Flag exactly ceil(share * n) rows, the first of a seeded random order, as validation."""
    n = df.count()
    n_val = math.ceil(share * n)
    ranked = hash_rank(df, [key], seed, rank_col="__rk", bits=bucket_bits(n))
    return ranked.withColumn(flag_col, F.col("__rk") < F.lit(n_val)).drop("__rk")
