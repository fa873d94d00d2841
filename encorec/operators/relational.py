"""Small relational helpers shared by the jobs: top-k, rank columns, size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side joined by broadcast must have at most this many rows; larger sides are shuffled. Several jobs may
# broadcast at once, and each such side passes through the driver's memory.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``.

    ``df`` should be materialised (checkpointed or cached) so that counting it is cheap.
    Beyond the limit the join stays a shuffle join, where adaptive execution can still split
    skewed partitions.
    """
    n = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if n <= max_rows else df


def one_row_constants(df: DataFrame, *aggs: Column) -> DataFrame:
    """A one-row DataFrame of global aggregates, safe to broadcast and cross with rows."""
    return F.broadcast(df.agg(*aggs))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    Planned as a take-ordered (each partition keeps its own k before one merge), so no full
    sort of the input happens.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based rank.

    A rank filter over a window; Spark plans it with a group limit that keeps only k rows per
    group before the final rank.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name_col: str = "feature",
                    value_col: str = "value", value_type: str | None = None) -> DataFrame:
    """Long form (ids..., name, value) of ``columns``; nulls are kept as rows."""
    cols = [F.col(c) if value_type is None else F.col(c).cast(value_type) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), v.alias("v")) for c, v in zip(columns, cols)])
    return df.select(*ids, F.inline(pairs)).withColumnRenamed("n", name_col).withColumnRenamed("v", value_col)
