"""Column profiling as distributed aggregates.

Every profile is computed in as few passes as possible: one aggregate over the wide table
for counts and moments, or a long (column, value) form grouped once for distinct counts,
so the number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encorec.functions.scalar import safe_ratio
from encorec.operators.quantiles import exact_quantiles
from encorec.operators.relational import unpivot_columns

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def type_name(dt: T.DataType) -> str:
    """Short SQL type name; both timestamp kinds are reported as ``timestamp``."""
    name = dt.simpleString()
    return "timestamp" if name.startswith("timestamp") else name


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _stack(row_df: DataFrame, entries: list[tuple], schema: str) -> DataFrame:
    """Turn one wide aggregate row into one row per entry (entries are column expressions)."""
    structs = [F.struct(*[e.alias(f"_{i}") for i, e in enumerate(entry)]) for entry in entries]
    out = row_df.select(F.inline(F.array(*structs)))
    names = [s.split(" ")[0] for s in schema.split(", ")]
    return out.toDF(*names)


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type, table row and column counts, non-null count (one pass)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    entries = [
        (F.lit(table_name), F.lit(i + 1), F.lit(c), F.lit(type_name(df.schema[c].dataType)),
         F.col("__n"), F.lit(len(cols)), F.col(f"__nn{i}"))
        for i, c in enumerate(cols)
    ]
    return _stack(agg, entries, "table_name, position, column_name, data_type, n_rows, n_columns, n_nonnull")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: number of null cells (NaN and empty strings are values, not nulls)."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__z{i}") for i, c in enumerate(cols)])
    entries = [(F.lit(table_name), F.lit(c), F.col(f"__z{i}")) for i, c in enumerate(cols)]
    return _stack(agg, entries, "table_name, column_name, n_null")


def describe(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of numeric columns."""
    cols = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*aggs)
    long = unpivot_columns(df, [], cols, "column_name", "x", "double")
    quartiles = {r.column_name: r.q for r in exact_quantiles(long, "x", by=["column_name"]).collect()}
    entries = [
        (F.lit(table_name), F.lit(c), F.col(f"n{i}"), F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"lo{i}"),
         *[F.lit(q).cast("double") for q in quartiles.get(c, [None] * 3)], F.col(f"hi{i}"))
        for i, c in enumerate(cols)
    ]
    return _stack(agg, entries, "table_name, column_name, count, mean, std, min, p25, p50, p75, max")


def distinct_counts(df: DataFrame, columns: list[str], value_type: str = "string") -> DataFrame:
    """(column_name, n_distinct) with null counted as one value, from one grouped long form."""
    long = unpivot_columns(df, [], columns, "column_name", "value", value_type)
    return long.select("column_name", "value").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def value_counts(df: DataFrame, columns: list[str], value_type: str = "bigint") -> DataFrame:
    """Rows per value of each column, null its own value; rank 1 = most frequent, ties to the
    lower value with null last. The window runs over distinct values only."""
    long = unpivot_columns(df, [], columns, "feature", "value", value_type)
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.count()
    w = Window.partitionBy("feature").orderBy(F.col("n_rows").desc(), F.col("value").asc_nulls_last())
    return (counts
            .withColumn("share", safe_ratio(F.col("n_rows"), F.lit(total)))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("feature", "value", "n_rows", "share", "rank"))


def functional_dependency(df: DataFrame, columns: list[str]) -> DataFrame:
    """For every ordered column pair, whether col1 determines col2 (null is a value).

    Distinct pair counts are symmetric, so only the unordered pairs are expanded, and only
    over the distinct combinations of the columns.
    """
    combos = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).distinct()
    pairs = list(combinations(columns, 2))
    structs = [F.struct(F.lit(f"{a}|{b}").alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    long = combos.select(F.inline(F.array(*structs)))
    n_pairs = long.select("pair", "a", "b").distinct().groupBy("pair").agg(F.count(F.lit(1)).alias("n_pairs"))
    singles = distinct_counts(combos, columns)
    ordered = []
    for a, b in pairs:
        ordered.append((a, b, f"{a}|{b}"))
        ordered.append((b, a, f"{a}|{b}"))
    spec = df.sparkSession.createDataFrame(ordered, "col1 string, col2 string, pair string")
    return (F.broadcast(spec).join(n_pairs, "pair")
            .join(F.broadcast(singles.withColumnRenamed("column_name", "col1").withColumnRenamed("n_distinct", "n_col1")), "col1")
            .select("col1", "col2", "n_col1", "n_pairs", (F.col("n_pairs") == F.col("n_col1")).alias("determines")))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are non-null.

    One aggregate pass of built-in (numerically stable) sample covariance and deviations;
    a zero deviation gives null rather than an error.
    """
    aggs = []
    idx = {}
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            k = len(idx)
            idx[(a, b)] = k
            aggs += [
                F.count_if(both).alias(f"n{k}"),
                F.covar_samp(x, y).alias(f"cv{k}"),
                F.stddev_samp(F.when(both, x)).alias(f"sx{k}"),
                F.stddev_samp(F.when(both, y)).alias(f"sy{k}"),
            ]
    agg = df.agg(*aggs)
    entries = []
    for a in columns:
        for b in columns:
            k = idx.get((a, b), idx.get((b, a)))
            corr = F.when(F.col(f"n{k}") >= 2, F.try_divide(F.col(f"cv{k}"), F.col(f"sx{k}") * F.col(f"sy{k}")))
            entries.append((F.lit(a), F.lit(b), F.col(f"n{k}"), corr))
    return _stack(agg, entries, "col_x, col_y, n, corr")


def outlier_summary(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Box-plot statistics: quartiles, 1.5 IQR fences, whiskers inside them, outlier count."""
    long = unpivot_columns(df, [], columns, "column_name", "x", "double").filter(F.col("x").isNotNull())
    quart = exact_quantiles(long, "x", by=["column_name"]).select(
        "column_name", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3"))
    quart = quart.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                 .withColumn("hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
    stats = long.join(F.broadcast(quart), "column_name").groupBy("column_name").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(quart, "column_name", "left").join(stats, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "q1", "median", "q3",
                    "whisker_low", "whisker_high", F.coalesce("n_outliers", F.lit(0)).alias("n_outliers")))


def distribution_by_label(df: DataFrame, columns: list[str], label: str = "action") -> DataFrame:
    """Spread of each column within each label class: counts, distinct, min, quartiles, max."""
    long = unpivot_columns(df, [label], columns, "feature", "x", "double")
    quartiles = exact_quantiles(long, "x", by=["feature", label]).withColumnsRenamed({"feature": "__f", label: "__l"})
    counts = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("x").isNull()).alias("n_null"),
        F.count_distinct("x").alias("n_distinct"),
        F.min("x").alias("min"),
        F.max("x").alias("max"))
    same = (F.col("feature") == F.col("__f")) & F.col(label).eqNullSafe(F.col("__l"))
    return counts.join(F.broadcast(quartiles), same, "left").select("feature", label, "n_rows", "n_null", "n_distinct", "min",
             F.get("q", 0).alias("p25"), F.get("q", 1).alias("median"), F.get("q", 2).alias("p75"), "max")


def rate_by_value(df: DataFrame, columns: list[str], label: str = "action") -> DataFrame:
    """Rows, positives and positive rate per value of each column (null is its own value)."""
    long = unpivot_columns(df, [label], columns, "feature", "value", "bigint")
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(label).cast("bigint").alias("n_approved"),
    ).withColumn("approval_rate", safe_ratio(F.col("n_approved"), F.col("n_rows")))


def approx_distinct(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-null values per column (relative std ``rsd``)."""
    cols = df.columns
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    entries = [(F.lit(table_name), F.lit(c), F.col(f"d{i}").cast("bigint")) for i, c in enumerate(cols)]
    return _stack(agg, entries, "table_name, column_name, approx_distinct")


DEFAULT_QS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_quantiles(df: DataFrame, table_name: str, columns: list[str], qs: list[float] = DEFAULT_QS,
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches (rank error about 1/accuracy) per column."""
    q_arr = F.array(*[F.lit(q) for q in qs])
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), q_arr, accuracy).alias(f"p{i}")
                   for i, c in enumerate(columns)])
    entries = [(F.lit(table_name), F.lit(c), F.lit(q), F.get(F.col(f"p{i}"), j))
               for i, c in enumerate(columns) for j, q in enumerate(qs)]
    return _stack(agg, entries, "table_name, column_name, q, value")
