"""Profiling jobs over the access, movie and rating tables."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.operators import profiling as prof
from encorec.operators.relational import unpivot_columns
from encorec.operators.requests import (as_text_columns, crossed_columns, one_row_per_request, stack_requests,
                                        training_rows)
from encorec.sources.tables import ACCESS_COLUMNS, ACCESS_FEATURES, SCHEMAS, read_table

PROFILED_TABLES = ["access_train", "access_test", "movies", "credits", "ratings"]
DESCRIBED_TABLES = ["access_train", "movies", "ratings"]
OUTLIER_COLUMNS = {
    "access_train": ACCESS_COLUMNS,
    "movies": ["popularity", "vote_count", "vote_average", "runtime", "budget", "revenue"],
}
APPROX_QUANTILE_COLUMNS = {
    "ratings": ["rating"],
    "movies": ["popularity", "vote_count", "vote_average", "budget", "runtime"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _q(c: str) -> str:
    return f'"{c}"'


def _sql_type(dt) -> str:
    return prof.type_name(dt)


def _numeric(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, prof.NUMERIC_TYPES)]


# ---------------------------------------------------------------- table_info / null_counts

def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts, and per column its type and non-null count, for every table."""
    return _union([prof.table_info(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells per column of every table."""
    return _union([prof.null_counts(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{_sql_type(f.dataType)}' AS data_type, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS n_columns, (SELECT count({_q(f.name)}) FROM {t}) AS n_nonnull"
    for t in PROFILED_TABLES for i, f in enumerate(SCHEMAS[t].fields)
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"(SELECT count(*) - count({_q(f.name)}) FROM {t}) AS n_null"
    for t in PROFILED_TABLES for f in SCHEMAS[t].fields
)


# ---------------------------------------------------------------- describe_columns

def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    return _union([prof.describe(read_table(spark, base_dir, t), t) for t in DESCRIBED_TABLES])


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({_q(c)}) AS count, avg({_q(c)}::DOUBLE) AS mean, "
    f"stddev_samp({_q(c)}::DOUBLE) AS std, min({_q(c)})::DOUBLE AS min, "
    f"quantile_cont({_q(c)}::DOUBLE, 0.25) AS p25, quantile_cont({_q(c)}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({_q(c)}::DOUBLE, 0.75) AS p75, max({_q(c)})::DOUBLE AS max FROM {t}"
    for t in DESCRIBED_TABLES for c in _numeric(t)
)


# ---------------------------------------------------------------- column_cardinality

def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values (null counted once) and rows per column of both access tables, plus
    the distinct values of each feature over the union of both tables."""
    train = read_table(spark, base_dir, "access_train")
    test = read_table(spark, base_dir, "access_test")
    frames = []
    for name, df in (("access_train", train), ("access_test", test)):
        n = df.count()
        frames.append(prof.distinct_counts(df, df.columns, "bigint")
                      .select(F.lit(name).alias("table_name"), "column_name", "n_distinct",
                              F.lit(n).cast("bigint").alias("n_rows")))
    both = train.select(*ACCESS_COLUMNS).unionByName(test.select(*ACCESS_COLUMNS))
    n_both = both.count()
    frames.append(prof.distinct_counts(both, ACCESS_COLUMNS, "bigint")
                  .select(F.lit("both").alias("table_name"), "column_name", "n_distinct",
                          F.lit(n_both).cast("bigint").alias("n_rows")))
    return _union(frames)


def _distinct_sql(t: str, c: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {_q(c)} FROM {t}))"


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {_distinct_sql(t, f.name)} AS n_distinct, "
     f"(SELECT count(*) FROM {t}) AS n_rows"
     for t in ("access_train", "access_test") for f in SCHEMAS[t].fields]
    + [f"SELECT 'both', '{c}', (SELECT count(*) FROM (SELECT {_q(c)} FROM access_train UNION "
       f"SELECT {_q(c)} FROM access_test)), (SELECT count(*) FROM access_train) + (SELECT count(*) FROM access_test)"
       for c in ACCESS_COLUMNS]
)


# ---------------------------------------------------------------- value_counts / functional_dependency

def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of each access feature, most frequent first."""
    return prof.value_counts(read_table(spark, base_dir, "access_train"), ACCESS_COLUMNS)


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT feature, value, n_rows, n_rows / (SELECT count(*) FROM access_train) AS share, "
    f"CAST(row_number() OVER (ORDER BY n_rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM "
    f"(SELECT '{c}' AS feature, {_q(c)} AS value, count(*) AS n_rows FROM access_train GROUP BY {_q(c)})"
    for c in ACCESS_COLUMNS
)


def functional_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each ordered pair of access features, whether the first determines the second."""
    return prof.functional_dependency(read_table(spark, base_dir, "access_train"), ACCESS_COLUMNS)


FUNCTIONAL_DEPENDENCY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col1, '{b}' AS col2, n1 AS n_col1, n2 AS n_pairs, n1 = n2 AS determines FROM "
    f"(SELECT (SELECT count(*) FROM (SELECT DISTINCT {_q(a)} FROM access_train)) AS n1, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_q(a)}, {_q(b)} FROM access_train)) AS n2)"
    for a in ACCESS_COLUMNS for b in ACCESS_COLUMNS if a != b
)


# ---------------------------------------------------------------- correlation / outliers

CORRELATION_COLUMNS = ["action"] + ACCESS_COLUMNS


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the ten numeric access columns."""
    return prof.correlation_matrix(read_table(spark, base_dir, "access_train"), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_x, '{b}' AS col_y, count(*) AS n, "
    f"CASE WHEN count(*) >= 2 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS corr "
    f"FROM (SELECT {_q(a)}::DOUBLE AS x, {_q(b)}::DOUBLE AS y FROM access_train "
    f"WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL)"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of the access features and the movies' numeric columns."""
    return _union([prof.outlier_summary(read_table(spark, base_dir, t), t, cols)
                   for t, cols in OUTLIER_COLUMNS.items()])


OUTLIER_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH v AS (SELECT {_q(c)}::DOUBLE AS x FROM {t} WHERE {_q(c)} IS NOT NULL), "
    f"q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    f"quantile_cont(x, 0.75) AS q3 FROM v), "
    f"f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, q1, median, q3, "
    f"min(x) FILTER (WHERE x BETWEEN lo AND hi) AS whisker_low, "
    f"max(x) FILTER (WHERE x BETWEEN lo AND hi) AS whisker_high, "
    f"count(*) FILTER (WHERE x < lo OR x > hi) AS n_outliers FROM v, f GROUP BY q1, median, q3)"
    for t, cols in OUTLIER_COLUMNS.items() for c in cols
)


# ---------------------------------------------------------------- per-label spread / rates

def distribution_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each access feature within approved and denied requests."""
    t = training_rows(read_table(spark, base_dir, "access_train"))
    return prof.distribution_by_label(t, ACCESS_COLUMNS)


_T_SQL = "(SELECT DISTINCT ON (request_id) * FROM access_train WHERE action IS NOT NULL)"

DISTRIBUTION_BY_LABEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, action, count(*) AS n_rows, count(*) - count({_q(c)}) AS n_null, "
    f"count(DISTINCT {_q(c)}) AS n_distinct, min({_q(c)})::DOUBLE AS min, "
    f"quantile_cont({_q(c)}::DOUBLE, 0.25) AS p25, quantile_cont({_q(c)}::DOUBLE, 0.5) AS median, "
    f"quantile_cont({_q(c)}::DOUBLE, 0.75) AS p75, max({_q(c)})::DOUBLE AS max FROM {_T_SQL} GROUP BY action"
    for c in ACCESS_COLUMNS
)


def approval_rate_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, approvals and approval rate per value of each access feature."""
    t = training_rows(read_table(spark, base_dir, "access_train"))
    return prof.rate_by_value(t, ACCESS_COLUMNS)


APPROVAL_RATE_BY_VALUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_q(c)} AS value, count(*) AS n_rows, sum(action)::BIGINT AS n_approved, "
    f"sum(action) / count(*) AS approval_rate FROM {_T_SQL} GROUP BY {_q(c)}"
    for c in ACCESS_COLUMNS
)


# ---------------------------------------------------------------- group_concat / flags

def group_concat_values(df: DataFrame, col1: str, col2: str) -> DataFrame:
    """Per col1 value (null its own), the col2 values of its rows as one space-joined text,
    ascending as numbers, repeats kept, nulls written 'nan' and last.

    Pairs are counted first (map-side), so the shuffle carries distinct (col1, col2) pairs
    with counts instead of raw rows; each document is rebuilt from its sorted counts.
    """
    pairs = df.groupBy(col1, col2).agg(F.count(F.lit(1)).alias("n"))
    docs = pairs.groupBy(col1).agg(
        F.sort_array(F.collect_list(F.when(F.col(col2).isNotNull(), F.struct(F.col(col2).alias("v"), "n")))).alias("vs"),
        F.sum(F.when(F.col(col2).isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum("n").alias("n_rows"),
    )
    words = F.flatten(F.transform("vs", lambda s: F.array_repeat(s["v"].cast("string"), s["n"].cast("int"))))
    doc = F.array_join(F.concat(words, F.array_repeat(F.lit("nan"), F.col("n_null").cast("int"))), " ")
    return docs.select(F.col(col1).alias("col1_value"), doc.alias("doc"), F.col("n_rows").cast("bigint"))


def group_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of role_deptname values per resource over training and scoring requests."""
    train = one_row_per_request(read_table(spark, base_dir, "access_train"))
    both = stack_requests(train, read_table(spark, base_dir, "access_test"))
    return group_concat_values(both, "resource", "role_deptname")


_BOTH_SQL = ("(SELECT request_id, resource, role_deptname FROM (SELECT DISTINCT ON (request_id) * FROM access_train) "
             "UNION ALL SELECT id, resource, role_deptname FROM access_test)")

GROUP_CONCAT_SQL = f"""
SELECT resource AS col1_value,
       string_agg(coalesce(CAST(role_deptname AS VARCHAR), 'nan'), ' '
                  ORDER BY role_deptname ASC NULLS LAST) AS doc,
       count(*) AS n_rows
FROM {_BOTH_SQL} GROUP BY resource
"""


THRESHOLDS = [("mgr_id", 150000), ("role_rollup_1", 150000), ("role_rollup_2", 140000)]


def threshold_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags for manager and rollup ids strictly above fixed cut points (null gives 0)."""
    df = read_table(spark, base_dir, "access_train")
    flags = [F.when(F.col(c) > t, 1).otherwise(0).cast("int").alias(f"{c}_gt_{t}") for c, t in THRESHOLDS]
    return df.select("request_id", *flags)


THRESHOLD_FLAGS_SQL = "SELECT request_id, " + ", ".join(
    f"CAST(CASE WHEN {c} > {t} THEN 1 ELSE 0 END AS INTEGER) AS {c}_gt_{t}" for c, t in THRESHOLDS
) + " FROM access_train"


# ---------------------------------------------------------------- approximate sketches

def approx_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every column of access_train and ratings."""
    return _union([prof.approx_distinct(read_table(spark, base_dir, t), t) for t in ("access_train", "ratings")])


def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and deciles of the ratings and the movies' numeric columns."""
    return _union([prof.approx_quantiles(read_table(spark, base_dir, t), t, cols)
                   for t, cols in APPROX_QUANTILE_COLUMNS.items()])


# ---------------------------------------------------------------- access_profile_report

def profile_report(df: DataFrame) -> DataFrame:
    """One row per column: position, type, counts, distinct values, and the lowest-position
    other column in one-to-one correspondence with it (null treated as a value).

    Two columns correspond one-to-one exactly when both have the same number of distinct
    values as their distinct pairs, so distinct pairs are only counted for columns whose
    distinct counts are equal.
    """
    spark = df.sparkSession
    cols = df.columns
    info = prof.table_info(df, "t")
    nulls = prof.null_counts(df, "t")
    dist = prof.distinct_counts(df, cols, "string").cache()
    counts = {r.column_name: r.n_distinct for r in dist.collect()}
    candidates = [(a, b) for a, b in combinations(cols, 2) if counts.get(a) == counts.get(b)]
    pair_rows = spark.createDataFrame([], "column_name string, determined_by string, pos long")
    if candidates:
        text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        structs = [F.struct(F.lit(i).alias("k"), F.col(a).alias("a"), F.col(b).alias("b"))
                   for i, (a, b) in enumerate(candidates)]
        n_pairs = (text.select(F.inline(F.array(*structs))).distinct()
                   .groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect())
        one_to_one = [candidates[r.k] for r in n_pairs if r.n == counts[candidates[r.k][0]]]
        rows = []
        for a, b in one_to_one:
            rows.append((a, b, cols.index(b)))
            rows.append((b, a, cols.index(a)))
        if rows:
            pair_rows = spark.createDataFrame(rows, "column_name string, determined_by string, pos long")
    first = pair_rows.groupBy("column_name").agg(F.min_by("determined_by", "pos").alias("determined_by"))
    out = (info.join(nulls, ["table_name", "column_name"]).join(dist, "column_name")
           .join(first, "column_name", "left")
           .select("position", "column_name", "data_type", "n_rows", "n_nonnull", "n_null",
                   "n_distinct", "determined_by"))
    dist.unpersist()
    return out


def access_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the raw access training table with its redundant-column check."""
    return profile_report(read_table(spark, base_dir, "access_train"))


# ---------------------------------------------------------------- cross_cardinality

def cross_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of the features and pair crosses in training and scoring rows, and how
    many scoring values never occur in training."""
    train = one_row_per_request(read_table(spark, base_dir, "access_train"))
    both = stack_requests(train, read_table(spark, base_dir, "access_test"))
    cols = crossed_columns()
    text = as_text_columns(both.select("request_id", "split", *ACCESS_FEATURES), null_base_as_nan=False)
    long = unpivot_columns(text, ["split"], cols, "column_name", "value")
    seen = long.groupBy("column_name", "value").agg(
        F.max((F.col("split") == "train").cast("int")).alias("tr"),
        F.max((F.col("split") == "test").cast("int")).alias("te"))
    return seen.groupBy("column_name").agg(
        F.sum("tr").cast("bigint").alias("n_train"), F.sum("te").cast("bigint").alias("n_test"),
        F.sum(F.when((F.col("te") == 1) & (F.col("tr") == 0), 1).otherwise(0)).cast("bigint").alias("n_unseen"))


def _text_sql(c: str) -> str:
    if "_" in c and c not in ACCESS_FEATURES:
        a, b = next((a, b) for a, b in combinations(ACCESS_FEATURES, 2) if f"{a}_{b}" == c)
        return (f"coalesce(CAST({_q(a)} AS VARCHAR), 'nan') || '_' || coalesce(CAST({_q(b)} AS VARCHAR), 'nan')")
    return f"CAST({_q(c)} AS VARCHAR)"


_STACK_SQL = ("(SELECT 'train' AS split, * EXCLUDE (request_id, action) FROM "
              "(SELECT DISTINCT ON (request_id) * FROM access_train) "
              "UNION ALL SELECT 'test' AS split, * EXCLUDE (id) FROM access_test)")

CROSS_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT v) FILTER (WHERE tr) + max(CASE WHEN tr AND v IS NULL THEN 1 ELSE 0 END) AS n_train, "
    f"count(DISTINCT v) FILTER (WHERE te) + max(CASE WHEN te AND v IS NULL THEN 1 ELSE 0 END) AS n_test, "
    f"count(*) FILTER (WHERE te AND NOT tr)::BIGINT AS n_unseen FROM ("
    f"SELECT v, bool_or(split = 'train') AS tr, bool_or(split = 'test') AS te FROM "
    f"(SELECT split, {_text_sql(c)} AS v FROM {_STACK_SQL}) GROUP BY v)"
    for c in crossed_columns()
)
