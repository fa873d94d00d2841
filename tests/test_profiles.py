import pytest
from pyspark.sql import functions as F

from encorec.plans import profiles as pf
from tests.oracle import assert_same

CASES = [
    (pf.table_info, pf.TABLE_INFO_SQL),
    (pf.null_counts, pf.NULL_COUNTS_SQL),
    (pf.describe_columns, pf.DESCRIBE_COLUMNS_SQL),
    (pf.column_cardinality, pf.COLUMN_CARDINALITY_SQL),
    (pf.value_counts, pf.VALUE_COUNTS_SQL),
    (pf.functional_dependency, pf.FUNCTIONAL_DEPENDENCY_SQL),
    (pf.correlation_matrix, pf.CORRELATION_MATRIX_SQL),
    (pf.outlier_summary, pf.OUTLIER_SUMMARY_SQL),
    (pf.distribution_by_label, pf.DISTRIBUTION_BY_LABEL_SQL),
    (pf.approval_rate_by_value, pf.APPROVAL_RATE_BY_VALUE_SQL),
    (pf.group_concat, pf.GROUP_CONCAT_SQL),
    (pf.threshold_flags, pf.THRESHOLD_FLAGS_SQL),
    (pf.cross_cardinality, pf.CROSS_CARDINALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_profile_report_finds_redundant_pair(spark, sf_dir):
    rows = {r.column_name: r for r in pf.access_profile_report(spark, sf_dir).collect()}
    assert rows["role_title"].determined_by == "role_code"
    assert rows["role_code"].determined_by == "role_title"
    assert [rows[c].position for c in ("request_id", "action")] == [1, 2]
    for r in rows.values():
        assert r.n_nonnull + r.n_null == r.n_rows


def test_profile_report_worked_example(spark):
    df = spark.createDataFrame(
        [(1, 10, "a", None), (2, 20, "b", 5), (3, 10, "a", 5), (4, None, None, 6)],
        "k long, x long, y string, z long")
    rows = {r.column_name: r for r in pf.profile_report(df).collect()}
    assert rows["x"].determined_by == "y" and rows["y"].determined_by == "x"
    assert rows["x"].n_distinct == 3 and rows["x"].n_null == 1
    assert rows["z"].determined_by is None and rows["k"].determined_by is None
    assert rows["k"].data_type == "bigint" and rows["y"].data_type == "string"


def test_approx_cardinality_within_bound(spark, sf_dir):
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in pf.approx_cardinality(spark, sf_dir).collect()}
    from encorec.sources import read_table
    for t in ("access_train", "ratings"):
        df = read_table(spark, sf_dir, t)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, e in exact.items():
            assert abs(approx[(t, c)] - e) <= 0.05 * e + 1, (t, c, approx[(t, c)], e)


def test_approx_quantiles_rank_error(spark, sf_dir):
    from encorec.sources import read_table
    out = pf.approx_quantiles(spark, sf_dir).collect()
    assert len(out) == 6 * 11
    for t, cols in pf.APPROX_QUANTILE_COLUMNS.items():
        df = read_table(spark, sf_dir, t)
        for c in cols:
            vals = sorted(v[0] for v in df.select(F.col(c).cast("double")).dropna().collect())
            n = len(vals)
            for r in [r for r in out if r.table_name == t and r.column_name == c]:
                lo = sum(1 for v in vals if v < r.value)
                hi = sum(1 for v in vals if v <= r.value)
                assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (t, c, r.q, r.value)
