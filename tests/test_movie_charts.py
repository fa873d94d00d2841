import pytest
from pyspark.sql import functions as F

from encorec.operators import charts
from encorec.plans import movie_charts as mc
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (mc.weighted_rating_chart, mc.WEIGHTED_RATING_CHART_SQL),
    (mc.popularity_chart, mc.POPULARITY_CHART_SQL),
    (mc.vote_count_quantile, mc.VOTE_COUNT_QUANTILE_SQL),
])
def test_chart_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


def test_weighted_rating_worked_example(spark):
    rows = [(1, "a", 10, 9.5), (2, "b", 50, 6.0), (3, "c", 100, 7.0), (4, "d", 400, 8.0), (5, "e", 1000, 7.5)]
    df = spark.createDataFrame(rows, "movie_id long, title string, vote_count long, vote_average double")
    hi = charts.weighted_rating_chart(df, quantile=0.9).collect()
    assert [(r.movie_id, round(r.score, 6)) for r in hi] == [(5, 7.543182)]
    mid = charts.weighted_rating_chart(df, quantile=0.5).collect()
    assert [(r.movie_id, round(r.score, 6)) for r in mid] == [(4, 7.92), (5, 7.509091), (3, 7.3)]
    assert [r.rank for r in mid] == [1, 2, 3]


def test_vote_cut_is_rounded(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([760.0000000000001, 760.0])],
                               "movie_id long, vote_count double")
    m = charts.vote_constants(df.withColumn("vote_average", F.lit(1.0)), quantile=0.5).first().m
    assert m == 760.0
