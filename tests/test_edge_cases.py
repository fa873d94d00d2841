from encorec.operators.profiling import outlier_summary


def test_outliers_name_every_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    rows = {r.column_name: r for r in outlier_summary(df, "t", ["a", "b"]).collect()}
    assert rows["a"].median == 1.5 and rows["b"].median is None and rows["b"].n_outliers == 0
