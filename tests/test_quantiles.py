import numpy as np
import pytest

from encorec.operators.quantiles import exact_quantiles

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("sorted_rows", [1_000_000, 50, 3])
def test_quantiles_match_numpy_however_few_rows_are_sorted(spark, sorted_rows):
    rng = np.random.default_rng(2)
    # Made-up columns: skewed, nearly constant, two values, one value, a null key, missing values.
    columns = {"skewed": rng.lognormal(0, 3, 3000), "ties": np.repeat([1.0, 2.0, 5.0], [2000, 3, 900]),
               "two": np.array([1.0, 2.0]), "one": np.array([7.5]), None: rng.integers(-50, 50, 999).astype(float)}
    rows = [(k, float(v)) for k, values in columns.items() for v in values] + [("skewed", None), ("empty", None)]
    frame = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: r.q for r in exact_quantiles(frame, "v", QS, ["k"], sorted_rows).collect()}
    assert set(got) == set(columns)
    for k, values in columns.items():
        assert np.allclose(got[k], np.quantile(values, QS), rtol=1e-12, atol=0), k


def test_empty_table_has_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "v int"), "v").count() == 0
