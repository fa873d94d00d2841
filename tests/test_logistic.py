import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from encorec.operators import logistic


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: one-hot values of two features that follow each other, a number, and a row without any value.
    rng = np.random.default_rng(4)
    x = np.zeros((300, 13))
    code = rng.integers(0, 8, 300)
    x[np.arange(300), code] = 1
    x[np.arange(300), 8 + code // 2] = 1
    x[:, 12] = np.where(rng.random(300) < 0.5, rng.normal(size=300), 0)
    x[0] = 0
    y = (rng.random(300) < np.where(code > 4, 0.8, 0.3)).astype(int)
    data = [(int(y[i]), i % 3, Vectors.dense(x[i]) if i % 7 == 0 else Vectors.sparse(13, {j: v for j, v in enumerate(x[i]) if v}))
            for i in range(300)]
    return x, y, np.arange(300) % 3, spark.createDataFrame(data, ["action", "fold", "features"])


def test_all_folds_are_fitted_together_to_their_own_minimum(rows, monkeypatch):
    x, y, fold, frame = rows
    passes, summed = [], logistic._summed
    monkeypatch.setattr(logistic, "_summed", lambda *a: passes.append(1) or summed(*a))
    models = logistic.fit_logistic(frame, (0, 1, 2, None), fold="fold")
    assert len(passes) < 100  # jobs over the rows, for all four models
    for j, m in enumerate(models):
        on = fold != j
        design, pen = np.column_stack([x[on], np.ones(on.sum())]), np.append(np.ones(13), 0)

        def objective(w):
            z = design @ w
            return 0.5 * (pen * w) @ w + np.sum(np.logaddexp(0, z) - y[on] * z)

        best = np.zeros(14)
        for _ in range(20):
            p = 1 / (1 + np.exp(-design @ best))
            hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(pen)
            best -= np.linalg.solve(hessian, design.T @ (p - y[on]) + pen * best)
        assert objective(np.append(m.coefficients, m.intercept)) <= objective(best) * (1 + 1e-5)


def test_probabilities_follow_the_models(rows):
    x, _, _, frame = rows
    model = logistic.LogisticModel(np.linspace(-1, 1, 13), 0.25)
    out = logistic.logistic_probabilities(frame.coalesce(1), [model, model], ["action", "fold"]).collect()
    expected = 1 / (1 + np.exp(-(x @ model.coefficients + 0.25)))
    assert np.allclose([r.probabilities for r in out], np.stack([expected, expected], 1))


def test_rows_of_one_class_give_that_class(rows):
    frame = rows[3].filter("action = 1")
    model = logistic.fit_logistic(frame)[0]
    assert not model.coefficients.any() and model.intercept == np.inf
    assert all(r.probabilities == [1.0] for r in logistic.logistic_probabilities(frame, [model], ["action"]).collect())
