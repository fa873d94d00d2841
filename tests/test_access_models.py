import math
import os

import numpy as np
import pytest
from encorec.plans import access_models as am
from encorec.plans.access_encoding import load_training
from encorec.sources import read_table


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_export_round_trip_and_replace(spark, tmp_path):
    scores = spark.createDataFrame([(3, 0.25), (1, 0.5), (2, 1.0)], "id long, score double")
    path = str(tmp_path / "out")
    back = [tuple(r) for r in am.export_predictions(scores, path).collect()]
    assert back == [(1, 0.5), (2, 1.0), (3, 0.25)]
    again = spark.createDataFrame([(9, 0.125)], "id long, score double")
    assert [tuple(r) for r in am.export_predictions(again, path).collect()] == [(9, 0.125)]
    header = open([os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs
                   if f.endswith(".csv") and os.path.getsize(os.path.join(dp, f)) > 0][0]).readline().strip()
    assert header == "Id,ACTION"


def test_blend_keeps_common_ids(spark):
    a = spark.createDataFrame([(1, 0.2), (2, 0.4)], "id long, score double")
    b = spark.createDataFrame([(2, 0.6), (3, 0.9)], "id long, score double")
    assert [tuple(r) for r in am.blend(a, b).collect()] == [(2, 0.5)]


def test_forest_scores_every_request(spark, small_dir):
    out = am.forest_fit_predict(spark, small_dir).toPandas()
    n = read_table(spark, small_dir, "access_test").count()
    assert len(out) == n and out.id.is_unique
    assert out.probability.between(0, 1).all()


def test_cv_report_shape(spark, small_dir):
    rows = {r.fold: r for r in am.model_cross_validate(spark, small_dir).collect()}
    assert sorted(rows) == [-1, 0, 1, 2, 3, 4]
    assert rows[-1].valid_std is not None and rows[0].valid_std is None
    assert math.isclose(rows[-1].valid_auc, sum(rows[j].valid_auc for j in range(5)) / 5)
