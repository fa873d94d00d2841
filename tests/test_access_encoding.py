import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encorec.operators import encoders as enc
from encorec.operators import ranking
from encorec.operators.relational import broadcast_if_small
from encorec.plans import access_encoding as ae
from tests.oracle import assert_same

CASES = [
    (ae.train_test_stack, ae.TRAIN_TEST_STACK_SQL),
    (ae.frequency_encode, ae.FREQUENCY_ENCODE_SQL),
    (ae.one_hot_encode, ae.ONE_HOT_ENCODE_SQL),
    (ae.pair_crosses, ae.PAIR_CROSSES_SQL),
    (ae.target_encode, ae.TARGET_ENCODE_SQL),
    (ae.smoothed_target_encode, ae.SMOOTHED_TARGET_ENCODE_SQL),
    (ae.target_encoder_lookup, ae.TARGET_ENCODER_LOOKUP_SQL),
    (ae.roc_auc, ae.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoding_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoding_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


# The worked example: dept is encoded, the folds are given and the order is by id.
EXAMPLE = [(1, "a", "x", 1, 0), (2, "a", "x", 1, 1), (3, "a", "y", 0, 0), (4, "b", "x", 1, 1),
           (5, "b", "z", 0, 0), (6, "c", "z", 0, 1), (7, "a", "y", 1, 1)]


@pytest.fixture()
def example(spark):
    df = spark.createDataFrame(EXAMPLE, "id long, dept string, role string, action int, fold int")
    return enc.long_values(df, ["id", "action", "fold"], ["dept"])


def _by_id(df):
    return {r.id: round(r.encoded, 6) for r in df.collect()}


def test_worked_example_encoders(spark, example):
    assert _by_id(enc.target_encode(example, example)) == {1: 0.75, 2: 0.75, 3: 0.75, 4: 0.5, 5: 0.5, 6: 0.0, 7: 0.75}
    smooth = _by_id(enc.target_encode(example, example, smoothing=(3, 1.5)))
    assert smooth == {1: 0.689421, 2: 0.689421, 3: 0.689421, 4: 0.547197, 5: 0.547197, 6: 0.452224, 7: 0.689421}
    oof = _by_id(enc.oof_target_encode(example))
    assert oof == {1: 1.0, 2: 0.5, 3: 1.0, 4: 0.0, 5: 1.0, 6: 0.333333, 7: 0.5}
    exp = _by_id(enc.expanding_mean_encode(example.withColumn("position", F.col("id")), rows_per_bucket=2))
    assert exp == {1: 0.571429, 2: 1.0, 3: 1.0, 4: 0.571429, 5: 1.0, 6: 0.571429, 7: 0.666667}
    freq = {r.id: r.freq for r in enc.frequency_encode(example).collect()}
    assert freq == {1: 4, 2: 4, 3: 4, 4: 2, 5: 2, 6: 1, 7: 4}


def test_unseen_and_null_get_prior(spark, example):
    new = spark.createDataFrame([(8, "zz"), (9, None)], "id long, dept string")
    rows = _by_id(enc.target_encode(example, enc.long_values(new, ["id"], ["dept"])))
    assert rows == {8: 0.571429, 9: 0.571429}


def test_oof_own_label_does_not_move_own_value(spark, example):
    base = _by_id(enc.oof_target_encode(example))
    flipped = example.withColumn("action", F.when(F.col("id") == 3, 1 - F.col("action")).otherwise(F.col("action")))
    assert _by_id(enc.oof_target_encode(flipped))[3] == base[3]


def test_folds_laws(spark, sf_dir):
    folds = ae.stratified_folds(spark, sf_dir).toPandas()
    assert folds.request_id.is_unique and set(folds.fold) == set(range(5))
    sizes = folds.groupby(["action", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    again = ranking.stratified_folds(
        ae.load_training(spark, sf_dir).select("request_id", "action").repartition(7), "request_id", "action", 5,
        ae.FOLD_SEED).toPandas()
    merged = folds.merge(again, on="request_id")
    assert (merged.fold_x == merged.fold_y).all()


def test_shuffle_and_holdout_laws(spark, sf_dir):
    pos = ae.seeded_shuffle(spark, sf_dir).toPandas()
    assert sorted(pos.position) == list(range(len(pos)))
    other = ae.seeded_shuffle(spark, sf_dir, seed=99).toPandas()
    assert not (pos.sort_values("request_id").position.values == other.sort_values("request_id").position.values).all()
    assert abs(pd.Series(pos.position).corr(pos.request_id)) < 0.1
    split = ae.holdout_split(spark, sf_dir).toPandas()
    assert split.is_validation.sum() == math.ceil(0.25 * len(split))


def test_random_labels_are_bijections(spark, sf_dir):
    lab = ae.random_label_encode(spark, sf_dir).toPandas()
    stack = ae.train_test_stack(spark, sf_dir).toPandas()
    assert len(lab) == len(stack) * 8 * 5
    long = stack.melt(id_vars=["request_id", "split"], value_vars=ae.ACCESS_FEATURES, var_name="feature")
    m = lab.merge(long, on=["request_id", "split", "feature"])
    m["value"] = m["value"].fillna(-1)
    per = m.groupby(["feature", "repeat", "value"]).label.nunique()
    assert (per == 1).all()
    for (f, r), g in m.drop_duplicates(["feature", "repeat", "value"]).groupby(["feature", "repeat"]):
        assert sorted(g.label) == list(range(len(g)))
    r0 = m[(m.repeat == 0)].drop_duplicates(["feature", "value"]).set_index(["feature", "value"]).label
    r1 = m[(m.repeat == 1)].drop_duplicates(["feature", "value"]).set_index(["feature", "value"]).label
    assert (r0 != r1.reindex(r0.index)).any()


def test_oof_and_expanding_match_brute_force(spark, sf_dir):
    oof = ae.oof_target_encode(spark, sf_dir).toPandas()
    exp = ae.expanding_mean_encode(spark, sf_dir).toPandas()
    stack = ae.load_requests(spark, sf_dir, labelled_only=True).toPandas()
    t = stack[stack.split == "train"]
    for feature in ("resource", "role_family_desc"):
        o = oof[(oof.feature == feature) & (oof.split == "train")].merge(t, on="request_id")
        for fold, g in o.groupby("fold"):
            rest = o[o.fold != fold]
            prior = rest.action.mean()
            means = rest.groupby(feature).action.mean()
            want = g[feature].map(means).where(g[feature].notna(), prior).fillna(prior)
            assert (abs(g.encoded.values - want.values) < 1e-9).all()
        e = exp[(exp.feature == feature) & (exp.split == "train")].merge(t, on="request_id").sort_values("position")
        prior = t.action.mean()
        sums, counts, want = {}, {}, []
        for v, y in zip(e[feature], e.action):
            if pd.isna(v):
                want.append(prior)
                continue
            want.append(sums[v] / counts[v] if counts.get(v) else prior)
            sums[v] = sums.get(v, 0) + y
            counts[v] = counts.get(v, 0) + 1
        assert (abs(e.encoded.values - pd.Series(want).values) < 1e-9).all()


@pytest.mark.parametrize("encode", [ae.oof_target_encode, ae.expanding_mean_encode])
def test_requests_are_placed_without_a_join_on_their_ids(spark, sf_dir, encode):
    plan = encode(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("request_id" in line for line in joins)


def test_sides_of_half_a_million_rows_do_not_pass_through_the_driver(spark):
    for n, broadcast in ((1000, True), (500_000, False)):
        plan = broadcast_if_small(spark.range(5), known_rows=n)._jdf.queryExecution().logical().toString()
        assert ("broadcast" in plan) == broadcast
