import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from encorec.operators import encoders as enc
from encorec.plans import access_encoding as ae
from encorec.plans import movie_text as mt
from encorec.sources import SCHEMAS, read_published, replace_folder
from encorec.sources.csv_tables import load_csv_table


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b, keys, value="encoded"):
    both = a.toPandas().merge(b.toPandas(), on=keys, how="outer", suffixes=("_a", "_b"), indicator=True)
    assert (both["_merge"] == "both").all() and len(both) > 0
    assert np.allclose(both[f"{value}_a"].astype(float), both[f"{value}_b"].astype(float), equal_nan=True)


def test_any_encoder_can_be_fitted_out_of_fold(spark, small_dir):
    """With the target mean as the encoder, the result is that of the built-in out-of-fold encoding."""
    seen = []

    def encoder(train):
        seen.append(set(train.columns))
        fitted = enc.target_mean()(train)

        def encode(rows):
            seen.append(set(rows.columns) & {"action", "fold"})
            return fitted(rows)
        return encode

    keys = ["request_id", "split", "fold", "feature"]
    same(ae.oof_custom_encode(spark, small_dir, encoder), ae.oof_target_encode(spark, small_dir), keys)
    assert seen.count({"feature", "value", "action"}) == seen.count(set()) == 6


def test_log_odds_of_other_folds(spark, small_dir):
    got = ae.oof_custom_encode(spark, small_dir).toPandas()
    t = ae.load_training(spark, small_dir).toPandas()
    folds = got[got.split == "train"].drop_duplicates("request_id").set_index("request_id").fold
    t["fold"] = t.request_id.map(folds)
    for r in got[(got.split == "train") & (got.feature == "mgr_id")].itertuples():
        value = t.loc[t.request_id == r.request_id, "mgr_id"].iloc[0]
        others = t[(t.fold != r.fold) & (t.mgr_id == value)].action
        assert np.isclose(r.encoded, np.log((others.sum() + 1) / ((1 - others).sum() + 1)))


def test_any_table_function_can_encode_both_tables(spark, small_dir):
    def rows_per_value(rows):
        assert "action" not in rows.columns
        long = enc.frequency_encode(enc.long_values(rows, ["split", "request_id"], ae.ACCESS_FEATURES))
        return long.withColumnRenamed("freq", "encoded").orderBy(F.rand(3))

    keys = ["request_id", "split", "feature"]
    same(ae.joint_custom_encode(spark, small_dir, rows_per_value),
         ae.frequency_encode(spark, small_dir).withColumnRenamed("freq", "encoded"), keys)
    got = ae.joint_custom_encode(spark, small_dir).toPandas()
    both = ae.load_requests(spark, small_dir).toPandas()
    want = both.groupby("role_family").resource.nunique()
    merged = got[got.feature == "role_family"].merge(both, on=["request_id", "split"])
    assert len(merged) == len(both) and (merged.encoded == merged.role_family.map(want)).all()
    with pytest.raises(ValueError):
        ae.joint_custom_encode(spark, small_dir, lambda rows: ae.resources_per_value(rows).limit(5))


def test_screening_matches_pandas(spark, small_dir, tmp_path):
    got = ae.access_column_screening(spark, small_dir, str(tmp_path)).toPandas().set_index("column_name")
    folds = read_published(spark, f"{tmp_path}/folds").toPandas().set_index("request_id").fold
    t = ae.load_training(spark, small_dir).toPandas()
    t["fold"] = t.request_id.map(folds)
    text = {c: t[c].map(lambda v: None if pd.isna(v) else str(int(v))) for c in ae.ACCESS_FEATURES}
    text |= {f"{a}_{b}": text[a].fillna("nan") + "_" + text[b].fillna("nan") for a, b in combinations(ae.ACCESS_FEATURES, 2)}
    assert sorted(got["rank"]) == list(range(1, 37)) and set(got.index) == set(text)
    for name in ["mgr_id", "resource", "role_family_role_code"]:
        aucs = []
        for j in range(5):
            rest, own = t[t.fold != j], t[t.fold == j]
            rate = rest.groupby(text[name][rest.index]).action.mean()
            s = text[name][own.index].map(rate).fillna(rest.action.mean()).to_numpy()
            pairs = s[own.action == 1][:, None] - s[own.action == 0][None]
            if pairs.size:
                aucs.append(((pairs > 1e-12) + 0.5 * (abs(pairs) <= 1e-12)).mean())
        assert np.isclose(got.valid_auc[name], np.mean(aucs)) and np.isclose(got.valid_auc_std[name], np.std(aucs))
        assert got.n_values[name] == text[name].nunique(dropna=False)


def test_names_that_collapse_into_one_term(spark, tmp_path):
    # Made-up movies: two spellings that become one token, a hyphenated name, a stop word as a name.
    def names(*values):
        return str([{"id": 1, "name": v} for v in values]).replace("'", '"')

    movies = spark.createDataFrame([(1, names("Ann Lee"), "[]"), (2, names("Annlee", "The"), "junk"), (3, names("Ann-Lee"), None)],
                                   "movie_id long, keywords string, genres string")
    credits = spark.createDataFrame([(1, names("Ann Lee")), (2, names("Lee")), (3, "[]")], "movie_id long, cast string")
    for name, frame in (("movies", movies), ("credits", credits.withColumn("crew", F.lit("[]")))):
        fields = SCHEMAS[name].fields
        frame.select([F.col(f.name).cast(f.dataType) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in fields]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.term: (r.names, r.n_names, r.n_movies) for r in mt.soup_token_collisions(spark, str(tmp_path)).collect()}
    assert got == {"annlee": (["Ann Lee", "Annlee"], 2, 2), "lee": (["Ann-Lee", "Lee"], 2, 2)}


def test_csv_text_comes_back_and_bad_records_are_kept(spark, tmp_path):
    # A made-up file: quotes, line breaks, backslashes, outer blanks, empty cells, and three bad records.
    good = ['1,"A, ""B""\r\nC\\n "," t ",""', '2,,é,x']
    bad = ['3,a,b', '4,a,b,c,d', 'five,"a\nb",c,d']
    path = tmp_path / "credits.csv"
    path.write_bytes(("movie_id,title,cast,crew\n" + "\n".join([good[0], bad[0], good[1], bad[1], bad[2]]) + "\n").encode())
    rows, quarantine = load_csv_table(spark, str(path), "credits", str(tmp_path / "loaded"))
    assert {tuple(r) for r in rows.collect()} == {(1, 'A, "B"\r\nC\\n ', " t ", None), (2, None, "é", "x")}
    assert sorted(r.record.strip("\n") for r in quarantine.collect()) == sorted(bad)
    assert rows.select("movie_id").count() == 2


def test_a_folder_is_replaced_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "out")
    replace_folder(spark.range(3), path)
    replace_folder(spark.range(10, 12), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11]
    with pytest.raises(Exception):
        replace_folder(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("id")), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11]


def test_counts_join_all_rows_of_a_frequent_value_without_sorting_them(spark, sf_dir):
    rows = ae.load_requests(spark, sf_dir).select("split", "request_id", *ae.ACCESS_FEATURES)
    plan = ae.resources_per_value(rows)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
