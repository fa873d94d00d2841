"""Classifier jobs over the access requests: single fits, cross-validation, bagging,
importances and the end-to-end scoring jobs."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.operators import lookups as lk
from encorec.operators import models as md
from encorec.operators import ranking, trees
from encorec.operators.logistic import LogisticModel, fit_logistic, logistic_probabilities
from encorec.plans.access_encoding import load_requests, load_training
from encorec.session import reliable, scratch_path
from encorec.sources import publish, replace_folder
from encorec.sources.tables import ACCESS_FEATURES

CV_SEED = 4141
OUTER_SEED = 5451
INNER_SEED = 545167
SMOOTHING = (3.0, 1.5)


# ------------------------------------------------------------------ predictions files

def write_predictions(scores: DataFrame, path: str, id_col: str = "id", score_col: str = "action",
                      id_header: str = "Id", score_header: str = "ACTION") -> str:
    """Write (id, score) as a headed CSV folder, ascending by id, in place of any earlier one (a
    failed write leaves that as it was)."""
    out = scores.select(F.col(id_col).alias(id_header), F.col(score_col).cast("double").alias(score_header))
    return replace_folder(out.orderBy(id_header), path, fmt="csv", header="true")


def read_predictions(spark: SparkSession, path: str, id_header: str = "Id", score_header: str = "ACTION") -> DataFrame:
    schema = f"`{id_header}` bigint, `{score_header}` double"
    return spark.read.schema(schema).csv(path, header=True)


def export_predictions(scores: DataFrame, path: str, id_col: str = "id", score_col: str = "score",
                       id_header: str = "Id", score_header: str = "ACTION") -> DataFrame:
    """Write scored requests as a headed CSV file and return the rows read back from it."""
    write_predictions(scores, path, id_col, score_col, id_header, score_header)
    return read_predictions(scores.sparkSession, path, id_header, score_header).orderBy(id_header)


def blend(a: DataFrame, b: DataFrame, key: str = "id", a_col: str = "score", b_col: str = "score",
          out: str = "action") -> DataFrame:
    """Equal-weight mean of two score tables on the ids present in both."""
    return (a.select(key, F.col(a_col).alias("__a")).join(b.select(key, F.col(b_col).alias("__b")), key)
            .select(key, ((F.col("__a") + F.col("__b")) / 2.0).alias(out)))


# ------------------------------------------------------------------ frequency + target features

FT_COLUMNS = [f"{f}_freq" for f in ACCESS_FEATURES] + [f"{f}_te" for f in ACCESS_FEATURES]


def fit_ft_lookups(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, float]:
    """Frequency lookup over training and scoring requests, target statistics and prior over
    labelled training rows (all checkpointed)."""
    both = load_requests(spark, base_dir)
    t = load_training(spark, base_dir)
    freq = reliable(lk.fit_frequency_lookup(both, ACCESS_FEATURES))
    stats = reliable(lk.fit_target_stats(t, ACCESS_FEATURES))
    prior = float(t.agg(F.avg(F.col("action").cast("double"))).first()[0])
    return freq, stats, prior


def ft_features(rows: DataFrame, freq: DataFrame, stats: DataFrame, prior: float) -> DataFrame:
    """Rows with the 16 frequency and target columns and their ``features`` array."""
    out = lk.apply_target(lk.apply_frequency(rows, freq, ACCESS_FEATURES), stats, prior, ACCESS_FEATURES)
    return out.withColumn("features", trees.feature_array(*FT_COLUMNS))


def _ft_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    freq, stats, prior = fit_ft_lookups(spark, base_dir)
    t = load_training(spark, base_dir)
    test = load_requests(spark, base_dir).filter(F.col("split") == "test")
    train = reliable(ft_features(t, freq, stats, prior).select("request_id", "action", "features"))
    score = reliable(ft_features(test, freq, stats, prior).select(F.col("request_id").alias("id"), "features"))
    return train, score


def forest_fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """300-tree forest on frequency and target encodings; probability per scoring request."""
    train, score = _ft_frames(spark, base_dir)
    model = trees.fit_forests(md.one_model(train)).share(0)
    return md.forest_probability(score, model, ["id"], "probability")


def _boosted(spark: SparkSession, base_dir: str) -> tuple[trees.Ensemble, DataFrame]:
    train, score = _ft_frames(spark, base_dir)
    return trees.fit_boosted(md.one_model(train), {0: trees.BOOSTING_SET_1})[0], score


def boosted_trees_fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """250-round boosted trees (first preset, seed 42); probability per scoring request."""
    model, score = _boosted(spark, base_dir)
    return md.forest_probability(score, model, ["id"], "probability")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importances of the boosted model's 16 input columns, scaled to sum to 100."""
    model, _ = _boosted(spark, base_dir)
    return spark.createDataFrame(model.importances(FT_COLUMNS), "rank int, feature string, importance double")


def seed_bagged_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The boosted model fitted with nine seeds; per scoring request the nine probabilities
    and their mean."""
    train, score = _ft_frames(spark, base_dir)
    return md.seed_bagged(trees.BOOSTING_SET_1, train, score, "id", train_key="request_id")


def model_cross_validate(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-fold train/validation AUC of the forest on frequency encodings, with a summary row."""
    both = load_requests(spark, base_dir)
    freq = reliable(lk.fit_frequency_lookup(both, ACCESS_FEATURES))
    t = load_training(spark, base_dir)
    folds = ranking.stratified_folds(t, "request_id", "action", k, CV_SEED)
    cols = [f"{f}_freq" for f in ACCESS_FEATURES]
    data = reliable(lk.apply_frequency(folds, freq, ACCESS_FEATURES)
                    .select("request_id", "action", "fold", trees.feature_array(*cols).alias("features")))
    rows = md.cross_validate_forests(fold_pairs(data, k))
    return cv_frame(spark, rows, sample_std=True)


def fold_pairs(data: DataFrame, k: int) -> list[tuple[DataFrame, DataFrame]]:
    """The (training, validation) rows of every fold."""
    return [(data.filter(F.col("fold") != j), data.filter(F.col("fold") == j)) for j in range(k)]


def cv_frame(spark: SparkSession, rows: list[tuple[int, float, float]], sample_std: bool) -> DataFrame:
    """One row per fold and a last one (fold -1) with the means over the folds that hold both classes."""
    train, valid = ([r[i] for r in rows if r[i] is not None] for i in (1, 2))
    std = (statistics.stdev if sample_std else statistics.pstdev)(valid) if len(valid) > sample_std else None
    out = [(j, tr, va, None) for j, tr, va in rows]
    out.append((-1, statistics.fmean(train) if train else None, statistics.fmean(valid) if valid else None, std))
    return spark.createDataFrame(out, "fold int, train_auc double, valid_auc double, valid_std double")


# ------------------------------------------------------------------ logistic regression

def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on one-hot features with training categories (null a
    category); one row per one-hot index plus the intercept at index -1."""
    t = reliable(load_training(spark, base_dir))
    cats = reliable(md.category_positions(t, ACCESS_FEATURES, null_is_category=True))
    data = md.one_hot_vectors(t, t, ACCESS_FEATURES, cats=cats).select("action", "features")
    return coefficient_table(spark, fit_logistic(data)[0], cats)


def coefficient_table(spark: SparkSession, model: LogisticModel, cats: DataFrame) -> DataFrame:
    """Coefficients by one-hot index (feature offsets in feature order) and the intercept."""
    sizes = {r.feature: r.n for r in cats.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for f in ACCESS_FEATURES:
        offsets[f] = total
        total += sizes.get(f, 0)
    off = spark.createDataFrame(list(offsets.items()), "feature string, off long")
    coef = model.coefficients.tolist()
    coefs = spark.createDataFrame(list(enumerate(coef)), "index long, coefficient double")
    names = cats.join(F.broadcast(off), "feature").select(
        (F.col("off") + F.col("pos").cast("long")).alias("index"),
        F.concat(F.col("feature"), F.lit("="), F.coalesce(F.col("value").cast("string"), F.lit("null"))).alias("feature"))
    body = coefs.join(names, "index").select("index", "feature", "coefficient")
    intercept = spark.createDataFrame([(-1, "intercept", float(model.intercept))],
                                      "index long, feature string, coefficient double")
    return body.unionByName(intercept)


def access_baseline_logistic(spark: SparkSession, base_dir: str, out_path: str | None = None, k: int = 5) -> DataFrame:
    """One-hot (training categories; null or unseen set no indicator) + logistic regression:
    a five-fold AUC report and an approval probability per scoring request, also written as
    a headed CSV file."""
    t = reliable(ranking.stratified_folds(load_training(spark, base_dir), "request_id", "action", k, CV_SEED))
    test = load_requests(spark, base_dir).filter(F.col("split") == "test")
    cats = reliable(md.category_positions(t, ACCESS_FEATURES, null_is_category=False))
    train = reliable(md.one_hot_vectors(t, t, ACCESS_FEATURES, cats=cats).select("request_id", "action", "fold",
                                                                                 "features"))
    score = md.one_hot_vectors(t, test, ACCESS_FEATURES, cats=cats).select(F.col("request_id").alias("id"), "features")
    rows, model = md.cross_validate_logistic(train, k)
    root = out_path or scratch_path(spark, "baseline-logistic")
    publish(cv_frame(spark, rows, sample_std=True), f"{root}/cv_report")
    pred = logistic_probabilities(score, [model], ["id"]).select("id", F.col("probabilities")[0].alias("action"))
    write_predictions(pred, f"{root}/predictions", "id", "action", "id", "action")
    return read_predictions(spark, f"{root}/predictions", "id", "action")
