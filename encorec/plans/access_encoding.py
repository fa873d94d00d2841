"""Encoding jobs over the access-request tables.

Training rows T are the distinct requests of access_train with a known label; encoders
that need no label are fitted over training and scoring requests together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encorec.operators import encoders as enc
from encorec.operators import ranking
from encorec.operators import svd
from encorec.operators.evaluation import roc_auc as auc_op
from encorec.operators.profiling import distinct_counts
from encorec.operators.relational import broadcast_if_small, unpivot_columns
from encorec.operators.requests import (as_text_columns, cross_pairs, crossed_columns, one_row_per_request,
                                        stack_requests, training_rows)
from encorec.session import reliable
from encorec.sources import publish, read_published, read_table
from encorec.sources.tables import ACCESS_FEATURES

FOLD_SEED = 545167
LABEL_SEED = 32292
SHUFFLE_SEED = 5451
HOLDOUT_SEED = 1
SMOOTHING = (3.0, 1.5)


def load_requests(spark: SparkSession, base_dir: str, labelled_only: bool = False) -> DataFrame:
    """Training (one row per request) and scoring requests stacked with a split tag."""
    train = read_table(spark, base_dir, "access_train")
    train = training_rows(train) if labelled_only else one_row_per_request(train)
    return stack_requests(train, read_table(spark, base_dir, "access_test"))


def load_training(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_rows(read_table(spark, base_dir, "access_train"))


# ------------------------------------------------------------------ stacking and orders

def train_test_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and scoring requests in one table tagged 'train' / 'test'."""
    return load_requests(spark, base_dir)


TRAIN_TEST_STACK_SQL = """
SELECT request_id, 'train' AS split, action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname,
       role_title, role_family_desc, role_family, role_code
FROM (SELECT DISTINCT ON (request_id) * FROM access_train)
UNION ALL
SELECT id, 'test', CAST(NULL AS INTEGER), resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname,
       role_title, role_family_desc, role_family, role_code FROM access_test
"""


def seeded_shuffle(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """A seeded random 0..n-1 position for every training request."""
    train = one_row_per_request(read_table(spark, base_dir, "access_train")).select("request_id")
    return ranking.hash_rank(train, ["request_id"], seed)


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Five folds of the labelled requests with equal approval shares."""
    t = load_training(spark, base_dir).select("request_id", "action")
    return ranking.stratified_folds(t, "request_id", "action", k, seed)


def holdout_split(spark: SparkSession, base_dir: str, share: float = 0.25, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Seeded unstratified split flagging ceil(share * n) labelled requests for validation."""
    t = load_training(spark, base_dir).select("request_id")
    return ranking.holdout_split(t, "request_id", share, seed)


# ------------------------------------------------------------------ label-free encoders

def random_label_encode(spark: SparkSession, base_dir: str, repeats: int = 5, seed: int = LABEL_SEED) -> DataFrame:
    """Seeded random relabelings 0..K-1 of each feature, fitted over both splits."""
    long = enc.long_values(load_requests(spark, base_dir), ["request_id", "split"], ACCESS_FEATURES)
    return enc.random_label_encode(long, repeats, seed).select("request_id", "split", "feature", "repeat", "label")


def frequency_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature value replaced by its row count over both splits (null keeps null)."""
    long = enc.long_values(load_requests(spark, base_dir), ["request_id", "split"], ACCESS_FEATURES)
    return enc.frequency_encode(long).select("request_id", "split", "feature", F.col("freq").cast("bigint"))


_STACK = ("(SELECT request_id, 'train' AS split, * EXCLUDE (request_id, action) FROM "
          "(SELECT DISTINCT ON (request_id) * FROM access_train) "
          "UNION ALL SELECT id, 'test', * EXCLUDE (id) FROM access_test)")
_LONG = ("(SELECT request_id, split, feature, value FROM " + _STACK +
         " UNPIVOT INCLUDE NULLS (value FOR feature IN (" + ", ".join(ACCESS_FEATURES) + ")))")

FREQUENCY_ENCODE_SQL = f"""
WITH l AS {_LONG}
SELECT request_id, split, feature,
       CASE WHEN value IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY feature, value) END AS freq
FROM l
"""


def one_hot_indices(long_all: DataFrame, long_train: DataFrame, features: list[str] = ACCESS_FEATURES) -> DataFrame:
    """Append (index, width): categories are the distinct training values of each feature,
    ascending with null last, laid out feature after feature; values never seen in training
    rows give no row. Category ranks run over distinct values only."""
    cats = long_train.select("feature", "value").distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_last())
    cats = cats.withColumn("__pos", F.row_number().over(w) - 1)
    cats = reliable(cats)
    sizes = {r.feature: r.n for r in cats.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for f in features:
        offsets.append((f, total))
        total += sizes.get(f, 0)
    off = long_all.sparkSession.createDataFrame(offsets, "feature string, __off long")
    cats = cats.join(F.broadcast(off), "feature").select(
        "feature", F.col("value").alias("__cv"), (F.col("__off") + F.col("__pos")).alias("index"))
    n = cats.count()
    joined = long_all.join(broadcast_if_small(cats, known_rows=n),
                           (long_all["feature"] == cats["feature"]) & long_all["value"].eqNullSafe(cats["__cv"]))
    return joined.select(*[long_all[c] for c in long_all.columns], F.col("index").cast("bigint"),
                         F.lit(total).cast("bigint").alias("width"))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse one-hot indices with categories from training rows; unseen values set none."""
    both = load_requests(spark, base_dir)
    long_all = unpivot_columns(both, ["request_id", "split"], ACCESS_FEATURES, "feature", "value", "bigint")
    long_train = long_all.filter(F.col("split") == "train")
    return one_hot_indices(long_all, long_train).select("request_id", "split", "feature", "index", "width")


_FEATURE_ORDER = "CASE feature " + " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(ACCESS_FEATURES)) + " END"

ONE_HOT_ENCODE_SQL = f"""
WITH l AS {_LONG},
cats AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS pos
  FROM (SELECT DISTINCT feature, value FROM l WHERE split = 'train')
),
sizes AS (SELECT feature, count(*) AS n, {_FEATURE_ORDER} AS ord FROM cats GROUP BY feature),
offs AS (SELECT feature, coalesce(sum(n) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM sizes)
SELECT l.request_id, l.split, l.feature, CAST(offs.off + cats.pos AS BIGINT) AS index,
       (SELECT sum(n) FROM sizes)::BIGINT AS width
FROM l JOIN cats ON l.feature = cats.feature AND l.value IS NOT DISTINCT FROM cats.value
JOIN offs ON offs.feature = l.feature
"""


def pair_crosses(spark: SparkSession, base_dir: str, sep: str = "_") -> DataFrame:
    """The 28 crossed values v_i + sep + v_j (null written 'nan') of every request."""
    both = load_requests(spark, base_dir)
    wide = as_text_columns(both.select("request_id", "split", *ACCESS_FEATURES), sep=sep)
    names = [f"{a}{sep}{b}" for a, b in cross_pairs()]
    return unpivot_columns(wide, ["request_id", "split"], names, "cross", "value")


PAIR_CROSSES_SQL = "\nUNION ALL\n".join(
    f"SELECT request_id, split, '{a}_{b}' AS cross, coalesce(CAST({a} AS VARCHAR), 'nan') || '_' || "
    f"coalesce(CAST({b} AS VARCHAR), 'nan') AS value FROM {_STACK}" for a, b in cross_pairs()
)


# ------------------------------------------------------------------ target encoders

def _target_long(spark: SparkSession, base_dir: str):
    both = load_requests(spark, base_dir, labelled_only=True)
    long = enc.long_values(both, ["request_id", "split", "action"], ACCESS_FEATURES)
    return long, long.filter(F.col("split") == "train")


def target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean approval of each feature value over training rows; null or unseen get the prior."""
    long, train = _target_long(spark, base_dir)
    return enc.target_encode(train, long).select("request_id", "split", "feature", "encoded")


def smoothed_target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sigmoid-smoothed (k=3, f=1.5) blend of each value's approval rate with the prior."""
    long, train = _target_long(spark, base_dir)
    return enc.target_encode(train, long, smoothing=SMOOTHING).select("request_id", "split", "feature", "encoded")


_TLONG = ("(SELECT request_id, split, action, feature, value FROM "
          "(SELECT request_id, 'train' AS split, * EXCLUDE (request_id) FROM "
          "(SELECT DISTINCT ON (request_id) * FROM access_train WHERE action IS NOT NULL) "
          "UNION ALL SELECT id, 'test', NULL::INTEGER, * EXCLUDE (id) FROM access_test) "
          "UNPIVOT INCLUDE NULLS (value FOR feature IN (" + ", ".join(ACCESS_FEATURES) + ")))")


def _target_sql(smoothed: bool) -> str:
    if smoothed:
        value = ("(1 / (1 + exp(-(s.n - 3) / 1.5))) * s.m + (1 - 1 / (1 + exp(-(s.n - 3) / 1.5))) * p.prior")
    else:
        value = "s.m"
    return f"""
WITH l AS {_TLONG},
p AS (SELECT avg(action) AS prior FROM l WHERE split = 'train'),
s AS (SELECT feature, value, count(*) AS n, avg(action) AS m FROM l WHERE split = 'train' AND value IS NOT NULL
      GROUP BY feature, value)
SELECT l.request_id, l.split, l.feature, CASE WHEN s.n IS NULL THEN p.prior ELSE {value} END AS encoded
FROM l CROSS JOIN p LEFT JOIN s ON l.feature = s.feature AND l.value = s.value
"""


TARGET_ENCODE_SQL = _target_sql(False)
SMOOTHED_TARGET_ENCODE_SQL = _target_sql(True)


def _placed_long(placed: DataFrame, place_col: str) -> DataFrame:
    """Long training rows with the fold or position that ``placed`` requests have been given.

    Requests are placed before their features become rows, so that no table of all places is joined back.
    """
    rows = reliable(placed.filter(F.col("request_id").isNotNull()))
    return enc.long_values(rows.withColumn("split", F.lit("train")), ["request_id", "split", "action", place_col],
                           ACCESS_FEATURES)


def oof_target_encode(spark: SparkSession, base_dir: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Out-of-fold target means for training rows (five stratified folds); scoring rows use
    the fit on all training rows."""
    long, train = _target_long(spark, base_dir)
    t = load_training(spark, base_dir).select("request_id", "action", *ACCESS_FEATURES)
    folded = _placed_long(ranking.stratified_folds(t, "request_id", "action", k, seed), "fold")
    oof = enc.oof_target_encode(folded).select("request_id", "split", "fold", "feature", "encoded")
    test = long.filter(F.col("split") == "test")
    scored = enc.target_encode(train, test).select("request_id", "split", F.lit(None).cast("int").alias("fold"),
                                                   "feature", "encoded")
    return oof.unionByName(scored)


def expanding_mean_encode(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Ordered target statistic over a seeded random order of training rows; scoring rows
    get the plain target mean."""
    long, train = _target_long(spark, base_dir)
    t = load_training(spark, base_dir).select("request_id", "action", *ACCESS_FEATURES)
    exp = enc.expanding_mean_encode(_placed_long(enc.seeded_positions(t, "request_id", seed), "position")).select("request_id", "split", "position", "feature", "encoded")
    test = long.filter(F.col("split") == "test")
    scored = enc.target_encode(train, test).select("request_id", "split", F.lit(None).cast("bigint").alias("position"),
                                                   "feature", "encoded")
    return exp.unionByName(scored)


# ------------------------------------------------------------------ encoders supplied by the caller

def oof_custom_encode(spark: SparkSession, base_dir: str, encoder: enc.Encoder = enc.log_odds, k: int = 5,
                      seed: int = FOLD_SEED) -> DataFrame:
    """Training rows encoded out of fold, scoring rows by a fit on all training rows, with any encoder."""
    long, train = _target_long(spark, base_dir)
    t = load_training(spark, base_dir).select("request_id", "action")
    folds = ranking.stratified_folds(t, "request_id", "action", k, seed).select("request_id", "fold")
    oof = enc.encode_out_of_fold(reliable(train.join(folds, "request_id")), encoder)
    test = encoder(train.select("feature", "value", "action"))(long.filter(F.col("split") == "test").drop("action"))
    columns = ["request_id", "split", "fold", "feature", "encoded"]
    return oof.select(*columns).unionByName(test.withColumn("fold", F.lit(None).cast("int")).select(*columns))


def resources_per_value(rows: DataFrame) -> DataFrame:
    """The number of distinct resources among the rows that hold a feature value; null for a null value."""
    long = unpivot_columns(rows.withColumn("__r", F.col("resource")), ["split", "request_id", "__r"], ACCESS_FEATURES)
    counts = long.filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count_distinct("__r").alias("encoded"))
    # A value can hold most rows. A hash join keeps only the counts in memory, where a sort would need all its rows.
    return long.join(counts.hint("shuffle_hash"), ["feature", "value"], "left").select(
        "split", "request_id", "feature", "encoded")


def joint_custom_encode(spark: SparkSession, base_dir: str,
                        function: Callable[[DataFrame], DataFrame] = resources_per_value) -> DataFrame:
    """Training and scoring requests encoded together by any function that reads no labels.

    ``function`` gets split, request_id and the features of all rows and returns split, request_id,
    feature and encoded.
    """
    rows = load_requests(spark, base_dir).select("split", "request_id", *ACCESS_FEATURES)
    return enc.encode_together(rows, ["split", "request_id"], function).select("request_id", "split", "feature", "encoded")


# ------------------------------------------------------------------ column screening

def access_column_screening(spark: SparkSession, base_dir: str, out_path: str | None = None, k: int = 5,
                            seed: int = FOLD_SEED) -> DataFrame:
    """The 36 base and crossed columns ranked by how well their approval rates predict unseen rows.

    Each row is scored by its value's approval rate in the other folds. One job gives the AUC of every
    column and fold; a fold without both classes doesn't count. The folds are saved under ``out_path``.
    """
    from encorec.session import scratch_path

    folded = ranking.stratified_folds(load_training(spark, base_dir), "request_id", "action", k, seed)
    folded = reliable(folded.select("request_id", "action", "fold", *ACCESS_FEATURES))
    publish(folded.select("request_id", "fold"), f"{out_path or scratch_path(spark, 'column-screening')}/folds")
    columns = crossed_columns()
    wide = as_text_columns(folded, null_base_as_nan=False)
    scored = enc.oof_target_encode(enc.long_values(wide, ["action", "fold"], columns))
    aucs = auc_op(scored, "encoded", "action", by=["feature", "fold"])
    report = distinct_counts(wide, columns).join(aucs.groupBy(F.col("feature").alias("column_name")).agg(
        F.avg("auc").alias("valid_auc"), F.stddev_pop("auc").alias("valid_auc_std")), "column_name", "left")
    order = Window.orderBy(F.col("valid_auc").desc_nulls_last(), "column_name")  # one row per column
    return report.select(F.row_number().over(order).cast("int").alias("rank"), "column_name",
                         F.col("n_distinct").alias("n_values"), "valid_auc", "valid_auc_std")


# ------------------------------------------------------------------ saved lookup and AUC

LOOKUP_FEATURES = crossed_columns()


def fit_target_lookup(train: DataFrame) -> DataFrame:
    """Count and label sum per (feature, value) for the eight features and 28 crosses, plus a
    '__prior__' row with the totals. Base values are text with null kept; crosses write
    null as 'nan'."""
    wide = as_text_columns(train.select("request_id", "action", *ACCESS_FEATURES), null_base_as_nan=False)
    long = unpivot_columns(wide, ["action"], LOOKUP_FEATURES, "feature", "value")
    stats = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("action").cast("bigint").alias("sum_action"))
    prior = train.agg(F.lit("__prior__").alias("feature"), F.lit(None).cast("string").alias("value"),
                      F.count(F.lit(1)).alias("n"), F.sum("action").cast("bigint").alias("sum_action"))
    out = stats.unionByName(prior)
    return out.withColumn("mean", F.col("sum_action") / F.col("n"))


def save_target_lookup(lookup: DataFrame, path: str) -> str:
    return publish(lookup, path)


def load_target_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_published(spark, path)


def target_encoder_lookup(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the target-encoder lookup on training rows, save it as a table and read it back."""
    from encorec.session import scratch_path
    lookup = fit_target_lookup(load_training(spark, base_dir))
    path = out_path or scratch_path(spark, "target-lookup")
    save_target_lookup(lookup, path)
    return load_target_lookup(spark, path)


def _lookup_sql() -> str:
    parts = []
    for c in LOOKUP_FEATURES:
        if c in ACCESS_FEATURES:
            v = f"CAST({c} AS VARCHAR)"
        else:
            a, b = next((a, b) for a, b in cross_pairs() if f"{a}_{b}" == c)
            v = f"coalesce(CAST({a} AS VARCHAR), 'nan') || '_' || coalesce(CAST({b} AS VARCHAR), 'nan')"
        parts.append(f"SELECT '{c}' AS feature, {v} AS value, count(*) AS n, sum(action)::BIGINT AS sum_action, "
                     f"sum(action) / count(*) AS mean FROM t GROUP BY 2")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH t AS (SELECT DISTINCT ON (request_id) * FROM access_train WHERE action IS NOT NULL)\n{body}\n"
            "UNION ALL SELECT '__prior__', NULL, count(*), sum(action)::BIGINT, sum(action) / count(*) FROM t")


TARGET_ENCODER_LOOKUP_SQL = _lookup_sql()


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the resource target mean as a score of the approval label on training rows."""
    long, train = _target_long(spark, base_dir)
    res = train.filter(F.col("feature") == "resource")
    scored = enc.target_encode(train.filter(F.col("feature") == "resource"), res)
    return auc_op(scored, "encoded", "action")


ROC_AUC_SQL = f"""
WITH l AS {_TLONG},
p AS (SELECT avg(action) AS prior FROM l WHERE split = 'train'),
s AS (SELECT value, avg(action) AS m FROM l WHERE split = 'train' AND feature = 'resource' AND value IS NOT NULL
      GROUP BY value),
sc AS (SELECT l.action AS y, coalesce(s.m, p.prior) AS score FROM l CROSS JOIN p LEFT JOIN s ON l.value = s.value
       WHERE l.split = 'train' AND l.feature = 'resource'),
g AS (SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM sc GROUP BY score),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM c
"""


# ------------------------------------------------------------------ singular-vector scores

SVD_PAIR = ("resource", "role_deptname")


def svd_pair_encode(spark: SparkSession, base_dir: str, col1: str = SVD_PAIR[0], col2: str = SVD_PAIR[1]) -> DataFrame:
    """Score of each request's col1 value by the top singular direction of its TF-IDF
    weighted co-occurrence with col2, over training and scoring requests together."""
    both = load_requests(spark, base_dir)
    scores = svd.pair_scores(both, [(col1, col2)])
    return svd.join_scores(both, ["request_id", "split"], [(col1, col2)], scores).select(
        "request_id", "split", "score")


def ordered_pairs(features: list[str] = ACCESS_FEATURES) -> list[tuple[str, str]]:
    return [(a, b) for a in features for b in features if a != b]


def svd_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Singular-direction scores for all 56 ordered feature pairs, joined to every request."""
    both = load_requests(spark, base_dir)
    pairs = ordered_pairs()
    scores = svd.pair_scores(both, pairs)
    return svd.join_scores(both, ["request_id", "split"], pairs, scores)


# ------------------------------------------------------------------ ingest

REQUIRED_FEATURES = ["resource", "role_rollup_1", "role_rollup_2", "role_deptname", "role_family", "role_code"]


def validate_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of raw access requests.

    A row is valid when request_id is present, action is 0 or 1 and the required features are
    present. Identical repeated rows count once; a request id whose rows differ is
    quarantined with all its rows. The conflict check groups distinct rows by request id.
    """
    cols = raw.columns
    rows = raw.distinct()
    copies = rows.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("__versions"))
    tagged = rows.join(copies, "request_id", "left")
    reason = (F.when(F.col("request_id").isNull(), F.lit("missing request_id"))
              .when(F.col("__versions") > 1, F.lit("conflicting copies"))
              .when(F.col("action").isNull() | ~F.col("action").isin(0, 1), F.lit("invalid action")))
    for c in REQUIRED_FEATURES:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing {c}"))
    tagged = tagged.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).select(*cols)
    bad = tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    # Quarantine every delivered row, repeats included, so the counts add up to the input.
    quarantine = raw.join(bad.select("request_id", "reason").distinct(), "request_id", "left_semi").join(
        bad.select(*[F.col(c).alias(f"__q_{c}") for c in cols], "reason"),
        [raw[c].eqNullSafe(F.col(f"__q_{c}")) for c in cols]).select(*[raw[c] for c in cols], "reason")
    missing_id = raw.filter(F.col("request_id").isNull()).withColumn("reason", F.lit("missing request_id"))
    return clean, quarantine.unionByName(missing_id)


def access_ingest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read access_train with its declared schema, validate it, write the clean one-row-per-
    request table and the quarantine as committed versions, and return the clean table."""
    from encorec.session import scratch_path
    clean, quarantine = validate_requests(read_table(spark, base_dir, "access_train"))
    root = out_path or scratch_path(spark, "access-ingest")
    publish(quarantine, f"{root}/quarantine")
    publish(clean, f"{root}/clean")
    return read_published(spark, f"{root}/clean")


ACCESS_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM access_train),
v AS (SELECT request_id, count(*) AS n FROM d WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT d.* FROM d JOIN v USING (request_id)
WHERE v.n = 1 AND d.action IN (0, 1) AND resource IS NOT NULL AND role_rollup_1 IS NOT NULL
  AND role_rollup_2 IS NOT NULL AND role_deptname IS NOT NULL AND role_family IS NOT NULL AND role_code IS NOT NULL
"""
