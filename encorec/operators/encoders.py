"""Categorical encoders over a long (id..., feature, value) form.

Encoding many columns is one grouped aggregate over the long form plus one join back, not
one job per column. Values are text so base features and pair crosses share one lookup;
fitted lookups are checkpointed, and broadcast only when their row count is within the
broadcast limit (otherwise a shuffle join, where adaptive execution splits hot values).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encorec.functions.scalar import safe_ratio, sigmoid_weight
from encorec.operators.ranking import ROWS_PER_BUCKET, hash_rank, prior_sums
from encorec.operators.relational import broadcast_if_small, unpivot_columns
from encorec.session import reliable


def long_values(df: DataFrame, id_cols: list[str], features: list[str]) -> DataFrame:
    """(id_cols..., feature, value) with values as text and nulls kept."""
    return unpivot_columns(df, id_cols, features, "feature", "value", "string")


def _materialized(df: DataFrame) -> tuple[DataFrame, int]:
    fitted = reliable(df)
    return fitted, fitted.count()


# ------------------------------------------------------------------ label-free encoders

def frequency_encode(long_rows: DataFrame) -> DataFrame:
    """Append ``freq`` = rows holding the same (feature, value) over all of ``long_rows``;
    a null value gets a null count. Counts are partial-aggregated before the shuffle."""
    counts = long_rows.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("freq"))
    counts, n = _materialized(counts)
    return long_rows.join(broadcast_if_small(counts, known_rows=n), ["feature", "value"], "left")


def random_label_encode(long_rows: DataFrame, repeats: int = 5, seed: int = 32292) -> DataFrame:
    """Append (repeat, label): for each feature and repeat, a seeded random bijection of the
    feature's distinct values (null is one value) onto 0..K-1.

    Distinct values are ranked once per (feature, repeat) with a bucketed hash rank; the
    labels of all repeats ride one join as an array and are exploded afterwards.
    """
    per_value, n = _materialized(random_labels(long_rows, repeats, seed).groupBy("feature", "__vk").agg(
        F.sort_array(F.collect_list(F.struct("repeat", "label"))).alias("__labels")))
    keyed = long_rows.withColumn("__vk", value_key(F.col("value")))
    joined = keyed.join(broadcast_if_small(per_value, known_rows=n), ["feature", "__vk"])
    return joined.select(*[c for c in long_rows.columns], F.inline("__labels")).select(
        *long_rows.columns, F.col("repeat").cast("int"), F.col("label").cast("bigint"))


def value_key(value: F.Column) -> F.Column:
    """A value as text that is never null."""
    return F.coalesce(value, F.lit("\u0000null"))


def random_labels(long_rows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """(feature, __vk, repeat, label) of all distinct values, for :func:`random_label_encode`."""
    values = long_rows.select("feature", "value").distinct()
    reps = values.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    reps = reps.withColumn("__vk", value_key(F.col("value")))
    return hash_rank(reps, ["feature", "repeat", "__vk"], seed, ["feature", "repeat"], rank_col="label").select(
        "feature", "__vk", "repeat", "label")


# ------------------------------------------------------------------ target statistics

def target_lookup(train_long: DataFrame, label: str = "action") -> DataFrame:
    """(feature, value, n, sum_label) over the training rows, null values included."""
    return train_long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("bigint").alias("sum_label"))


def target_prior(train: DataFrame, label: str = "action") -> DataFrame:
    """One row: n, sum_label and prior = mean label of the training rows."""
    return train.agg(F.count(F.lit(1)).alias("n_all"), F.sum(label).cast("bigint").alias("sum_all")).withColumn(
        "prior", safe_ratio(F.col("sum_all"), F.col("n_all")))


def _prior(train_long: DataFrame, label: str) -> float | None:
    """Mean label of the training rows, as one scalar."""
    return train_long.agg(F.avg(F.col(label).cast("double"))).first()[0]


def _blend(n: F.Column, total: F.Column, prior: F.Column, smoothing: tuple[float, float] | None) -> F.Column:
    mean = safe_ratio(total, n)
    if smoothing is None:
        enc = mean
    else:
        a = sigmoid_weight(n, *smoothing)
        enc = a * mean + (F.lit(1.0) - a) * prior
    return F.when(n > 0, enc).otherwise(prior)


def target_encode(train_long: DataFrame, apply_long: DataFrame, label: str = "action",
                  smoothing: tuple[float, float] | None = None) -> DataFrame:
    """Append ``encoded`` to ``apply_long``: the training mean label of the row's (feature,
    value), sigmoid-smoothed towards the prior when ``smoothing`` = (k, f) is given. Null and
    unseen values get the prior."""
    lookup, n = _materialized(target_lookup(train_long.filter(F.col("value").isNotNull()), label))
    # Every long row repeats its training row once per feature, so the mean over the long
    # form equals the mean over the training rows.
    joined = apply_long.join(broadcast_if_small(lookup, known_rows=n), ["feature", "value"], "left").withColumn(
        "__prior", F.lit(_prior(train_long, label)))
    enc = F.when(F.col("value").isNull(), F.col("__prior")).otherwise(
        _blend(F.coalesce(F.col("n"), F.lit(0)), F.col("sum_label"), F.col("__prior"), smoothing))
    return joined.withColumn("encoded", enc).drop("n", "sum_label", "__prior")


def oof_target_encode(train_long: DataFrame, label: str = "action", fold_col: str = "fold",
                      smoothing: tuple[float, float] | None = None) -> DataFrame:
    """Out-of-fold target encoding of training rows: a row in fold j is encoded from the other
    folds only, with those folds' own prior for null or unseen values.

    One aggregate by (feature, value, fold) serves all folds: the other folds' statistics are
    the value's totals minus its own fold's. A row never sees its own label.
    """
    by_fold = train_long.filter(F.col("value").isNotNull()).groupBy("feature", "value", fold_col).agg(
        F.count(F.lit(1)).alias("__nf"), F.sum(F.col(label)).alias("__sf"))
    per_value = Window.partitionBy("feature", "value")
    stats = by_fold.select(
        "feature", "value", fold_col,
        (F.sum("__nf").over(per_value) - F.col("__nf")).alias("__no"),
        (F.sum("__sf").over(per_value) - F.col("__sf")).alias("__so"))
    stats, n = _materialized(stats)
    # Per-fold totals are k scalars; each fold's prior is the mean label of the other folds.
    folds = {r[fold_col]: (r.n, r.s) for r in train_long.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("s")).collect()}
    n_all = sum(v[0] for v in folds.values())
    s_all = sum(v[1] or 0 for v in folds.values())
    priors = {f: ((s_all - (s or 0)) / (n_all - cnt) if n_all > cnt else None) for f, (cnt, s) in folds.items()}
    prior_of = F.create_map(*[x for f, p in priors.items() for x in (F.lit(f), F.lit(p).cast("double"))])
    joined = (train_long.join(broadcast_if_small(stats, known_rows=n), ["feature", "value", fold_col], "left")
              .withColumn("__fprior", prior_of[F.col(fold_col)]))
    enc = F.when(F.col("value").isNull(), F.col("__fprior")).otherwise(
        _blend(F.coalesce(F.col("__no"), F.lit(0)), F.col("__so"), F.col("__fprior"), smoothing))
    return joined.withColumn("encoded", enc).drop("__no", "__so", "__fprior")


def expanding_mean_encode(train_long: DataFrame, label: str = "action", position_col: str = "position",
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Ordered target statistic: each training row gets the mean label of the rows with the
    same (feature, value) at earlier positions; no earlier row, or a null value, gives the
    prior of all training rows.

    Running sums are computed per (feature, value, position bucket) and stitched with
    bucket offsets, so a value holding most rows is still spread over many tasks.
    """
    prior = F.lit(_prior(train_long, label))
    known = train_long.filter(F.col("value").isNotNull()).withColumn("__y", F.col(label).cast("double"))
    sums = prior_sums(known, ["feature", "value"], F.floor(F.col(position_col) / F.lit(rows_per_bucket)),
                      [position_col], ["__y"], count_col="__pc", prefix="__p")
    sums = sums.withColumn("encoded", F.when(F.col("__pc") > 0, F.col("__p__y") / F.col("__pc")).otherwise(prior))
    nulls = train_long.filter(F.col("value").isNull()).withColumn("encoded", prior)
    cols = train_long.columns + ["encoded"]
    return sums.select(*cols).unionByName(nulls.select(*cols))


def seeded_positions(df: DataFrame, key: str, seed: int | str, position_col: str = "position") -> DataFrame:
    """A seeded random 0-based position for every row (see :func:`hash_rank`)."""
    return hash_rank(df, [key], seed, rank_col=position_col)



# ------------------------------------------------------------------ encoders supplied by the caller

# Fitted on labelled long rows (feature, value, label), an encoder gives a function that appends
# ``encoded`` to long rows that carry no label.
Encoder = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


def target_mean(smoothing: tuple[float, float] | None = None, label: str = "action") -> Encoder:
    """:func:`target_encode` as an encoder."""
    return lambda train: lambda rows: target_encode(train, rows, label, smoothing)


def log_odds(train: DataFrame, label: str = "action") -> Callable[[DataFrame], DataFrame]:
    """ln((a + 1) / (d + 1)) of the a approved and d denied rows with a value; both are 0 for null or unseen ones."""
    odds = reliable(target_lookup(train.filter(F.col("value").isNotNull()), label).select(
        "feature", "value", F.log((F.col("sum_label") + 1) / (F.col("n") - F.col("sum_label") + 1)).alias("encoded")))
    return lambda rows: rows.join(broadcast_if_small(odds), ["feature", "value"], "left").withColumn(
        "encoded", F.coalesce("encoded", F.lit(0.0)))


def encode_out_of_fold(train_long: DataFrame, encoder: Encoder, label: str = "action",
                       fold_col: str = "fold") -> DataFrame:
    """Encode every fold with an encoder fitted on the other folds only.

    The encoder sees the feature, value and label of the other folds' rows, and never the label or the
    fold of a row that it encodes.
    """
    folds = sorted(r[0] for r in train_long.select(fold_col).distinct().collect())
    out = None
    for j in folds:
        own = train_long.filter(F.col(fold_col) == j).drop(label, fold_col)
        fitted = encoder(train_long.filter(F.col(fold_col) != j).select("feature", "value", label))
        part = fitted(own).withColumn(fold_col, F.lit(j))
        out = part if out is None else out.unionByName(part)
    return out


def encode_together(rows: DataFrame, keys: list[str], function: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(keys..., feature, encoded) as ``function`` returns it for all ``rows``, in any order.

    ``function`` must give each row that it got exactly one value per feature; otherwise an error is raised.
    """
    encoded = reliable(function(rows).select(*keys, "feature", F.col("encoded").cast("double")))
    per_row = encoded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("feature").alias("features"))
    width = encoded.select("feature").distinct().count()
    odd = per_row.filter((F.col("n") != width) | (F.col("features") != width)).count()
    if odd or per_row.join(rows.select(*keys), keys, "full_outer").count() != rows.count() or per_row.count() != rows.count():
        raise ValueError("the function must return one value per row and feature")
    return encoded
