"""Preparation of the access-request tables: training rows, stacking and pair crosses."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encorec.sources.tables import ACCESS_COLUMNS, ACCESS_FEATURES


def one_row_per_request(train: DataFrame, key: str = "request_id") -> DataFrame:
    """Collapse repeated deliveries: rows sharing a request id are identical copies."""
    return train.dropDuplicates([key])


def training_rows(train: DataFrame, label: str = "action", key: str = "request_id") -> DataFrame:
    """One row per request with a known label."""
    return one_row_per_request(train, key).filter(F.col(label).isNotNull())


def stack_requests(train: DataFrame, test: DataFrame, test_key: str = "id", key: str = "request_id",
                   label: str = "action", columns: list[str] = ACCESS_COLUMNS) -> DataFrame:
    """Training and scoring requests in one table tagged by ``split`` ('train' / 'test').

    Encoders fitted over both splits group this table once; filtering on ``split`` gives each
    input back.
    """
    tr = train.select(F.col(key), F.lit("train").alias("split"), F.col(label).cast("int").alias(label), *columns)
    te = test.select(F.col(test_key).alias(key), F.lit("test").alias("split"), F.lit(None).cast("int").alias(label),
                     *columns)
    return tr.unionByName(te)


def cross_pairs(features: list[str] = ACCESS_FEATURES) -> list[tuple[str, str]]:
    """Unordered feature pairs in feature order: (f_i, f_j) for i < j."""
    return list(combinations(features, 2))


def cross_value(a: str, b: str, sep: str = "_"):
    """Text of v_a + sep + text of v_b, null written as 'nan'."""
    return F.concat(F.coalesce(F.col(a).cast("string"), F.lit("nan")), F.lit(sep),
                    F.coalesce(F.col(b).cast("string"), F.lit("nan")))


def with_crosses(df: DataFrame, features: list[str] = ACCESS_FEATURES, sep: str = "_") -> DataFrame:
    """Append one string column per unordered feature pair, named ``f_i + sep + f_j``.

    All crosses are added in one projection, which stays inside one codegen stage.
    """
    extra = [cross_value(a, b, sep).alias(f"{a}{sep}{b}") for a, b in cross_pairs(features)]
    return df.select("*", *extra)


def crossed_columns(features: list[str] = ACCESS_FEATURES, sep: str = "_") -> list[str]:
    return list(features) + [f"{a}{sep}{b}" for a, b in cross_pairs(features)]


def as_text_columns(df: DataFrame, features: list[str] = ACCESS_FEATURES, sep: str = "_",
                    null_base_as_nan: bool = True) -> DataFrame:
    """Base features as text (null as 'nan' when asked) plus the 28 crosses, other columns kept."""
    base = [
        (F.coalesce(F.col(c).cast("string"), F.lit("nan")) if null_base_as_nan else F.col(c).cast("string")).alias(c)
        for c in features
    ]
    others = [c for c in df.columns if c not in features]
    extra = [cross_value(a, b, sep).alias(f"{a}{sep}{b}") for a, b in cross_pairs(features)]
    return df.select(*others, *base, *extra)
