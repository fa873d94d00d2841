"""Arithmetic helpers used by encoders and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid_weight(n: Column, k: float, f: float) -> Column:
    """Weight of a value's own mean in smoothed target encoding: 1 / (1 + exp(-(n - k) / f))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n.cast("double") - F.lit(k)) / F.lit(f)))


def weighted_rating(v: Column, r: Column, m: Column, c: Column) -> Column:
    """Bayesian weighted rating v/(v+m)*R + m/(v+m)*C; null when v + m is zero."""
    denom = v.cast("double") + m
    return F.try_divide(v.cast("double"), denom) * r + F.try_divide(m, denom) * c


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
