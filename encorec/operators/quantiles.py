"""Exact quantiles of very long columns, found by narrowing down where the wanted ranks lie.

A sketch splits a column's range at about equal shares of its rows, the rows below the part that holds
the wanted rank are counted, and only the rows inside it are looked at again. Once few enough are left
their distinct values are sorted. So no task holds or sorts a whole column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one column that may be sorted by one task.
SORTED_ROWS = 1_000_000
_PARTS = 64
QUARTILES = [0.25, 0.5, 0.75]


@dataclass
class _Search:
    """Where the rows of ranks ``first`` and ``last`` (from 0) of one group lie."""

    group: int
    position: float
    low: float
    high: float
    below: int
    inside: int
    slack: int = 1
    stuck: bool = False

    @property
    def first(self) -> int:
        return math.floor(self.position)

    @property
    def last(self) -> int:
        return math.ceil(self.position)


def exact_quantiles(rows: DataFrame, value: str, qs: list[float] = QUARTILES, by: list[str] | None = None,
                    sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """(``by``..., q): linearly interpolated quantiles ``qs`` of the non-null values of each group.

    The groups must be few, like the columns or labels of a table. A group without values gives no row.
    A null in ``by`` is a group of its own.
    """
    by = by or []
    spark, names = rows.sparkSession, [f"__by{i}" for i in range(len(by))]
    x = rows.select(*[F.col(c).alias(n) for c, n in zip(by, names)], F.col(value).cast("double").alias("x")).filter("x IS NOT NULL")
    found = x.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()
    groups = [tuple(r[n] for n in names) for r in found if r.n]
    searches = [_Search(g, q * (r.n - 1), r.low, r.high, 0, r.n) for g, r in enumerate(r for r in found if r.n) for q in qs]
    key_fields = [T.StructField(n, x.schema[n].dataType) for n in names]

    def inside(brackets: list[tuple], extra: str = "") -> DataFrame:
        """The rows that lie in each (bracket, group, low, high, ...)."""
        schema = T.StructType([T.StructField("bracket", T.IntegerType()), *key_fields,
                               *T.StructType.fromDDL("low double, high double" + extra).fields])
        table = spark.createDataFrame([(b[0], *groups[b[1]], *b[2:]) for b in brackets], schema)
        table = table.withColumnsRenamed({n: f"{n}_" for n in names})
        same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
        return x.join(F.broadcast(table), [*same, F.col("x").between(F.col("low"), F.col("high"))])

    while wide := [s for s in searches if s.inside > sorted_rows and s.low < s.high and not s.stuck]:
        shares = [i / _PARTS for i in range(_PARTS + 1)]
        cuts = {r.bracket: r.cuts for r in inside([(i, s.group, s.low, s.high) for i, s in enumerate(wide)])
                .groupBy("bracket").agg(F.percentile_approx("x", shares, 20 * _PARTS).alias("cuts")).collect()}
        parts = []
        for i, s in enumerate(wide):
            a = math.floor((s.first - s.below) / s.inside * _PARTS) - s.slack
            b = math.ceil((s.last + 1 - s.below) / s.inside * _PARTS) + s.slack
            parts.append((i, s.group, s.low, s.high, s.low if a <= 0 else cuts[i][a], s.high if b >= _PARTS else cuts[i][b]))
        counts = inside(parts, ", a double, b double").groupBy("bracket").agg(
            F.count_if(F.col("x") < F.col("a")).alias("less"), F.count_if(F.col("x").between(F.col("a"), F.col("b"))).alias("held"))
        for r in counts.collect():
            s, (*_, a, b) = wide[r.bracket], parts[r.bracket]
            if s.below + r.less <= s.first and s.last < s.below + r.less + r.held:
                s.stuck = (a, b) == (s.low, s.high)
                s.low, s.high, s.below, s.inside = a, b, s.below + r.less, r.held
            else:
                s.slack *= 2

    # Quantiles that are sought in the same rows share one sort of their distinct values.
    brackets = sorted({(s.group, s.low, s.high, s.below) for s in searches})
    wanted = sorted({(brackets.index((s.group, s.low, s.high, s.below)), rank) for s in searches for rank in (s.first, s.last)})
    values = {}
    if wanted:
        counted = inside([(i, *b) for i, b in enumerate(brackets)], ", below long").groupBy("bracket", "below", "x").count()
        upto = F.sum("count").over(Window.partitionBy("bracket").orderBy("x")) + F.col("below")
        ranks = F.broadcast(spark.createDataFrame(wanted, "bracket int, rank long"))
        at = counted.withColumn("upto", upto).join(ranks, "bracket")
        values = {(r.bracket, r["rank"]): r.x for r in
                  at.filter((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("count"))).collect()}
    out = {}
    for s in searches:
        b = brackets.index((s.group, s.low, s.high, s.below))
        low, high = values[b, s.first], values[b, s.last]
        # Weights in this form give equal neighbours back unchanged.
        exact = low if low == high else (s.last - s.position) * low + (s.position - s.first) * high
        out.setdefault(s.group, []).append(exact)
    schema = T.StructType([*[T.StructField(c, f.dataType) for c, f in zip(by, key_fields)],
                           T.StructField("q", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame([(*groups[g], q) for g, q in out.items()], schema)
