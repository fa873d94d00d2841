"""Mix sources to target weights: rake token weights to several marginals, then sample documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encorec.session import reliable


def token_count(text: Column) -> Column:
    """Runs of characters other than white space; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """Target shares in proportion to each value's tokens to the power ``exponent``; below 1 lifts small values."""
    held = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("lifted"))
    total = held.agg(F.sum("lifted")).first()[0] or 1.0
    return held.select(margin, (F.col("lifted") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float | None = None, tolerance: float = 5e-3,
         most_rounds: int = 20, small: float = 0.01) -> DataFrame:
    """Fit a token weight to every cell so that each margin gets its target share.

    ``cells`` holds one row per combination of margin values with its ``tokens``; ``targets``
    maps a margin to a table of its values and ``share``. The weights start at ``keep`` of the
    tokens and are scaled to one margin after the other; no cell gets more than it holds, so
    weight over tokens is a probability. Without ``keep``, the weights add up to the most at
    which the cells that need more than they hold have at most ``small`` of the weight. Those cells are
    taken whole, so that a few tiny ones don't hold back the rest. Rounds end when no share moves by more than
    ``tolerance`` of itself, or after ``most_rounds`` where the targets cannot all be met.
    """
    start_share = 1.0 if keep is None else float(keep)
    most = F.lit(float("inf")) if keep is None else F.col("tokens").cast("double")
    budget = start_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = cells.withColumn("weight", F.col("tokens") * F.lit(start_share))
    for _ in range(most_rounds):
        start = fitted.withColumn("before", F.col("weight"))
        for margin, shares in targets.items():
            factor = (start.groupBy(margin).agg(F.sum("weight").alias("now")).join(shares, margin)
                      .select(F.col(margin).alias("_value"), (F.col("share") * budget / F.col("now")).alias("_factor")))
            start = (start.join(factor, F.col(margin) == F.col("_value"))
                     .withColumn("weight", F.least(F.col("weight") * F.col("_factor"), most))
                     .drop("_value", "_factor"))
        fitted = reliable(start)
        moved = fitted.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0]
        fitted = fitted.drop("before")
        if moved is None or moved <= tolerance:
            break
    if keep is None:
        fitted = fitted.withColumn("weight", F.least(F.col("weight") * F.lit(most_scale(fitted, small)),
                                                     F.col("tokens").cast("double")))
    return fitted


def most_scale(fitted: DataFrame, small: float) -> float:
    """The largest scale, up to 1, at which the cells that need more than they hold have at most ``small`` of the weight."""
    enough = F.col("tokens") / F.col("weight")
    low, total = fitted.agg(F.min(enough), F.sum("weight")).first()
    if low is None or low >= 1:
        return 1.0
    high = 1.0
    for _ in range(2):
        steps = np.geomspace(low, high, 64).tolist()
        lacking = fitted.agg(*[F.sum(F.when(enough < s, F.col("weight"))).alias(f"s{k}") for k, s in enumerate(steps)]).first()
        k = max(k for k, weight in enumerate(lacking) if (weight or 0) <= small * total)
        low, high = steps[k], steps[min(k + 1, len(steps) - 1)]
    return min(1.0, fitted.filter(enough >= low).agg(F.min(enough)).first()[0] or 1.0)


def mix_documents(docs: DataFrame, margins: dict[str, Column], exponents: dict[str, float],
                  keep: float | None = None, seed: int = 7) -> DataFrame:
    """Add to every document its token count, sampling probability and whether it is sampled.

    ``margins`` names the marginals and how to read each from a document; a null value is a
    value of its own, written ``unknown``. Targets are the tokens at hand to the power given in
    ``exponents`` (1, no change, where a margin has none). As many tokens are sampled as the targets
    allow, or about ``keep`` of them where a smaller budget is wanted. The draw is a hash of doc_id
    and text, so it repeats; rows repeated whole are drawn together. Documents without tokens carry
    no weight and get the share of all tokens that is sampled as their probability. New columns: the margins as ``mix_<name>``,
    ``mix_tokens``, ``mix_probability``, ``mix_sampled``; they replace columns of those names.
    """
    keys = [f"mix_{name}" for name in margins]
    counted = docs.withColumns({k: F.coalesce(m.cast("string"), F.lit("unknown")) for k, m in zip(keys, margins.values())}
                               | {"mix_tokens": token_count(F.col("text"))})
    cells = reliable(counted.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens")).filter("tokens > 0"))
    shares = {k: reliable(tempered_shares(cells, k, exponents.get(name, 1.0))) for k, name in zip(keys, margins)}
    fitted = rake(cells, shares, keep)
    if keep is None:
        keep = fitted.agg(F.sum("weight") / F.sum("tokens")).first()[0] or 1.0
    chance = fitted.select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("weight") / F.col("tokens")).alias("_p"))
    same = [counted[k] == chance[f"_{k}"] for k in keys]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return (counted.join(chance, same, "left")
            .withColumn("mix_probability", F.when(F.col("mix_tokens") == 0, keep).otherwise(chance["_p"]))
            .withColumn("mix_sampled", draw < F.col("mix_probability"))
            .drop(*[chance[c] for c in chance.columns]))


def text_form(text: Column) -> Column:
    """What a text mostly is: table, symbols, capitals, records or prose; null is prose."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return (F.when(F.regexp_count(text, F.lit(r" \| ")) / size > 0.02, "table")
            .when(share(r"[#$%&*]{3}") > 0.02, "symbols")
            .when(share(r"\p{Lu}{2}") > 0.15, "capitals")
            .when(share(r"\d") > 0.02, "records")
            .otherwise("prose"))


# Smaller sources and languages are lifted a little; the mix of text forms stays as it is.
CORPUS_EXPONENTS = {"source": 0.9, "lang": 0.9}


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Mix the documents table by source, language and, as it names no topics, the form of the text."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))}
    return mix_documents(docs, margins, CORPUS_EXPONENTS)
