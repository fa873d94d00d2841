"""Catalogue charts: weighted-rating top list and popularity top list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encorec.functions.scalar import weighted_rating
from encorec.operators.quantiles import exact_quantiles
from encorec.operators.relational import top_k


def vote_constants(movies: DataFrame, quantile: float = 0.9, count_col: str = "vote_count",
                   avg_col: str = "vote_average") -> DataFrame:
    """One row with c = mean vote, m = linear-interpolated vote-count quantile (rounded to 9
    places so that float noise does not move the cut), and n_movies."""
    cut = exact_quantiles(movies, count_col, [quantile]).first()
    return movies.agg(
        F.avg(avg_col).alias("c"),
        F.round(F.lit(cut.q[0] if cut else None).cast("double"), 9).alias("m"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def weighted_rating_chart(movies: DataFrame, k: int = 10, quantile: float = 0.9, id_col: str = "movie_id",
                          title_col: str = "title", count_col: str = "vote_count",
                          avg_col: str = "vote_average") -> DataFrame:
    """Top ``k`` items by weighted rating among those with a vote count of at least the quantile.

    C and m are taken over all items before filtering by one global aggregate (two scalars to
    the driver); the filter and score then use them as literals, and the top-k is a
    take-ordered, so the data-sized work is two scans and no shuffle of rows.
    """
    consts = vote_constants(movies, quantile, count_col, avg_col).first()
    if consts.m is None:
        return movies.sparkSession.createDataFrame(
            [], f"rank int, {id_col} bigint, {title_col} string, {count_col} bigint, {avg_col} double, score double")
    c, m = F.lit(consts.c), F.lit(consts.m)
    scored = (
        movies.select(id_col, title_col, count_col, avg_col)
        .filter(F.col(count_col) >= m)
        .withColumn("score", weighted_rating(F.col(count_col), F.col(avg_col), m, c))
    )
    ranked = top_k(scored, k, [F.round("score", 9).desc(), F.col(id_col).asc()])
    return ranked.select("rank", id_col, title_col, count_col, avg_col, "score")


def popularity_chart(movies: DataFrame, k: int = 6, id_col: str = "movie_id", title_col: str = "title",
                     value_col: str = "popularity") -> DataFrame:
    """Top ``k`` items by a popularity column, ties to the lower id."""
    ranked = top_k(movies.select(id_col, title_col, value_col), k, [F.col(value_col).desc(), F.col(id_col).asc()])
    return ranked.select("rank", id_col, title_col, value_col)
