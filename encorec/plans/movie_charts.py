"""Catalogue chart jobs over the movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.operators import charts
from encorec.sources import read_table

# Weighted-rating top ten, as SQL over the movies table (the oracle of the chart job).
WEIGHTED_RATING_CHART_SQL = """
WITH k AS (
  SELECT avg(vote_average) AS c, round(quantile_cont(vote_count, 0.9), 9) AS m FROM movies
), s AS (
  SELECT movie_id, title, vote_count, vote_average,
         vote_count / (vote_count + m) * vote_average + m / (vote_count + m) * c AS score
  FROM movies, k WHERE vote_count >= m
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, vote_count, vote_average, score
FROM s ORDER BY rank LIMIT 10
"""

POPULARITY_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, popularity
FROM movies ORDER BY rank LIMIT 6
"""

VOTE_COUNT_QUANTILE_SQL = """
WITH k AS (
  SELECT avg(vote_average) AS c, round(quantile_cont(vote_count, 0.9), 9) AS m, count(*) AS n_movies
  FROM movies
)
SELECT c, m, n_movies, (SELECT count(*) FROM movies, k WHERE vote_count >= m) AS n_qualified FROM k
"""


def weighted_rating_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten movies by weighted rating among those with at least the 0.9-quantile vote count."""
    return charts.weighted_rating_chart(read_table(spark, base_dir, "movies"))


def popularity_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six most popular movies."""
    return charts.popularity_chart(read_table(spark, base_dir, "movies"))


def vote_count_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart's constants: mean vote c, the vote-count cut m, and how many movies pass it."""
    movies = read_table(spark, base_dir, "movies").select("vote_average", "vote_count")
    consts = charts.vote_constants(movies).first()
    n_q = movies.filter(F.col("vote_count") >= F.lit(consts.m)).count() if consts.m is not None else 0
    return spark.createDataFrame([(consts.c, consts.m, consts.n_movies, n_q)],
                                 "c double, m double, n_movies bigint, n_qualified bigint")
