"""Streaming jobs over the ratings log, run until the available input is consumed.

Each job keeps its checkpoint and state tables in a work folder (by default a new folder
under the session's checkpoint directory); running it again on the same work folder
continues from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encorec.session import scratch_path
from encorec.sources import read_table
from encorec.streaming import ratings_stream as rs


def ratings_stream_current(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-movie count, mean and latest rated_at of current ratings kept from the stream."""
    work = work_dir or scratch_path(spark, "ratings-stream")
    rs.current_ratings_job(spark, base_dir, read_table(spark, base_dir, "movies"), work)
    return rs.read_movie_stats(spark, work)


RATINGS_STREAM_CURRENT_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
             AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
             AND movie_id IN (SELECT movie_id FROM movies)),
c AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, received_at, rating)) AS rating, max(rated_at) AS rated_at
      FROM v GROUP BY user_id, movie_id)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM c GROUP BY movie_id
"""


def rating_daily_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct valid records, rating sum and mean per (movie, rated_at day) from the stream."""
    work = work_dir or scratch_path(spark, "daily-counts")
    rs.daily_counts_job(spark, base_dir, work)
    return rs.read_daily_counts(spark, work)


RATING_DAILY_COUNTS_SQL = """
SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n_records, sum(rating) AS sum_rating,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
GROUP BY 1, 2
"""


def weighted_rating_stream_chart(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The weighted-rating top ten over current ratings, read from the state that the stream keeps."""
    work = work_dir or scratch_path(spark, "rating-chart")
    movies = read_table(spark, base_dir, "movies")
    rs.current_ratings_job(spark, base_dir, movies, work)
    return rs.read_chart(spark, work, movies)


WEIGHTED_RATING_STREAM_CHART_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
             AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
             AND movie_id IN (SELECT movie_id FROM movies)),
c AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, received_at, rating)) AS rating FROM v
      GROUP BY user_id, movie_id),
pm AS (SELECT c.movie_id, m.title, count(*) AS v, avg(rating) AS r FROM c JOIN movies m USING (movie_id)
       GROUP BY c.movie_id, m.title),
k AS (SELECT avg(r) AS cc, round(quantile_cont(v, 0.9), 9) AS m FROM pm),
s AS (SELECT movie_id, title, v, r, v / (v + m) * r + m / (v + m) * cc AS score FROM pm, k WHERE v >= m)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, v, r, score FROM s ORDER BY rank LIMIT 10
"""
