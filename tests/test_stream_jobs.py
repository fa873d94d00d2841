import os
import tempfile

import pytest
from pyspark.sql import functions as F
from encorec.plans import stream_jobs as sj
from encorec.sources import read_table
from encorec.streaming import ratings_stream as rs
from tests.oracle import assert_same

CASES = [
    (sj.ratings_stream_current, sj.RATINGS_STREAM_CURRENT_SQL),
    (sj.rating_daily_counts, sj.RATING_DAILY_COUNTS_SQL),
    (sj.weighted_rating_stream_chart, sj.WEIGHTED_RATING_STREAM_CHART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _split_log(spark, sf_dir, parts):
    """Write the ratings log as ``parts`` files in arrival order, in a new folder."""
    folder = tempfile.mkdtemp(prefix="ratings-parts-")
    ratings = read_table(spark, sf_dir, "ratings").toPandas()
    bounds = [round(i * len(ratings) / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.ratings.parquet")
        ratings.iloc[bounds[i]:bounds[i + 1]].to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return folder, paths


def test_restart_counts_nothing_twice(spark, sf_dir):
    folder, paths = _split_log(spark, sf_dir, 4)
    staging = tempfile.mkdtemp(prefix="ratings-feed-")
    work = tempfile.mkdtemp(prefix="ratings-work-")
    movies = read_table(spark, sf_dir, "movies")
    # Feed half the files, stop, then feed the rest and restart on the same checkpoint.
    for p in paths[:2]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    rs.current_ratings_job(spark, staging, movies, work, max_files_per_trigger=1, file_glob="*.parquet")
    rs.daily_counts_job(spark, staging, work + "-daily", max_files_per_trigger=1, file_glob="*.parquet")
    for p in paths[2:]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    rs.current_ratings_job(spark, staging, movies, work, max_files_per_trigger=1, file_glob="*.parquet")
    rs.current_ratings_job(spark, staging, movies, work, max_files_per_trigger=1, file_glob="*.parquet")
    rs.daily_counts_job(spark, staging, work + "-daily", max_files_per_trigger=1, file_glob="*.parquet")
    assert_same(rs.read_movie_stats(spark, work), sj.RATINGS_STREAM_CURRENT_SQL, sf_dir)
    assert_same(rs.read_daily_counts(spark, work + "-daily"), sj.RATING_DAILY_COUNTS_SQL, sf_dir)


def test_replayed_batch_is_skipped(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="ratings-work-")
    movies = read_table(spark, sf_dir, "movies")
    rs.current_ratings_job(spark, sf_dir, movies, work)
    before = rs.read_movie_stats(spark, work).agg(F.sum("n_ratings")).first()[0]
    assert rs.applied(spark, f"{work}/current", 0)
    rs.current_ratings_job(spark, sf_dir, movies, work)
    assert rs.read_movie_stats(spark, work).agg(F.sum("n_ratings")).first()[0] == before


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_a_table_in_part_files_in_any_order_loses_nothing(spark, sf_dir, job, sql):
    folder = tempfile.mkdtemp(prefix="ratings-folder-")
    read_table(spark, sf_dir, "ratings").repartition(6, "user_id").write.parquet(os.path.join(folder, "ratings.parquet"))
    os.symlink(os.path.join(sf_dir, "movies.parquet"), os.path.join(folder, "movies.parquet"))
    work = tempfile.mkdtemp(prefix="ratings-work-")
    if job is sj.rating_daily_counts:
        rs.daily_counts_job(spark, folder, work, max_files_per_trigger=1)
    else:
        rs.current_ratings_job(spark, folder, read_table(spark, folder, "movies"), work, max_files_per_trigger=1)
    assert_same(job(spark, folder, work), sql, sf_dir)
