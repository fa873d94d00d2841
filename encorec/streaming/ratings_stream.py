"""Streaming upkeep of current ratings, daily volumes and the weighted-rating chart.

The ratings log is read as a file stream without stream state, so records may come late, out of
order or twice. Current ratings are merged into a keyed table where the latest rated_at wins,
which repeated records do not change. Daily volumes and invalid records are kept as the distinct
records of all micro-batches and counted when they are read. A batch that runs again after a
stop therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encorec.operators import ratings as rt
from encorec.operators.charts import weighted_rating_chart
from encorec.operators.relational import broadcast_if_small
from encorec.sources import latest_version, publish, read_published
from encorec.sources.sinks import version_tag
from encorec.sources.tables import stream_table

def _epoch_tag(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


def applied(spark: SparkSession, path: str, epoch_id: int) -> bool:
    """Whether the state at ``path`` already holds micro-batch ``epoch_id`` (or a later one)."""
    tag = version_tag(latest_version(spark, path))
    return tag is not None and tag.startswith("e") and int(tag[1:]) >= epoch_id


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return read_published(spark, path) if latest_version(spark, path) else None


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` with checkpointed progress."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_ratings_job(spark: SparkSession, source_dir: str, movies: DataFrame, work_dir: str,
                        max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Keep ``work_dir``/current (current rating per pair) and ``work_dir``/quarantine up to
    date from the ratings stream."""
    ids = movies.select("movie_id").distinct()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        current_path = f"{work_dir}/current"
        if applied(spark, current_path, epoch_id):
            return
        valid, quarantine = rt.validate(batch, ids)
        tag = _epoch_tag(epoch_id)
        publish(quarantine, f"{work_dir}/quarantine", tag=tag)
        merged = rt.merge_current(_read_or_none(spark, current_path), valid)
        publish(merged, current_path, tag=tag)

    run_to_end(stream_table(spark, source_dir, "ratings", max_files_per_trigger, file_glob), handle,
               f"{work_dir}/checkpoint")


def current_chart(current: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Weighted-rating top list from current ratings: v = ratings per movie, R = their mean."""
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("v"), F.avg("rating").alias("r"))
    rated = per_movie.join(broadcast_if_small(catalogue), "movie_id")
    chart = weighted_rating_chart(rated, k=k, count_col="v", avg_col="r")
    return chart.select("rank", "movie_id", "title", "v", "r", "score")


def daily_counts_job(spark: SparkSession, source_dir: str, work_dir: str,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Add each micro-batch's valid records to ``work_dir``/records."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        publish(rt.scale_valid(batch).select(*rt.RECORD_COLUMNS), f"{work_dir}/records", tag=_epoch_tag(epoch_id))

    run_to_end(stream_table(spark, source_dir, "ratings", max_files_per_trigger, file_glob), handle,
               f"{work_dir}/checkpoint")


def read_daily_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Distinct valid records, rating sum and mean per (movie, rated_at day) over all micro-batches."""
    return rt.daily_counts(spark.read.parquet(f"{work_dir}/records/v=*").distinct())


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The distinct invalid records of all micro-batches."""
    return spark.read.parquet(f"{work_dir}/quarantine/v=*").distinct()


def read_movie_stats(spark: SparkSession, work_dir: str) -> DataFrame:
    return rt.movie_stats(read_published(spark, f"{work_dir}/current"))


def read_chart(spark: SparkSession, work_dir: str, movies: DataFrame) -> DataFrame:
    """The weighted-rating chart of the current ratings as they are now."""
    return current_chart(read_published(spark, f"{work_dir}/current"), movies.select("movie_id", "title"))
