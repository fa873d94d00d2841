"""Declared schemas of the five input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the types stable across
files and lets Parquet push column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine categorical columns of an access request, in table order.
ACCESS_COLUMNS = [
    "resource", "mgr_id", "role_rollup_1", "role_rollup_2", "role_deptname",
    "role_title", "role_family_desc", "role_family", "role_code",
]
# The eight modelling features: role_title is left out because it is one-to-one with role_code.
ACCESS_FEATURES = [
    "resource", "mgr_id", "role_rollup_1", "role_rollup_2", "role_deptname",
    "role_family_desc", "role_family", "role_code",
]

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "access_train": _struct(("request_id", _L), ("action", _I), *[(c, _L) for c in ACCESS_COLUMNS]),
    "access_test": _struct(("id", _L), *[(c, _L) for c in ACCESS_COLUMNS]),
    "movies": _struct(
        ("movie_id", _L), ("title", _S), ("original_title", _S), ("original_language", _S),
        ("overview", _S), ("tagline", _S), ("genres", _S), ("keywords", _S), ("release_date", _S),
        ("runtime", _D), ("budget", _L), ("revenue", _L), ("popularity", _D),
        ("vote_average", _D), ("vote_count", _L), ("status", _S), ("homepage", _S),
    ),
    "credits": _struct(("movie_id", _L), ("title", _S), ("cast", _S), ("crew", _S)),
    "ratings": _struct(
        ("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_at", _TS), ("received_at", _TS),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """A known table as a file stream, stored as one file or as a folder of part files.

    With ``file_glob`` the matching files of ``base_dir`` itself are the table.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not file_glob and fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(base_dir)
