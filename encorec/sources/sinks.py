"""Restart-safe outputs.

Every write goes to a new version folder below the output path. Spark's commit protocol
writes ``_SUCCESS`` only when the whole job has committed, so readers take the newest
version that has it. A run that dies midway leaves an incomplete version nobody reads, and
the previous output stays readable; a rerun publishes a complete new version in one step.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def publish(df: DataFrame, path: str, fmt: str = "parquet", tag: str | None = None, **options: str) -> str:
    """Write ``df`` as a new complete version of the output at ``path``; return its folder.

    Versions are named by time, or by ``tag`` when given (streaming jobs tag them with the
    micro-batch id, so the newest committed version also tells which batch it holds).
    """
    stamp = tag if tag is not None else f"{int(time.time() * 1000):015d}"
    version = f"{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(target)
    return target


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version at ``path``, or None when there is none."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    names = []
    for status in fs.listStatus(jpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    if not names:
        return None
    return f"{path.rstrip('/')}/{max(names)}"


def version_tag(version: str | None) -> str | None:
    """The tag (or time stamp) a version folder was published with."""
    if version is None:
        return None
    name = version.rstrip("/").rsplit("/", 1)[-1]
    return name[len(_PREFIX):].rsplit("-", 1)[0]


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    """Read the newest committed version written by :func:`publish`."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed output at {path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def replace_folder(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as the whole content of the folder ``path``, so that any reader finds just these rows.

    The rows are written to a new folder beside it, which then takes its place; a run that fails leaves
    the previous output as it was. The previous output is kept beside the new one, under a name that
    starts with ``path`` and ``.before-``.
    """
    spark, target = df.sparkSession, path.rstrip("/")
    tag = uuid.uuid4().hex[:12]
    staged = f"{target}.new-{tag}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(staged)
    fs, place, jvm = _fs(spark, target)
    before = jvm.org.apache.hadoop.fs.Path(f"{target}.before-{tag}")
    held = fs.exists(place)
    if held and not fs.rename(place, before):
        raise OSError(f"could not move the previous output of {target}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), place):
        if held:
            fs.rename(before, place)
        raise OSError(f"could not put the new output at {target}")
    return target
