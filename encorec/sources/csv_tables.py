"""Known tables read from headed CSV files, with the records that don't fit kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encorec.sources.sinks import publish
from encorec.sources.tables import SCHEMAS

_BAD = "__record"


def load_csv_table(spark: SparkSession, path: str, name: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the CSV file or folder ``path`` that holds the known table ``name``.

    Cells may hold commas, doubled quotes and line breaks if quoted; text comes back exactly, but an
    empty cell, quoted or not, is null. A record with a cell that doesn't fit its type, or with too few
    or too many cells, goes to the quarantine as its original text (``record``). Records are parsed
    once, with all their cells, and saved under ``out_path``; a single file is read by one task, since a
    quoted line break can't be told from the end of a record from within, so large tables should come in many files.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(_BAD, T.StringType())])
    parsed = spark.read.schema(schema).csv(path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n",
                                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                           mode="PERMISSIVE", columnNameOfCorruptRecord=_BAD, encoding="UTF-8")
    saved = spark.read.schema(schema).parquet(publish(parsed, out_path))
    cells = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
             else F.col(f.name) for f in SCHEMAS[name].fields]
    return (saved.filter(F.col(_BAD).isNull()).select(*cells),
            saved.filter(F.col(_BAD).isNotNull()).select(F.col(_BAD).alias("record")))
