"""Whole texts in bounded batches, and numbers for words computed once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts handled at once by one task; a longer single text is handled alone.
BATCH_BYTES = 4_000_000


def bounded_slices(batch: pa.RecordBatch, text: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``most`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, keep: list[str], added: str,
              make: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """One output row per document: the ``keep`` columns and the ``added`` ones (a DDL string).

    ``make`` runs once per task and returns a function from a list of texts (null read as
    empty) to one array or list per added column.
    """
    source = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType(source.select(*keep).schema.fields + T.StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(schema)
        score = make()
        for batch in batches:
            for part in bounded_slices(batch):
                values = score(part.column("text").to_pylist())
                columns = [part.column(c) for c in keep]
                columns += [pa.array(v, type=f.type) for v, f in zip(values, list(fields)[len(keep):])]
                yield pa.RecordBatch.from_arrays(columns, names=fields.names)
        pa.default_memory_pool().release_unused()  # the worker lives on after the task

    return source.mapInArrow(run, schema)


class WordTable:
    """Rows of numbers for words; each distinct word is computed once while it is remembered."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.codes: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words of the texts in order, and the first position of each text (plus the end)."""
        words = [t.split() for t in texts]
        if len(self.codes) > self.limit:
            self.codes, self.rows = {}, None
        new = [w for w in set().union(*words) if w not in self.codes]
        if new or self.rows is None:
            rows = self.compute(new)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        bounds = np.cumsum([0, *map(len, words)])
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1])
        return codes, bounds


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of each text; a text without words gets zeros."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        total[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return total


def byte_matrix(words: list[str], width: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of words as padded rows, their lengths, and the word each row belongs to.

    A word longer than ``width`` bytes takes several rows, so no byte is left out.
    """
    raw = [w.encode("utf-8", "replace") for w in words]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    parts = -(-sizes // width)
    owner = np.repeat(np.arange(len(raw)), parts)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    lengths = np.minimum(sizes[owner] - index * width, width)
    matrix = np.zeros((len(owner), width), np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(raw), np.uint8)
    return matrix, lengths, owner
