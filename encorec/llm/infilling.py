"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places between units: a run of ASCII letters or any other single
character. A Fenwick tree over fixed blocks of text counts the units and the characters of each block.
Descending it finds the block that holds a cut and the characters before that block; only
that block is then searched for the exact place.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encorec.llm.words import bounded_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 256
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class BlockCounts:
    """Unit and character counts of a run of UTF-8 texts, in blocks that start anew with each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, block: int = BLOCK_BYTES):
        """``data`` are the bytes of all texts, ``bounds`` where each begins, and the end."""
        letter = _LETTER[data]
        self.first = (data & 0xC0) != 0x80  # first byte of a character
        self.unit = self.first.copy()       # first byte of a unit
        self.unit[1:] &= ~(letter[1:] & letter[:-1])
        inner = bounds[:-1][np.diff(bounds) > 0]
        self.unit[inner] = True
        blocks = -(-np.diff(bounds) // block)
        nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        self.starts = np.repeat(bounds[:-1], blocks) + nth * block
        self.ends = np.append(self.starts[1:], len(data))
        # before[i]: units and characters in the first i texts.
        self.text_blocks = np.concatenate([[0], np.cumsum(blocks)])
        counts = np.zeros((len(self.starts) + 1, 2), np.int64)
        if len(self.starts):
            counts[1:, 0] = np.add.reduceat(self.unit, self.starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.first, self.starts, dtype=np.int64)
        sums = np.cumsum(counts, axis=0)
        self.before = sums[self.text_blocks]
        # Node i of the tree covers the blocks from i - (i & -i) to i.
        node = np.arange(len(sums))
        self.tree = sums - sums[node - (node & -node)]

    def locate(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte places and character counts before the units with these numbers (counted over all texts)."""
        at, left, chars = np.zeros(len(units), np.int64), units.copy(), np.zeros(len(units), np.int64)
        step = 1 << len(self.starts).bit_length()
        while step:
            ahead = np.minimum(at + step, len(self.starts))
            go = (at + step <= len(self.starts)) & (self.tree[ahead, 0] <= left)
            at, left, chars = (np.where(go, ahead, at), left - np.where(go, self.tree[ahead, 0], 0),
                               chars + np.where(go, self.tree[ahead, 1], 0))
            step >>= 1
        places = np.empty(len(units), np.int64)
        for i, (block, rest) in enumerate(zip(at, left)):
            if block == len(self.starts):
                places[i] = len(self.unit)
                continue
            start = self.starts[block]
            places[i] = start + np.flatnonzero(self.unit[start:self.ends[block]])[rest]
            chars[i] += np.count_nonzero(self.first[start:places[i]])
        return places, chars


def _draws(doc_id, salt: str) -> tuple[int, ...]:
    return struct.unpack(">4I", hashlib.sha256(f"{salt}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, salt: str = "1",
                   block: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and the rearranged text as ``output``.

    ``share`` percent of the texts are rearranged, and of these ``suffix_first`` percent begin with
    the suffix (form ``spm``) and the rest with the prefix (``psm``). The other texts stay ``plain``,
    as do empty texts, null ones, and texts that hold one of the marks. The choices and cuts hash
    the salt and the doc_id, so repeated rows agree. Texts of any length are cut whole; other
    columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    key = docs.schema["doc_id"].dataType
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [to_arrow_type(key), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def arrange(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = part.column("doc_id").to_pylist()
        texts = part.column("text").cast(pa.binary()).to_pylist()
        joined = b"".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        counts = BlockCounts(np.frombuffer(joined, np.uint8), bounds, block)
        n = np.diff(counts.before[:, 0])
        draws = np.array([_draws(i, salt) for i in ids], np.int64)
        plain = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts]) | (draws[:, 2] % 100 >= share)
        cut = np.flatnonzero(~plain)
        ends = np.sort(draws[cut, :2] % (n[cut, None] + 1), axis=1) + counts.before[cut, :1]
        places, chars = counts.locate(ends.ravel())
        # A cut after a text's last unit is the place where the next text begins.
        places, chars = places.reshape(-1, 2), chars.reshape(-1, 2) - counts.before[cut, 1:]
        forms, lengths, output = ["plain"] * len(ids), np.zeros((len(ids), 2), np.int64), texts
        for i, (a, b), (before, both) in zip(cut.tolist(), places.tolist(), chars.tolist()):
            prefix, middle, suffix = joined[bounds[i]:a], joined[a:b], joined[b:bounds[i + 1]]
            if draws[i, 3] % 100 < suffix_first:
                forms[i], output[i] = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
            else:
                forms[i], output[i] = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
            lengths[i] = before, both - before
        columns = [part.column("doc_id"), n, forms, pa.array(lengths[:, 0], mask=plain), pa.array(lengths[:, 1], mask=plain),
                   pa.array(output, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)],
                                          names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(arrange, bounded_slices(batch))

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {key.simpleString()}, n long, form string, prefix_chars long, middle_chars long, "
                             "output string"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_report(docs: DataFrame) -> DataFrame:
    """The cuts of every text, with digests of the rearranged text and of the text rebuilt from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
