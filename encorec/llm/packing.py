"""Pack tokenised documents into as few fixed-length sequences as possible.

The packing depends only on how many pieces there are of each length, at most as many numbers
as a sequence has tokens. Those counts are packed on the driver: sets of pieces that provably
dominate every alternative are fixed first, best fit places the remainder. Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encorec.llm.words import bounded_slices
from encorec.session import scratch_path

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Bytes of text tokenised at once; the ids of a text take several times its size.
SLICE_BYTES = 1_000_000
# Words of these characters fall apart into runs of letters, single digits and runs of other signs.
_PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]*$"
_RUNS = r"([a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"
# Stands before a word that is tokenised whole.
_WHOLE = "\n"


def take_slices(values: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``values`` falls into slices of the given sizes; those numbered by ``codes``, one after another."""
    taken = sizes[codes]
    ends = np.cumsum(taken)
    place = (np.cumsum(sizes) - sizes)[codes] - (ends - taken)
    return values[np.repeat(place, taken) + np.arange(ends[-1] if len(ends) else 0)]


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers.

    For tokenizers that drop white space and never join across it. Most words are made of fewer distinct
    runs of letters or signs, so only the ids of ``runs`` are kept for them; other words are kept whole. Either
    table is emptied when it exceeds ``limit`` entries, which bounds the memory of a Python worker.
    """

    def __init__(self, definition: str, limit: int = 100_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.runs: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        if part.startswith(_WHOLE):
            self[part] = out = np.array(self.tokenizer.encode(part[1:], add_special_tokens=False).ids, "<u4").tobytes()
        else:
            found = self.model.tokenize(part if part.isascii() else part.translate(self.letters))
            self.runs[part] = out = pack(f"<{len(found)}I", *[t.id for t in found])
        return out

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words after one another, and how many each word has."""
        apart = pc.replace_substring_regex(pc.utf8_lower(words), _RUNS, r"\1 ")
        whole = pc.binary_join_element_wise(_WHOLE, words, "")
        parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, _PLAIN), apart, whole), " ")
        coded = parts.flatten().dictionary_encode()
        for table in (self, self.runs):
            if len(table) > self.limit:
                table.clear()
        known = [self.runs.get(part) or self[part] for part in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes, codes = np.fromiter(map(len, known), np.int64, len(known)) // 4, coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[codes]))
        bounds = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))
        return take_slices(np.frombuffer(b"".join(known), "<u4"), sizes, codes), np.diff(ends[bounds])

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts after one another, and the place at which each text begins and the last one ends."""
        for blank in "\n\t\r":
            texts = pc.replace_substring(texts, blank, " ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids, sizes = self.of_words(coded.dictionary)
        codes = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[codes]))
        bounds = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
        return take_slices(ids, sizes, codes), ends[bounds]


def tokenise(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32, task, nth.

    ``nth`` counts the pieces of one length that the same task has made before.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A table of this task's own: Python workers outlive it and need the memory for later stages.
        words, task = WordIds(definition), TaskContext.get().partitionId()
        made = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in bounded_slices(batch, most=SLICE_BYTES):
                rows = []
                found, bounds = words.of_texts(part.column("text"))
                for i in range(part.num_rows):
                    ids = found[bounds[i]:bounds[i + 1]].tobytes() + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        n = len(own) // 4
                        rows.append((i, k, at // 4, n, zlib.crc32(own), task, made[n]))
                        made[n] += 1
                index, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(index))]
                    + [pa.array(c, pa.int32() if n in ("piece", "task") else pa.int64()) for n, c in zip(names[1:], rest)],
                    names=names)
        pa.default_memory_pool().release_unused()  # the worker lives on after the task

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, task int, nth long"))


@dataclass
class SequencePlan:
    """Places for pieces by length and rank, and the number of sequences."""

    capacity: int
    counts: np.ndarray
    sequences: int = 0
    fixed: int = 0
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)  # length, first rank, first sequence, offset

    def __post_init__(self):
        self.placed = np.zeros_like(self.counts)
        self.sizes = [int(n) for n in np.flatnonzero(self.counts)]

    def put(self, length: int, bins: int, first: int, offset: int) -> None:
        """Place one piece of ``length`` at ``offset`` of each of ``bins`` sequences."""
        self.runs.append((length, int(self.placed[length]), first, offset))
        self.placed[length] += bins
        self.counts[length] -= bins
        if not self.counts[length]:
            self.sizes.remove(length)

    def fix(self, bins: int, *lengths: int) -> None:
        offset = 0
        for n in lengths:
            self.put(n, bins, self.sequences, offset)
            offset += n
        self.sequences += bins
        self.fixed += bins

    def largest(self, most: int, *used: int) -> int:
        """The longest piece left of at most ``most`` tokens, besides the ``used`` ones; 0 if none."""
        for n in reversed(self.sizes[:bisect_right(self.sizes, most)]):
            if self.counts[n] > used.count(n):
                return n
        return 0

    def smallest_sum(self, pieces: int, *used: int) -> float:
        """Tokens of the shortest ``pieces`` pieces left besides the ``used`` ones; infinite if there are fewer."""
        total = 0
        for n in self.sizes:
            take = min(pieces, int(self.counts[n]) - used.count(n))
            total, pieces = total + take * n, pieces - take
            if not pieces:
                return total
        return np.inf


def reduce_by_dominance(plan: SequencePlan) -> None:
    """Fix every set of up to three pieces that dominates all other sets with its longest piece.

    A set dominates another if the other's pieces can be grouped so that each group fits in the
    room of one of its own pieces; an optimal packing with the dominating set then exists.
    """
    for n in reversed(list(plan.sizes)):
        while plan.counts[n]:
            room = plan.capacity - n
            mate = plan.largest(room, n)
            if not mate:
                plan.fix(int(plan.counts[n]) if plan.largest(room) != n else 1, n)
                continue
            pairs = int(min(plan.counts[n], plan.counts[mate])) if mate != n else int(plan.counts[n]) // 2
            if mate == room or plan.smallest_sum(2, n) > room:
                plan.fix(pairs if mate == room else 1 if mate == n else pairs, n, mate)
                continue
            third = plan.largest(room - mate, n, mate)
            if third and plan.smallest_sum(3, n) > room and plan.largest(room // 2, n) <= third:
                plan.fix(1, n, mate, third)
                continue
            break


def best_fit(plan: SequencePlan) -> None:
    """Place what is left, longest first, each piece where the least room remains."""
    rooms: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences
    for n in reversed(list(plan.sizes)):
        while plan.counts[n]:
            left, at = int(plan.counts[n]), bisect_left(rooms, (n,))
            if at < len(rooms):
                room, first, bins = rooms.pop(at)
            else:
                room, first, bins = plan.capacity, plan.sequences, -(-left // (plan.capacity // n))
                plan.sequences += bins
            each = min(room // n, left)
            used = min(bins, left // each)
            for k in range(each):
                plan.put(n, used, first, plan.capacity - room + k * n)
            if room - each * n:
                insort(rooms, (room - each * n, first, used))
            if bins > used:
                insort(rooms, (room, first + used, bins - used))


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> SequencePlan:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``capacity`` tokens."""
    plan = SequencePlan(capacity, counts.astype(np.int64).copy())
    reduce_by_dominance(plan)
    best_fit(plan)
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document ends with the end-of-text id, so a null or empty text is one token long.
    Only documents longer than ``capacity`` are cut. Repeated rows are packed each; other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    tokenise(docs, definition, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = plan_sequences(counts, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] << 44 | runs[:, 1]

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(starts, ["length", "task"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            sequence = runs[at, 2] + rank - runs[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(runs[at, 3])],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def word_tokenizer_file(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
