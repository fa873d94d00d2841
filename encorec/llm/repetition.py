"""Find the periodic runs of words in texts, and collapse each to its first period.

A run is a stretch of words that repeats with a smallest period at least four times and that no
neighbouring word continues. The words of many texts are recompressed together: blocks of one
symbol and then pairs of symbols are replaced by new symbols, in turn, until one symbol is left of
each text. Equal stretches are compressed alike but for their ends, so climbing these levels from two
places and descending again tells exactly how far the words from there agree.

A run of period q covers a place of a grid whose width grows with q, so it suffices to compare the
places of each grid with those q words on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encorec.llm.words import bounded_slices

LEAST_WORDS, LEAST_REPEATS = 6, 4
# Pairs of places compared at once.
PAIRS_AT_ONCE = 2_000_000


@dataclass
class Level:
    """Symbols of one level; ``start`` and ``size`` say which symbols of the level below each replaces."""

    symbols: np.ndarray
    walls: np.ndarray               # marks between texts, equal to nothing else
    blocks: bool = False            # replaces blocks of one symbol, not pairs
    start: np.ndarray | None = None
    size: np.ndarray | None = None
    parent: np.ndarray | None = None  # where each symbol of the level below went


class Grammar:
    """A run-length grammar of several word sequences, with extension queries."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        """``words`` are the numbers of all words in order, ``bounds`` where each text begins, and the end."""
        texts = len(bounds) - 1
        n = int(words.max()) + 1 if len(words) else 0
        # A mark stands before every text and after the last.
        self.offset = bounds[:-1] + np.arange(1, texts + 1)
        symbols = np.empty(len(words) + texts + 1, np.int64)
        walls = np.ones(len(symbols), bool)
        walls[np.arange(len(words)) + np.repeat(np.arange(1, texts + 1), np.diff(bounds))] = False
        symbols[~walls], symbols[walls] = words, np.arange(n, n + texts + 1)
        self.levels = [Level(symbols, walls)]
        self.names = n + texts + 1
        while not (walls[1:] | walls[:-1]).all():
            self._compress_blocks()
            self._compress_pairs()
            walls = self.levels[-1].walls

    def _add(self, start: np.ndarray, new: np.ndarray, content: np.ndarray, blocks: bool) -> None:
        """Add a level in which the symbols ``new`` are named by their content and the others stay."""
        below = self.levels[-1]
        size = np.diff(start, append=len(below.symbols))
        symbols = below.symbols[start]
        codes, contents = pd.factorize(content)
        symbols[new] = self.names + codes
        self.names += len(contents)
        self.levels.append(Level(symbols, below.walls[start], blocks, start, size, np.repeat(np.arange(len(start)), size)))

    def _compress_blocks(self) -> None:
        s = self.levels[-1].symbols
        start = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))
        if len(start) < len(s):
            size = np.diff(start, append=len(s))
            new = np.flatnonzero(size > 1)
            self._add(start, new, s[start[new]] * (len(s) + 1) + size[new], True)

    def _compress_pairs(self) -> None:
        s, free = self.levels[-1].symbols, ~self.levels[-1].walls
        near = free[:-1] & free[1:]

        def pairs(side: np.ndarray) -> np.ndarray:
            """Pairs of a symbol of one side and one of the other, in the order that gives more of them."""
            one, other = near & side[:-1] & ~side[1:], near & ~side[:-1] & side[1:]
            return one if np.count_nonzero(one) >= np.count_nonzero(other) else other

        # Names count up along the text, so odd and even ones mostly alternate; if not, sides are drawn.
        opens = pairs((s & 1).astype(bool))
        if 4 * np.count_nonzero(opens) < np.count_nonzero(near):
            drawn = np.random.default_rng(len(self.levels)).integers(0, 2, self.names, np.uint8).astype(bool)
            opens = pairs(drawn[s])
        start = np.flatnonzero(np.concatenate([[True], ~opens]))
        new = np.flatnonzero(np.diff(start, append=len(s)) == 2)
        self._add(start, new, s[start[new]] * self.names + s[start[new] + 1], False)

    def agreement(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """How many words from places i and j on agree, i < j; forwards (``step`` 1) or backwards (-1).

        Both places lie in one text, or are the marks beside it.
        """
        a, b = i.copy(), j.copy()
        reached = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        for h, up in enumerate(self.levels[1:]):
            s = self.levels[h].symbols
            live = live[s[a[live]] == s[b[live]]]
            if not len(live):
                break
            x, y = a[live], b[live]
            left_x, left_y = self._left(up, x, step), self._left(up, y, step)
            whole_x, whole_y = left_x == up.size[up.parent[x]], left_y == up.size[up.parent[y]]
            # Unless both stand at the edge of a symbol above, pass what is left of their symbols.
            inside = ~(whole_x & whole_y)
            passed = np.where(inside, np.minimum(left_x, left_y) if up.blocks else 1, 0)
            x, y = x + step * passed, y + step * passed
            a[live], b[live] = x, y
            rises = ~inside | (left_x == left_y) if up.blocks else np.ones(len(live), bool)
            live, x, y = live[rises], x[rises], y[rises]
            a[live], b[live] = up.parent[x], up.parent[y]
            reached[live] = h + 1
        for h in range(int(reached.max(initial=0)), 0, -1):
            up, s = self.levels[h], self.levels[h - 1].symbols
            down = np.flatnonzero(reached >= h)
            x, y = a[down], b[down]
            size_x, size_y = up.size[x], up.size[y]
            x, y = up.start[x], up.start[y]
            if step < 0:
                x, y = x + size_x - 1, y + size_y - 1
            same = s[x] == s[y]
            passed = np.where(same, np.minimum(size_x, size_y) if up.blocks else 1, 0)
            a[down], b[down] = x + step * passed, y + step * passed
        return np.abs(a - i)

    @staticmethod
    def _left(up: Level, x: np.ndarray, step: int) -> np.ndarray:
        """Symbols from x to the far edge of the symbol above it."""
        start = up.start[up.parent[x]]
        return start + up.size[up.parent[x]] - x if step > 0 else x - start + 1


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) of all places to compare, in bounded numbers."""
    most = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    first = np.cumsum(most) - most
    for low in range(0, int(most.sum()), PAIRS_AT_ONCE // 4):
        nth = np.arange(low, min(low + PAIRS_AT_ONCE // 4, int(most.sum())))
        text = np.searchsorted(first + most, nth, "right")
        period = nth - first[text] + 1
        width = np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period
        places = -(-(sizes[text] - period) // width)
        part = np.cumsum(places) // PAIRS_AT_ONCE
        for rows in np.split(np.arange(len(nth)), np.flatnonzero(np.diff(part)) + 1):
            owner = np.repeat(rows, places[rows])
            k = np.arange(len(owner)) - np.repeat(np.cumsum(places[rows]) - places[rows], places[rows])
            yield text[owner], k * width[owner], period[owner]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, sorted."""
    grammar, sizes = Grammar(words, bounds), np.diff(bounds)
    symbols = grammar.levels[0].symbols
    found = [np.zeros((0, 4), np.int64)]
    for text, place, period in _grid(sizes):
        i = grammar.offset[text] + place
        hit = np.flatnonzero(symbols[i] == symbols[i + period])
        text, i, period = text[hit], i[hit], period[hit]
        j = i + period
        before = grammar.agreement(i - 1, j - 1, -1)
        length = before + period + grammar.agreement(i, j, 1)
        runs = np.stack([text, i - before - grammar.offset[text], length, period], axis=1)
        found.append(np.unique(runs[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also repeats with multiples of its smallest period, which sorts first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and where each text begins, plus the end."""
    lists = pc.ascii_split_whitespace(texts)
    flat, ends = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    # Blanks at the ends of a text leave empty strings.
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    return flat.filter(pa.array(filled)), np.concatenate([[0], np.cumsum(filled)])[np.concatenate([[0], ends])]


def _collapse(part: pa.RecordBatch) -> pa.RecordBatch:
    words, bounds = _words(part.column("text"))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text, start, length, period = find_runs(codes, bounds).T
    # Count the runs that cover each word beyond their first period.
    covers = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covers, bounds[text] + start + period, 1)
    np.add.at(covers, bounds[text] + start + length, -1)
    kept = np.cumsum(covers[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    own = np.searchsorted(text, np.arange(len(bounds)))
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(_RUN))
    collapsed = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs), pc.binary_join(collapsed, " ")],
        names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start and period) and the ``collapsed`` text.

    A word is dropped if any run holds it after that run's first period; kept words are joined by
    single spaces. Words are divided by ASCII blanks and compared exactly. Null and empty texts
    have no words and no runs. Repeated rows are read each; texts of any length are read whole;
    other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_collapse, bounded_slices(batch))

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {key}, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # The longest run; of equally long ones the first, then the one of the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
