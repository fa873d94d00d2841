"""Near-duplicate groups by weighted minimum hashing of word-shingle multisets.

Every text is the multiset of its five-word shingles. Signatures whose entries agree with the
probability of the weighted Jaccard similarity are cut into bands; texts that share a band are
compared by their true multiset overlap, and links of at least 0.8 join them into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encorec.llm.sampling import text_hash
from encorec.llm.words import map_texts
from encorec.operators.relational import broadcast_if_small
from encorec.session import reliable, scratch_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Two texts of similarity 0.8 share one of 24 bands of 6 entries with probability 0.9993, of 0.85 with 0.99999.
BANDS, ROWS = 24, 6
# Words and points of one numpy step, few enough to stay in a core's cache.
AT_ONCE = 32_768
STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts of a large band are compared in blocks of about this many.
BLOCK = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words in order, and the first position of each text (plus the end)."""
    split = pc.utf8_split_whitespace(pa.array([t.lower() for t in texts], pa.large_string()))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    codes = coded.indices.to_numpy()
    # white space at either end of a text leaves an empty word
    held = np.array([w != "" for w in distinct], bool)[codes]
    before = np.r_[0, np.cumsum(held)]
    return hashes[codes[held]], before[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]]


def shingle_bags(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, shingle, count), from word hashes in reading order.

    A text of fewer than five words has one shingle of all its words.
    """
    sizes = np.diff(bounds)
    held = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), held)
    at = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held) + bounds[text]
    shingle = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < bounds[text + 1]
        word = np.where(inside, codes[np.minimum(at + k, len(codes) - 1)] if len(codes) else 0, np.uint64(k))
        shingle = mixed(shingle * np.uint64(3) + word)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])][:len(text)])
    return text[first], shingle[first], np.diff(np.r_[first, len(text)])


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int,
               slots: int = BANDS * ROWS) -> np.ndarray:
    """Weighted minimum hashes of bags, one row of ``slots`` per text.

    A shingle's weights are discretised into the intervals (0, 1], (1, 2], (2, 4], (4, 8] and so
    on. Each interval that the count reaches has a Poisson process of its own with the interval's
    length as rate; a point has a time, a slot and a level, and counts if the level is within the
    count. A slot keeps its earliest time, and a process ends once it is later than all slots.
    """
    best = np.full((texts, slots), np.inf)
    own, seed, rate, low, weight = [], [], [], [], []
    level = 0
    while len(count) and (reached := count > level).any():
        own.append(text[reached])
        seed.append(mixed(mixed(shingle[reached]) + np.uint64(level)))
        rate.append(np.full(len(own[-1]), max(level, 1)))
        low.append(np.full(len(own[-1]), level))
        weight.append(count[reached])
        level = max(1, 2 * level)
    if not own:
        return best
    own, seed, rate, low, weight = map(np.concatenate, (own, seed, rate, low, weight))
    time = np.zeros(len(own))
    while len(own):
        # the few processes of short texts go on for long, so they take many points at once
        points = max(1, min(64, AT_ONCE // len(own)))
        seeds = seed[:, None] + STEP * np.arange(1, points + 1, dtype=np.uint64)
        draw = mixed(seeds)
        waits = -np.log1p(-((draw >> np.uint64(11)) * 2.0 ** -53)) / rate[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        place = mixed(draw)
        slot = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        at = low[:, None] + 1 + ((place >> np.uint64(32)) % rate.astype(np.uint64)[:, None]).astype(np.int64)
        inside = at <= weight[:, None]
        np.minimum.at(best.reshape(-1), (own[:, None] * slots + slot)[inside], times[inside])
        seed, time = seeds[:, -1], times[:, -1]
        live = np.flatnonzero(np.bincount(own, minlength=texts))
        latest = np.zeros(texts)
        latest[live] = best[live].max(1)
        on = time < latest[own]
        own, seed, rate, low, weight, time = (v[on] for v in (own, seed, rate, low, weight, time))
    return best


def digests(words: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], list[np.ndarray], list[bytes]]:
    """Key, bands and parts of each text (see :func:`sign`), from word hashes in reading order."""
    texts = len(bounds) - 1
    text, shingle, count = shingle_bags(words, bounds)
    times = signatures(text, shingle, count, texts).astype(np.float32).view(np.uint32).reshape(-1, BANDS, ROWS)
    band = np.zeros((texts, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        band = mixed(band * np.uint64(5) + times[:, :, r])
    # a shingle held three times is three parts
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    parts = (mixed(np.repeat(shingle, count) + nth.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
    ends = np.cumsum(np.bincount(text, count, texts)).astype(np.int64)
    keys = [xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
    bags = [np.unique(parts[a:b]).tobytes() for a, b in zip(np.r_[0, ends], ends)]
    return keys, list(band.view(np.int64)), bags


def sign(docs: DataFrame, marks: list[str] = []) -> DataFrame:
    """Per document: doc_id, the columns ``marks``, key (a digest of its words), bands, and parts, its bag as 32-bit hashes."""
    def make() -> Callable[[list[str]], list]:
        def score(texts: list[str]) -> list:
            words, bounds = word_hashes(texts)
            starts = np.flatnonzero(np.diff(bounds[:-1] // AT_ONCE, prepend=-1))
            runs = [digests(words[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                    for a, b in zip(starts, np.append(starts[1:], len(texts)))]
            return [[v for run in runs for v in run[k]] for k in range(3)]

        return score

    return map_texts(docs, ["doc_id", *marks], "key binary, bands array<long>, parts binary", make)


def overlapping(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Those (a, b) pairs whose bags have a weighted Jaccard similarity of at least the threshold."""
    both = (pairs.join(bags.withColumnsRenamed({"node": "b", "parts": "q"}), "b")
            .join(bags.withColumnsRenamed({"node": "a", "parts": "p"}), "a").select("a", "b", "p", "q"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for p, q in zip(batch.column("p"), batch.column("q")):
                p, q = (np.frombuffer(v.as_buffer(), "<u4") for v in (p, q))
                common = len(np.intersect1d(p, q, assume_unique=True))
                near.append(common >= THRESHOLD * (len(p) + len(q) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def central_links(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) between the most central node of each band and the others in it.

    A node that meets many others over all its bands is close to the text that they vary, and so is
    like more of them than any other node. One comparison a member finds nearly every group.
    """
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leads = members.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("lead"))
    pairs = (members.select("band", "node").join(leads, "band").filter("node <> lead")
             .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())
    return reliable(overlapping(pairs, bags))


def crossing_links(members: DataFrame, roots: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) between different components that still meet in a band, given as their roots.

    Every node outside the largest component of its band is compared with the whole band, so no
    link inside a band is left out. Both sides are dealt into blocks: a task holds one block of
    outside nodes and reads the band's others past it, and only links leave it.
    """
    placed = (members.filter("size > 2").join(roots, "node", "left")
              .select("band", "node", "size", F.coalesce("root", "node").alias("root")))
    parts = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    split = (parts.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("top"), F.max("n").alias("inside"),
                                       F.count(F.lit(1)).alias("components"))
             .filter("components > 1").drop("components"))
    placed = reliable(placed.join(split, "band"))

    def blocks(count: Column) -> Column:
        return F.ceil(count / BLOCK).cast("int")

    outer, inner = blocks(F.col("size") - F.col("inside")), blocks(F.col("size"))
    lot = F.xxhash64("node")
    outside = (placed.filter("root <> top").withColumn("i", F.pmod(lot, outer).cast("int"))
               .withColumn("j", F.explode(F.sequence(F.lit(0), inner - 1))).withColumn("passing", F.lit(False)))
    everyone = (placed.withColumn("i", F.explode(F.sequence(F.lit(0), outer - 1)))
                .withColumn("j", F.pmod(lot, inner).cast("int")).withColumn("passing", F.lit(True)))
    cell = ["band", "i", "j"]
    dealt = (outside.select(*cell, "passing", "node", "root")
             .union(everyone.select(*cell, "passing", "node", "root"))
             .join(bags, "node").repartition(*cell).sortWithinPartitions(*cell, "passing"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, Block()
        for batch in batches:
            a, b = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in (*cell, "passing", "root")))
            for (*here, passing, root), bag in zip(keys, batch.column("parts")):
                if here != at:
                    at, block = here, Block()
                bag = np.frombuffer(bag.as_buffer(), "<u4")
                if not passing:
                    block.add(root, bag)
                    continue
                near = {r for r in block.like(bag) if r != root}
                a += [root] * len(near)
                b += near
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return reliable(dealt.mapInArrow(run, "a long, b long").distinct())


class Block:
    """Bags that others are compared with, indexed by their parts."""

    def __init__(self) -> None:
        self.roots: list[int] = []
        self.bags: list[np.ndarray] = []
        self.parts: np.ndarray | None = None

    def add(self, root: int, bag: np.ndarray) -> None:
        self.roots.append(root)
        self.bags.append(bag.copy())

    def like(self, bag: np.ndarray) -> list[int]:
        """The roots of the bags that are similar enough to ``bag``."""
        if not self.bags:
            return []
        if self.parts is None:
            self.sizes = np.array([len(b) for b in self.bags])
            parts = np.concatenate(self.bags)
            order = np.argsort(parts, kind="stable")
            self.parts, self.owner = parts[order], np.repeat(np.arange(len(self.bags)), self.sizes)[order]
        first, last = (np.searchsorted(self.parts, bag, side) for side in ("left", "right"))
        held = last - first
        found = np.arange(held.sum()) + np.repeat(first - (np.cumsum(held) - held), held)
        common = np.bincount(self.owner[found], minlength=len(self.bags))
        near = common >= THRESHOLD * (self.sizes + len(bag) - common)
        return [self.roots[k] for k in np.flatnonzero(near)]


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of each node's connected component, for nodes with links."""
    both = reliable(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                    .union(links.select("b", "a")).distinct())
    roots = reliable(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
    while True:
        seen = both.join(roots.select(F.col("node").alias("other"), F.col("root").alias("theirs")), "other")
        lower = seen.groupBy("node").agg(F.min("theirs").alias("theirs"))
        stepped = roots.join(lower, "node").select("node", F.least("root", "theirs").alias("via"), F.col("root").alias("was"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        moved = reliable(stepped.join(jump, "via", "left")
                         .select("node", F.least("via", F.coalesce("beyond", "via")).alias("root"), "was"))
        roots = moved.select("node", "root")
        if moved.filter("root <> was").isEmpty():
            return roots


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept.

    Documents are in one class when a chain of similarities of at least 0.8 joins them. The
    class_id is the smallest doc_id in the class, and that document is kept. Letter case and
    the amount of white space do not matter. Null and empty texts are one class. A row without
    doc_id joins its class but is kept only if no row in it has one. Other columns are ignored.
    """
    return _grouped(docs, []).select("doc_id", "class_id", "class_size", "kept")


def _grouped(docs: DataFrame, marks: list[str]) -> DataFrame:
    """:func:`near_groups` with the columns ``marks`` of each document."""
    path = scratch_path(docs.sparkSession, "signatures")
    sign(docs, marks).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    signed = docs.sparkSession.read.parquet(path)

    texts = signed.groupBy("key").agg(F.min("row").alias("node"))
    texts = reliable(texts)
    first = signed.join(texts.select(F.col("node").alias("row")), "row", "left_semi")
    banded = first.filter(F.length("parts") > 0).select(F.explode("bands").alias("band"), F.col("row").alias("node"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = reliable(banded.join(shared, "band"))
    nodes = broadcast_if_small(reliable(members.select(F.col("node").alias("row")).distinct()))
    bags = reliable(signed.select("row", "parts").join(nodes, "row", "left_semi").withColumnRenamed("row", "node"))
    roots = components(central_links(members, bags))
    joined = components(crossing_links(members, roots, bags)).withColumnsRenamed({"node": "part", "root": "whole"})

    placed = (signed.select("doc_id", *marks, "key").join(texts, "key").join(roots, "node", "left")
              .withColumn("part", F.coalesce("root", "node")).join(joined, "part", "left")
              .select("doc_id", *marks, F.coalesce("whole", "part").alias("root")))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (placed.join(classes, "root")
            .select("doc_id", *marks, "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`near_groups` keeps, with all their columns. Rows without doc_id stay.

    A row is dropped by its doc_id and text, so different texts under one doc_id are judged apart.
    """
    named = docs.select("doc_id", "text", text_hash().alias("_text"))
    dropped = reliable(_grouped(named, ["_text"]).filter("not kept and doc_id is not null")
                       .select(F.col("doc_id").alias("_id"), "_text"))
    return docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (text_hash() == dropped["_text"]), "left_anti")
