"""L2 logistic regression on sparse vectors, for all folds of a cross-validation at once.

The rows are packed into blocks of numbers that the executors keep. Each pass over them gives the sums for
every model together, so that five folds and the final model take no more Spark jobs than a single fit.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows in a block.
BLOCK_ROWS = 100_000


@dataclass
class LogisticModel:
    coefficients: np.ndarray
    intercept: float


@dataclass
class Block:
    """Rows side by side: the slots and values of their vectors, each row led by the intercept's slot (the last one)."""

    width: int
    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray | None  # none if all are 1
    y: np.ndarray | None = None
    fold: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table, labelled: bool = False) -> Block:
        sizes = table.column("__slots").combine_chunks().value_lengths().to_numpy().astype(np.int64) + 1
        starts = np.cumsum(sizes) - sizes
        width = table.column("__width")[0].as_py()
        inner = np.ones(sizes.sum(), bool)
        inner[starts] = False
        slots, values = np.full(len(inner), width, np.int32), np.ones(len(inner))
        slots[inner] = table.column("__slots").combine_chunks().flatten().to_numpy()
        values[inner] = table.column("__values").combine_chunks().flatten().to_numpy()
        labels = [table.column(c).to_numpy() for c in ("y", "fold")] if labelled else []
        return cls(width, starts, slots, None if (values == 1).all() else values, *labels)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        found = weights[self.slots]
        return np.add.reduceat(found if self.values is None else found * self.values, self.starts)

    def totals(self, rows: np.ndarray, power: int = 1) -> np.ndarray:
        """The sum of ``rows`` times the values (or their squares) in every slot."""
        spread = np.repeat(rows, np.diff(self.starts, append=len(self.slots)))
        if self.values is not None:
            spread = spread * self.values ** power
        return np.bincount(self.slots, spread, self.width + 1)


def sparse_columns(features: str) -> list:
    """The size, slots and values of a vector column."""
    v = F.unwrap_udt(features)
    return [F.coalesce(v["size"], F.size(v["values"])).alias("__width"),
            F.coalesce(v["indices"], F.transform(v["values"], lambda x, i: i)).alias("__slots"), v["values"].alias("__values")]


def _blocks(rows: DataFrame, label: str, fold: str | None) -> RDD:
    source = rows.select(*sparse_columns("features"), F.col(label).cast("double").alias("y"),
                         (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Block.of(pa.Table.from_batches(held), True))])], names=["block"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return (source.repartition(tasks).mapInArrow(pack, "block binary")
            .rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK))


def _summed(blocks: RDD, weights: np.ndarray, measure: Callable[[Block, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all blocks."""
    held = blocks.context.broadcast(weights)

    def run(part: Iterator[Block]) -> Iterator[np.ndarray]:
        total = None
        for block in part:
            found = measure(block, held.value)
            total = found if total is None else total + found
        if total is not None:
            yield total

    out = blocks.mapPartitions(run).treeReduce(np.add)
    held.destroy()
    return out


def fit_logistic(rows: DataFrame, left_out: tuple[int | None, ...] = (None,), c: float = 1.0, label: str = "action",
                 fold: str | None = None, tol: float = 1e-6) -> list[LogisticModel]:
    """A model for each entry of ``left_out``, fitted on the ``rows`` outside that fold (None: on all rows).

    Each minimises 0.5 * ||w||^2 + C * sum(log-loss) with a free intercept, by Newton steps that conjugate
    gradients solve. It ends when a whole step promises to lower the objective by no more than some ``tol`` of it.
    Where all labels are equal, the coefficients are 0 and the intercept is infinite.
    """
    blocks = _blocks(rows, label, fold)
    width = blocks.first().width

    def weight(block: Block, j: int) -> np.ndarray:
        return np.full(len(block.y), c) if left_out[j] is None else c * (block.fold != left_out[j])

    def count(block: Block, _) -> np.ndarray:
        return np.array([[(on := weight(block, j)).sum(), on @ block.y] for j in range(len(left_out))])

    def objective(block: Block, w: np.ndarray) -> np.ndarray:
        """Per model its loss, then the slope and the curvature in every slot."""
        out = []
        for j, own in enumerate(w):
            z, on = block.margins(own), weight(block, j)
            p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            out.append(np.concatenate([[on @ (np.logaddexp(0, z) - block.y * z)], block.totals(on * (p - block.y)),
                                       block.totals(on * p * (1 - p), 2)]))
        return np.array(out)

    def bend(block: Block, w: np.ndarray) -> np.ndarray:
        """Per model the second derivative times a direction."""
        out = np.zeros(w[1].shape)
        for j, (own, direction) in enumerate(zip(*w)):
            if direction.any():
                p = 1 / (1 + np.exp(-np.clip(block.margins(own), -500, 500)))
                out[j] = block.totals(weight(block, j) * p * (1 - p) * block.margins(direction))
        return out

    penalty = np.append(np.ones(width), 0.0)

    def evaluate(w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = _summed(blocks, w, objective)
        return (sums[:, 0] + 0.5 * (penalty * w * w).sum(1), sums[:, 1:width + 2] + penalty * w,
                np.maximum(sums[:, width + 2:] + penalty, 1e-12))

    n, ones = _summed(blocks, np.zeros(0), count).T
    w = np.zeros((len(left_out), width + 1))
    both = (ones > 0) & (ones < n)
    w[both, width] = np.log(ones[both] / (n - ones)[both])
    loss, slope, curve = evaluate(w)
    going = both.copy()
    while going.any():
        # Conjugate gradients for all models side by side; one that is done gets no direction.
        step, rest = np.zeros_like(w), np.where(going[:, None], -slope, 0)
        scaled = rest / curve
        direction, size = scaled.copy(), (rest * scaled).sum(1)
        first, gains, solving = size.copy(), [], going & (size > 0)
        while solving.any():
            direction[~solving] = 0
            bent = _summed(blocks, np.stack([w, direction]), bend) + penalty * direction
            length = np.where(solving, size / np.where(solving, (direction * bent).sum(1), 1), 0)
            step += length[:, None] * direction
            rest -= length[:, None] * bent
            gains.append(length * size / 2)
            scaled = rest / curve
            new = np.where(solving, (rest * scaled).sum(1), size)
            direction = scaled + (new / np.where(size > 0, size, 1))[:, None] * direction
            size = new
            late = np.sum(gains[-10:], axis=0)
            solving &= (size > 0.01 * first) & ((late > tol * loss) | (len(gains) < 10))
        promised = np.sum(gains, axis=0) if gains else np.zeros(len(w))
        share = np.ones(len(w))
        while True:
            tried = evaluate(w + share[:, None] * step)
            worse = tried[0] > loss + 1e-4 * share * (slope * step).sum(1) + 1e-12 * np.abs(loss)
            if not worse.any():
                break
            share[worse] /= 2
        w += share[:, None] * step
        going &= promised > 10 * tol * loss
        loss, slope, curve = tried
    blocks.unpersist()
    w[~both, width] = np.where(ones > 0, np.inf, -np.inf)[~both]
    return [LogisticModel(own[:width], float(own[width])) for own in w]


def logistic_probabilities(rows: DataFrame, models: list[LogisticModel], ids: list[str],
                           out: str = "probabilities") -> DataFrame:
    """``ids`` and an array column with each model's probability of label 1."""
    held = rows.sparkSession.sparkContext.broadcast(np.array([[*m.coefficients, m.intercept] for m in models]))
    source = rows.select(*ids, *sparse_columns("features"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:len(ids)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = Block.of(pa.Table.from_batches([batch]))
                margins = np.stack([block.margins(w) for w in held.value], axis=1)
                values = 1 / (1 + np.exp(-np.clip(margins, -700, 700)))
                offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(held.value))
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(ids)], pa.ListArray.from_arrays(
                    offsets, pa.array(values.ravel()))], names=[*ids, out])

    return source.mapInArrow(run, f"{schema}, {out} array<double>")
