"""Quality classifier on supervised subword embeddings.

A document is the average of learned vectors of its words and their character n-grams, hashed
into a fixed table; a softmax over that average gives the class.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encorec.llm.sampling import fold, labelled_sample, with_labels
from encorec.llm.words import WordTable, byte_matrix, map_texts, sum_by_text

BUCKETS = 1 << 17
WIDTH = 24
# A word equal to the one before it is read as this sign: repetition itself is a feature.
AGAIN = "\x00again"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets of each word and its 3- to 5-byte n-grams with word ends, and the word of each."""
    matrix, lengths, owner = byte_matrix([f"<{w}>" for w in words], WIDTH)
    step = np.uint64(0x9E3779B97F4A7C15)
    buckets, owners, rolling = [], [], np.zeros(matrix.shape, np.uint64)
    values = matrix.astype(np.uint64) + np.uint64(1)
    whole = np.zeros(len(matrix), np.uint64)
    for t in range(matrix.shape[1]):
        whole = np.where(t < lengths, (whole + values[:, t]) * step, whole)
    buckets.append(whole ^ (whole >> np.uint64(29)))
    owners.append(owner)
    for n in range(1, 6):
        rolling = (rolling[:, :matrix.shape[1] - n + 1] + values[:, n - 1:]) * step
        if n >= 3:
            inside = np.arange(rolling.shape[1]) + n <= lengths[:, None]
            found = rolling[inside] + np.uint64(n)
            buckets.append(found ^ (found >> np.uint64(31)))
            owners.append(np.repeat(owner, inside.sum(1)))
        rolling = rolling[:, :-1] if rolling.shape[1] > matrix.shape[1] - n else rolling
    return ((np.concatenate(buckets) >> np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


class SubwordClassifier:
    """Two-class softmax over averaged subword vectors."""

    def __init__(self, size: int = 12, seed: int = 2):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
        self.out, self.bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.5) -> SubwordClassifier:
        """Stochastic gradient descent, one document at a time with a falling rate."""
        docs = []
        for text in texts:
            words = text.split()
            words = [AGAIN if a == b else a for a, b in zip(words, [None, *words])]
            docs.append(np.unique(subwords(words)[0], return_counts=True) if words else None)
        rng, done = np.random.default_rng(4), 0
        for _ in range(epochs):
            for i in rng.permutation(len(docs)):
                speed = rate * (1 - done / (epochs * len(docs)))
                done += 1
                rows, weights = docs[i] if docs[i] else (np.zeros(0, np.int64), np.zeros(0))
                share = (weights / max(weights.sum(), 1)).astype(np.float32)
                mean = share @ self.vectors[rows]
                logits = mean @ self.out + self.bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                back = self.out @ error
                self.out -= speed * np.outer(mean, error)
                self.bias -= 0.1 * speed * error
                # the mean spreads a step over all n-grams; scaling by their number's root keeps rare ones learning
                self.vectors[rows] -= speed * np.sqrt(len(rows)) * share[:, None] * back
        return self

    def margins(self) -> np.ndarray:
        """Each bucket's part in the difference of the two classes' logits."""
        return self.vectors @ (self.out[:, 1] - self.out[:, 0])


def fit_quality(labelled: DataFrame, per_class: int = 2000, most_chars: int = 4000,
                texts: DataFrame | None = None) -> SubwordClassifier | None:
    """Train on at most ``per_class`` excerpts of each label 0 or 1 in column ``quality``; None without both.

    ``labelled`` and ``texts`` are as in :func:`labelled_sample`. Classes keep their shares: of the smaller
    sample as many are taken as the labelled rows imply.
    """
    sizes = {int(r.quality): r["count"] for r in labelled.filter("quality in (0, 1)").groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    sample = labelled_sample(labelled.filter("quality in (0, 1)"), "quality", per_class, most_chars, texts)
    model = SubwordClassifier().fit([t for t, _ in sample], [int(y) for _, y in sample])
    held = np.bincount([int(y) for _, y in sample], minlength=2)
    model.bias += np.log([sizes[0] / held[0], sizes[1] / held[1]]).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: SubwordClassifier | None) -> DataFrame:
    """Per document: doc_id and score, the probability of label 1 for the whole text.

    Null and empty texts get the share of label 1; without a model every score is 0.5.
    """
    margins = model.margins() if model else np.zeros(BUCKETS, np.float32)
    base = float(model.bias[1] - model.bias[0]) if model else 0.0

    def make() -> Callable[[list[str]], list]:
        def compute(words: list[str]) -> np.ndarray:
            buckets, owner = subwords(words)
            return np.stack([np.bincount(owner, margins[buckets], len(words)), np.bincount(owner, minlength=len(words))], 1)

        table, again = WordTable(compute), compute([AGAIN])[0]

        def score(texts: list[str]) -> list:
            codes, bounds = table.read(texts)
            rows = table.rows[codes]
            repeated = np.flatnonzero(codes[1:] == codes[:-1]) + 1
            rows[repeated[~np.isin(repeated, bounds)]] = again
            sums = sum_by_text(rows, bounds)
            return [1 / (1 + np.exp(-np.clip(base + sums[:, 0] / np.maximum(sums[:, 1], 1), -40, 40)))]

        return score

    return map_texts(docs, ["doc_id"], "score double", make)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; a quarter of the documents is held out of the training."""
    train = docs.select("doc_id", "text").filter(fold(4) != 2)
    marked = with_labels(train, labels, "quality")
    scored = score_quality(docs, fit_quality(marked, texts=train))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
