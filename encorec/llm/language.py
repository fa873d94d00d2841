"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word's letters forwards and backwards, labels every byte with language
probabilities, and a document's probabilities are the mean over its bytes. Its state starts
anew at each word, so a word that occurs again in a task is not computed again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encorec.llm.sampling import fold, labelled_sample, text_hash
from encorec.llm.words import WordTable, byte_matrix, map_texts, sum_by_text
from encorec.session import reliable

UNDETERMINED = "und"
HIDDEN = 16
WIDTH = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word)).lower()


class ByteTagger:
    """Gated recurrent units in both directions and a softmax over languages at each byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.p: dict[str, np.ndarray] = {"out_b": np.zeros(len(languages), np.float32)}
        for d in ("fwd", "bwd"):
            self.p[f"{d}_in"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.p[f"{d}_rec"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.p[f"{d}_out"] = rng.normal(0, 0.3, (hidden, len(languages))).astype(np.float32)

    def _run(self, d: str, x: np.ndarray, active: np.ndarray, tape: list | None = None) -> np.ndarray:
        """States after each byte; rows are sorted by falling length and ``active`` counts them per step."""
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        states = np.zeros((x.shape[1], len(x), n), np.float32)
        for t, k in enumerate(active):
            gates, rec = self.p[f"{d}_in"][x[:k, t]], h[:k] @ self.p[f"{d}_rec"]
            zr = _sigmoid(gates[:, :2 * n] + rec[:, :2 * n])
            z, r = zr[:, :n], zr[:, n:]
            c = np.tanh(gates[:, 2 * n:] + r * rec[:, 2 * n:])
            if tape is not None:
                tape.append((k, h[:k].copy(), z, r, c, rec[:, 2 * n:]))
            h[:k] = c + z * (h[:k] - c)
            states[t, :k] = h[:k]
        return states

    def _back(self, d: str, x: np.ndarray, tape: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients through time, given those of the states."""
        n, dh = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        g_in, g_rec = np.zeros_like(self.p[f"{d}_in"]), np.zeros_like(self.p[f"{d}_rec"])
        for t in range(len(tape) - 1, -1, -1):
            k, h, z, r, c, rec = tape[t]
            g = dh[:k] + grad[t, :k]
            dc = g * (1 - z) * (1 - c * c)
            gates = np.concatenate([g * (h - c) * z * (1 - z), dc * rec * r * (1 - r), dc], 1)
            through = gates.copy()
            through[:, 2 * n:] *= r
            np.add.at(g_in, x[:k, t], gates)
            g_rec += h.T @ through
            dh[:k] = g * z + through @ self.p[f"{d}_rec"].T
        return {f"{d}_in": g_in, f"{d}_rec": g_rec}

    def _label(self, x: np.ndarray, lengths: np.ndarray, tapes: dict | None = None):
        """Byte probabilities (step, row, language), with both directions' states."""
        active = [int((lengths > t).sum()) for t in range(int(lengths.max()))]
        turn = lengths[:, None] - 1 - np.arange(len(active))
        turned = np.take_along_axis(x, np.maximum(turn, 0), 1)
        f = self._run("fwd", x[:, :len(active)], active, tapes and tapes["fwd"][1])
        b = self._run("bwd", turned, active, tapes and tapes["bwd"][1])
        at = np.maximum(turn.T, 0)[:, :, None]
        b = np.take_along_axis(b, at, 0)
        logits = f @ self.p["fwd_out"] + b @ self.p["bwd_out"] + self.p["out_b"]
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True), f, b, at, turned, np.arange(len(active))[:, None] < lengths

    def word_sums(self, words: list[str]) -> np.ndarray:
        """Per word: the sum of its bytes' probabilities for each language, then its number of letter bytes."""
        matrix, lengths, owner = byte_matrix([letters(w) for w in words], WIDTH)
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        order = np.argsort(-lengths, kind="stable")
        for rows in np.array_split(order, -(-len(order) // 4096)) if len(order) else []:
            p, *_, mask = self._label(matrix[rows], lengths[rows])
            np.add.at(sums[:, :-1], owner[rows], np.einsum("tbl,tb->bl", p, mask.astype(np.float32)))
            np.add.at(sums[:, -1], owner[rows], lengths[rows].astype(np.float32))
        return sums

    def fit(self, words: list[str], labels: np.ndarray, epochs: int = 4, batch: int = 256, rate: float = 0.01,
            seed: int = 5) -> ByteTagger:
        """Backpropagation through time with Adam steps on the cross-entropy of every byte."""
        matrix, lengths, owner = byte_matrix(words, WIDTH)
        rng, first, second, step = np.random.default_rng(seed), {}, {}, 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(matrix)), max(1, len(matrix) // batch)):
                rows = rows[np.argsort(-lengths[rows], kind="stable")]
                x, y = matrix[rows], labels[owner[rows]]
                tapes = {d: (d, []) for d in ("fwd", "bwd")}
                p, f, b, at, turned, mask = self._label(x, lengths[rows], tapes)
                p[:, np.arange(len(rows)), y] -= 1
                g = (p * mask[:, :, None] / mask.sum()).astype(np.float32)
                flat = g.reshape(-1, g.shape[2])
                grads = {"out_b": flat.sum(0), "fwd_out": f.reshape(-1, self.hidden).T @ flat,
                         "bwd_out": b.reshape(-1, self.hidden).T @ flat}
                back = g @ self.p["bwd_out"].T
                own = np.zeros_like(back)
                np.put_along_axis(own, np.where(mask[:, :, None], at, np.arange(len(mask))[:, None, None]), back, 0)
                grads |= self._back("fwd", x, tapes["fwd"][1], g @ self.p["fwd_out"].T)
                grads |= self._back("bwd", turned, tapes["bwd"][1], own)
                step += 1
                speed = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, v in grads.items():
                    first[k] = 0.9 * first.get(k, 0) + 0.1 * v
                    second[k] = 0.999 * second.get(k, 0) + 0.001 * v * v
                    self.p[k] -= (speed * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return self


def fit_tagger(labelled: DataFrame, per_language: int = 400, most_chars: int = 2000,
               words_per_language: int = 12_000) -> ByteTagger | None:
    """Train on the words of at most ``per_language`` excerpts of each language; None without labelled text."""
    rng, words = np.random.default_rng(1), {}
    for text, lang in labelled_sample(labelled, "lang", per_language, most_chars):
        words.setdefault(lang, []).extend(filter(None, map(letters, text.split())))
    words = {k: v for k, v in sorted(words.items()) if v}
    if not words:
        return None
    chosen, labels = [], []
    for i, found in enumerate(words.values()):
        picked = rng.choice(len(found), min(len(found), words_per_language), replace=False)
        chosen += [found[j] for j in picked]
        labels += [i] * len(picked)
    return ByteTagger(list(words)).fit(chosen, np.array(labels))


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, marks: list[str] = []) -> DataFrame:
    """Per document: doc_id, the columns ``marks``, lang_pred and score, the mean probability of that language over all bytes.

    A null text or one without letters is ``und`` with score 0, and so is every text when there
    is no tagger. Repeated rows get equal results; other columns are ignored.
    """
    languages = np.array([*(tagger.languages if tagger else []), UNDETERMINED], dtype=object)

    def make() -> Callable[[list[str]], list]:
        table = WordTable(tagger.word_sums) if tagger else None

        def score(texts: list[str]) -> list:
            if table is None:
                return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
            codes, bounds = table.read(texts)
            sums = sum_by_text(table.rows[codes], bounds)
            known = sums[:, -1] > 0
            mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            best = np.where(known, mean.argmax(1), len(languages) - 1)
            return [languages[best], np.where(known, np.clip(mean.max(1), 0, 1), 0.0)]

        return score

    return map_texts(docs, ["doc_id", *marks], "lang_pred string, score double", make)


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of the training."""
    tagger = fit_tagger(docs.filter(fold(5) != 0))
    return identify_languages(docs, tagger).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


# A mean probability below this is no more than a guess among a few languages.
LEAST_SCORE = 0.3


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Texts without letters go, and those of no clear language. Without labelled texts, and for
    rows without doc_id, only the first rule holds. A row goes by its doc_id and text, so different
    texts under one doc_id are judged apart.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    tagger = fit_tagger(docs)
    if tagger is None:
        return lettered
    named = docs.select("doc_id", "text", text_hash().alias("_text"))
    unclear = reliable(identify_languages(named, tagger, ["_text"])
                       .filter((F.col("score") < LEAST_SCORE) & F.col("doc_id").isNotNull())
                       .select(F.col("doc_id").alias("_id"), "_text"))
    return lettered.join(unclear, (lettered["doc_id"] == unclear["_id"]) & (text_hash() == unclear["_text"]), "left_anti")
