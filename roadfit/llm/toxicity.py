"""Toxicity scores from a sparse logistic regression fitted by FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them. Follow the
regularised leader gives every coordinate its own rate, so rare and frequent n-grams both
learn, and its L1 term keeps all weights at zero that the labels don't support. What is
left is a short list of weights that every task can hold.

Defined cases: null and empty texts, and those without a known n-gram, get the model's
base score. Without labels that is 0.5. Null labels and labels of unknown documents are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from roadfit.llm.hashing import U64, distinct, mix, pieces, utf8, words
from roadfit.llm.tables import read_table
from roadfit.llm.training import fitted, id_fold, labelled_sample, logistic, scored

BITS = 20
#: The most texts of each class that the model is fitted on.
PER_CLASS = 6000
PASSES = 6
ALPHA, BETA, L1, L2 = 3.0, 1.0, 10.0, 1.0

#: Every ASCII byte but letters and digits ends a word, so marks around it don't hide it.
NOT_WORD = np.arange(256) < 128
NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def features(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as their features, each once, and the offsets of the texts.

    With ``known``, a flag for each feature, the others are left out.
    """
    data, offsets = utf8(texts)
    for a, b in pieces(offsets):
        hashes, counts = words(data, offsets[a:b + 1], NOT_WORD)
        row = np.repeat(np.arange(b - a), np.diff(counts))
        kinds = [(hashes, row)]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            kinds.append((mix(hashes[:-gap] * U64(3 + 2 * gap) + hashes[gap:])[same], row[gap:][same]))
        found = np.concatenate([x >> U64(64 - BITS) for x, _ in kinds])
        row = np.concatenate([r for _, r in kinds])
        if known is not None:
            found, row = found[known[found]], row[known[found]]
        order = np.argsort(row, kind="stable")
        yield distinct(found[order], np.searchsorted(row[order], np.arange(b - a + 1)))


def fit(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, float]:
    """The features with a weight, their weights and the bias from ``(y, text)``."""
    y = (rows["y"].to_numpy() == 1).astype(float)
    found = [x[s:e] for chunk in rows["text"].chunks for x, ends in features(chunk) for s, e in zip(ends[:-1], ends[1:], strict=True)]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    found = [np.append(x, U64(1 << BITS)) for x in found]

    def weights(at) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) <= L1, 0.0, w)

    # Both classes weigh the same in all, however rare one is among the labels.
    share = y.mean() if len(y) else 0.5
    weight = np.where(y == 1, 1 - share, share) * 2 if 0 < share < 1 else np.ones(len(y))
    random = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in random.permutation(len(y)):
            at = found[i]
            w = weights(at)
            slope = weight[i] * (logistic(w.sum()) - y[i])
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return kept, w[kept], float(w[-1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, held_out: Column, label: str = "toxic") -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; the model learns from labelled rows where ``learn`` holds."""
    model = docs.sparkSession.sparkContext.broadcast(
        fitted(labelled_sample(docs.where(learn), labels.where(learn), label, PER_CLASS), fit))

    def score(texts: pa.Array) -> np.ndarray:
        kept, weights, bias = model.value
        table = np.zeros(1 << BITS)
        table[kept] = weights
        sums = []
        for x, ends in features(texts, table != 0):
            sums.append(np.diff(np.concatenate([[0.0], np.cumsum(table[x])])[ends]))
        return logistic(np.concatenate([*sums, np.zeros(0)]) + bias)

    return scored(docs, held_out, score)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the training."""
    held_out = id_fold(5) == 0
    return toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out, held_out)
