"""Quality scores from a naive Bayes support vector machine.

A text is the set of n-grams found in it. Each n-gram's indicator is scaled by the
logarithm of how much more often it occurs in good texts than in bad ones, the count part
of naive Bayes, and a linear model with hinge loss is fitted on these vectors by dual
coordinate descent. The n-grams are byte trigrams, which see symbols, case and markup in
any language, and two marks of how much of the text repeats word n-grams.

Defined cases: null and empty texts get the score of a text without n-grams. Without
labels every score is 0.5, and with labels of one class it is that class. Labels of
unknown documents and null labels are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from roadfit.llm.hashing import distinct, ngrams, pieces, utf8, words
from roadfit.llm.tables import read_table
from roadfit.llm.training import fitted, id_fold, labelled_sample, logistic, scored

BUCKETS = 1 << 16
#: Features: hashed byte trigrams, then eleven steps of each mark of repetition, then the bias.
FEATURES = BUCKETS + 22 + 1
#: The most texts of each class that the model is fitted on.
PER_CLASS = 4000
PASSES = 12
COST = 1.0


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features present in each text, in order."""
    data, offsets = utf8(texts)
    for a, b in pieces(offsets):
        hashes, counts = words(data, offsets[a:b + 1])
        runs, run_ends = ngrams(hashes, counts, 4, whole=False)
        _, new_ends = distinct(runs, run_ends)
        follows = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
        part = data[offsets[a]:offsets[b]].astype(np.uint32)
        grams = ((part[:-2] << 16) + (part[1:-1] << 8) + part[2:]) * np.uint32(2654435761) >> 16 if len(part) > 2 else part[:0]
        for i in range(b - a):
            start, end = offsets[a + i] - offsets[a], offsets[a + i + 1] - offsets[a]
            present = np.zeros(FEATURES, bool)
            present[grams[start:max(start, end - 2)]] = True
            first, last = counts[i], counts[i + 1]
            if last - first > 1:
                present[BUCKETS + int(10 * (follows[last - 1] - follows[first]) / (last - first - 1))] = True
            if run_ends[i + 1] > run_ends[i]:
                present[BUCKETS + 11 + int(10 - 10 * (new_ends[i + 1] - new_ends[i]) / (run_ends[i + 1] - run_ends[i]))] = True
            present[-1] = True
            yield np.flatnonzero(present)


def fit(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios and weights from ``(y, text)``."""
    y = np.where(rows["y"].to_numpy() == 1, 1.0, -1.0)
    ratios, weights = np.zeros(FEATURES), np.zeros(FEATURES)
    if abs(y.sum()) == len(y):  # no labels, or one class: no n-gram tells anything
        ratios[-1], weights[-1] = 1, 15 * np.sign(y.sum())
        return ratios, weights
    found = [x for chunk in rows["text"].chunks for x in indicators(chunk)]
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    for own, features in zip(y, found, strict=True):
        (good if own > 0 else bad)[features] += 1
    ratios = np.log((good / good[:-1].sum()) / (bad / bad[:-1].sum()))
    ratios[-1] = 1
    lengths = [np.sqrt((ratios[x] ** 2).sum()) for x in found]
    alpha, random = np.zeros(len(y)), np.random.default_rng(7)
    for _ in range(PASSES):
        for i in random.permutation(len(y)):
            # Vectors have length one, so the step along coordinate i needs no further scaling.
            x = ratios[found[i]] / lengths[i]
            new = min(max(alpha[i] + 1 - y[i] * (weights[found[i]] @ x), 0.0), COST)
            weights[found[i]] += (new - alpha[i]) * y[i] * x
            alpha[i] = new
    return ratios, weights


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, held_out: Column, label: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; the model learns from labelled rows where ``learn`` holds."""
    ratios, weights = fitted(labelled_sample(docs.where(learn), labels.where(learn), label, PER_CLASS), fit)
    model = docs.sparkSession.sparkContext.broadcast((ratios * weights, ratios**2))

    def score(texts: pa.Array) -> np.ndarray:
        votes, squares = model.value
        return logistic(2 * np.array([votes[x].sum() / np.sqrt(squares[x].sum()) for x in indicators(texts)]))

    return scored(docs, held_out, score)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of the training."""
    held_out = id_fold(3) == 1
    return quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out, held_out)
