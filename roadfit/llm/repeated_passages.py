"""Removal of passages that repeat, by hashing runs of consecutive sentences.

A text is cut into sentences: after a full stop, an exclamation or question mark and at a
line break. A sentence of ten words or more is also cut before the word with the least hash
of every ten consecutive ones, so a passage inside a long sentence is cut alike whatever
surrounds it, and any 48 words in a row hold a whole run. At each sentence, or part of one,
starts a run: two sentences, and as many more as it takes to hold ten words, since fewer
words repeat by chance. Runs are hashed, the hashes of all texts are joined, and the first
occurrence of a run stays, in the order of ids and places. Sentences that lie in a run that is
not the first go, where 25 words or more of them stand together. So a passage found in many
documents is left in one of them, whatever surrounds it, while a licence line or a phrase that
recurs by chance stays everywhere. The cuts leave out up to a few words at both ends of a
passage, hence 25 words find passages of 50 and more.

Defined cases: a null text stays null, and a text with fewer than two sentences or 25 words
is never changed. Rows with a null id are compared with nothing and stay as they are. Rows that
share an id and a text count as one and keep the same passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.llm.hashing import _BYTE, LOWER, SPACES, U64, combined, pieces, spans, utf8, word_spans
from roadfit.llm.shingle_join import Filter
from roadfit.llm.tables import read_table, written

#: Sentences and words that a run holds at least.
LEAST_SENTENCES, LEAST_WORDS = 2, 10
#: Words that must stand together in repeated runs before they are removed.
LEAST_PASSAGE = 25
#: Consecutive words of a sentence of which one starts a new part, and the steps that double a window up to it.
WINDOW, STEPS = 10, (1, 2, 4, 2)
ENDS = np.zeros(256, bool)
ENDS[[*b".!?"]] = True


def sentence_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences and runs of consecutive rows.

    Gives the byte at which each sentence starts, counted from the first row's start, the
    sentence offsets of the rows, the hash of the run that starts at each sentence, the
    sentence before which it ends, or 0 where the row ends too early for a run, and the
    number of words in each sentence.
    """
    part = data[offsets[0]:offsets[-1]]
    starts, lengths, counts = word_spans(data, offsets)
    n = len(starts)
    if not n:
        return starts, counts, np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = combined(_BYTE[LOWER[part[~SPACES[part]]]], lengths)
    lines = np.concatenate([[0], np.cumsum(part == 10)])
    new = np.ones(n, bool)
    new[1:] = ENDS[part[starts[:-1] + lengths[:-1] - 1]] | (lines[starts[1:]] > lines[starts[:-1]])
    new[counts[:-1][counts[:-1] < n]] = True
    least = hashes >> U64(32) << U64(32) | np.arange(n, dtype=U64)  # with its place, so the first of equal words counts
    for step in STEPS:
        least = np.minimum(least[:-step], least[step:])
    sentence = np.cumsum(new)
    inside = sentence[:1 - WINDOW] == sentence[WINDOW - 1:]
    new[(least[inside] & U64(0xFFFFFFFF)).astype(np.int64)] = True
    first = np.flatnonzero(new)
    ends, bounds = np.searchsorted(first, counts), np.append(first, n)
    until = np.maximum(np.searchsorted(bounds, first + LEAST_WORDS), np.arange(len(first)) + LEAST_SENTENCES)
    until[until > np.repeat(ends[1:], np.diff(ends))] = 0
    there = np.flatnonzero(until)
    run = np.zeros(len(first), U64)
    run[there] = spans(hashes, first[there], bounds[until[there]])
    return starts[first], ends, run, until, np.diff(bounds)


def long_stretches(gone: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``gone`` without its stretches of fewer than ``LEAST_PASSAGE`` words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    total = np.concatenate([[0], np.cumsum(words)])
    kept = gone.copy()
    for start, end in edges.reshape(-1, 2):
        kept[start:end] = total[end] - total[start] >= LEAST_PASSAGE
    return kept


def _runs(texts: DataFrame, wanted: Filter | None = None) -> DataFrame:
    """``(run, doc_id, place)`` of every run."""
    def work(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy()
            for a, b in pieces(offsets):
                _, ends, run, until, _ = sentence_runs(data, offsets[a:b + 1])
                hit = np.flatnonzero((until > 0) & wanted(run) if wanted else until)
                row = np.searchsorted(ends, hit, "right") - 1
                yield pa.record_batch([pa.array(run[hit].view(np.int64)), pa.array(ids[a + row]), pa.array((hit - ends[row]).astype(np.int32))],
                                      names=["run", "doc_id", "place"])
    return texts.mapInArrow(work, "run long, doc_id long, place int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed)`` for every row, with repeated passages removed."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null and text is not null")
    place = F.struct("doc_id", "place")
    repeated = written(_runs(known).groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                       .where("first != last").select("run", "first"), "runs")
    later = (_runs(known, Filter(repeated, "run")).join(repeated, "run").where(place != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("place", "run")).alias("later")))
    both = texts.join(written(later, "later"), "doc_id", "left").select(
        "doc_id", "text", F.col("later.place").alias("places"), F.col("later.run").alias("runs"))

    def clean(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            texts, totals, removed = batch.column(1).to_pylist(), [], []
            for a, b in pieces(offsets):
                starts, ends, run, until, words = sentence_runs(data, offsets[a:b + 1])
                totals += np.diff(ends).tolist()
                for i in range(a, b):
                    first, n = ends[i - a], ends[i - a + 1] - ends[i - a]
                    gone = np.zeros(n, bool)
                    for place, found in zip(batch.column(2)[i].as_py() or (), batch.column(3)[i].as_py() or (), strict=True):
                        if place < n and run[first + place].view(np.int64) == found:
                            gone[place:until[first + place] - first] = True
                    gone = long_stretches(gone, words[first:first + n])
                    removed.append(int(gone.sum()))
                    if removed[-1]:
                        text = data[offsets[i]:offsets[i + 1]].tobytes()
                        cuts = [0, *(starts[first + 1:first + n] - (offsets[i] - offsets[a])).tolist(), len(text)]
                        texts[i] = b"".join(text[s:e] for s, e, x in zip(cuts[:-1], cuts[1:], gone, strict=False) if not x).decode()
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int32()), pa.array(removed, pa.int32())],
                                  names=["doc_id", "text", "n_sentences", "n_removed"])

    return both.mapInArrow(clean, "doc_id long, text string, n_sentences int, n_removed int")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place, has."""
    return without_repeats(read_table(spark, source_dir, "documents"))
