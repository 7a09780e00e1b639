"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Each byte becomes a short vector; filters of
several widths slide over them, each keeps its strongest response in the window, and a
softmax turns the responses into a probability for each language. A text's language is the
one with the highest mean probability over all its windows. The network is trained in
numpy on one window of each text of a sample, and applied to whole batches of windows.

Defined cases: a null text, or one without a letter, is ``und`` with a score of 0. Without
any labelled text every text is ``und``. A null language is not learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.llm.hashing import utf8
from roadfit.llm.tables import read_table
from roadfit.llm.training import fitted, id_fold

LENGTH = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
VECTOR = 6
#: The network is trained on at most this many texts of each language: so many from each of so many parts.
#: Spark then cuts every part down before it moves rows, and no task sorts a whole language.
PARTS, PER_PART = 60, 25
PASSES, BATCH, RATE = 12, 64, 0.01
#: Windows put through the network at once.
AT_ONCE = 128
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as rows of bytes, the last of a text filled with zeros, and the text of each."""
    data, offsets = utf8(texts)
    lengths = np.diff(offsets)
    per_text = np.maximum(-(-lengths // LENGTH), 1)
    text = np.repeat(np.arange(len(lengths)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (offsets[:-1][text] + number * LENGTH)[:, None] + np.arange(LENGTH)
    inside = place < offsets[1:][text][:, None]
    return np.where(inside, data[np.minimum(place, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.uint8), text


class Network:
    """Parameters: byte vectors, one filter matrix for all widths, filter biases and the softmax layer."""

    def __init__(self, languages: list[str]):
        random = np.random.default_rng(7)
        self.languages = languages
        n, widest = FILTERS * len(WIDTHS), max(WIDTHS)
        # A narrow filter is a wide one whose last rows stay zero.
        self.mask = np.concatenate([np.repeat(np.arange(widest) < w, VECTOR)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1)
        shapes = {"bytes": (256, VECTOR), "filters": (widest * VECTOR, n), "bias": (n,), "out": (n, len(languages)), "out_bias": (len(languages),)}
        self.p = {k: (random.normal(0, 0.3, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self.p["filters"] *= self.mask

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.p["bytes"][rows]
        spans = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(rows), -1), max(WIDTHS) * VECTOR, axis=1)[:, ::VECTOR]
        spans = np.ascontiguousarray(spans)
        return spans, (spans.reshape(-1, spans.shape[2]) @ self.p["filters"]).reshape(len(rows), spans.shape[1], -1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.p["bias"], 0) @ self.p["out"] + self.p["out_bias"]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.probabilities(self.responses(rows[i:i + AT_ONCE])[1].max(axis=1)) for i in range(0, len(rows), AT_ONCE)])

    def gradients(self, rows: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss for one batch."""
        spans, found = self.responses(rows)
        best = found.argmax(axis=1)
        pooled = np.take_along_axis(found, best[:, None], axis=1)[:, 0]
        active = np.maximum(pooled + self.p["bias"], 0)
        error = self.probabilities(pooled)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.p["out"].T) * (active > 0)
        chosen = spans[np.arange(len(rows))[:, None], best]
        slopes = {"out": active.T @ error, "out_bias": error.sum(axis=0), "bias": back.sum(axis=0),
                  "filters": np.einsum("bfd,bf->df", chosen, back) * self.mask, "bytes": np.zeros_like(self.p["bytes"])}
        to_bytes = (back[:, :, None] * self.p["filters"].T).reshape(*back.shape, max(WIDTHS), VECTOR)
        used = rows[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(slopes["bytes"], used, to_bytes)
        return slopes


def fit(rows: pa.Table) -> Network | None:
    """A network trained with Adam on one window of each text of ``(lang, text)``."""
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return None
    model, random = Network(names), np.random.default_rng(7)
    cut, text = windows(rows["text"].combine_chunks())
    cut = cut[np.flatnonzero(np.diff(text, prepend=-1))]
    y = np.searchsorted(np.array(names), np.array(rows["lang"].to_pylist()))
    first, second, step = {k: 0 for k in model.p}, {k: 0 for k in model.p}, 0
    for _ in range(PASSES):
        for part in np.array_split(random.permutation(len(y)), -(-len(y) // BATCH)):
            step += 1
            for k, slope in model.gradients(cut[part], y[part]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                model.p[k] -= (RATE * move).astype(np.float32)
    return model


def languages(docs: DataFrame, learn: Column, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``; the network learns from rows where ``learn`` holds."""
    text = F.col("text").cast("string")
    # One stretch of each text, from a place set by its id, is enough to learn from.
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length(text) - LENGTH, F.lit(1))).cast("int") + 1
    stretch = (docs.where(learn & F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
               .select("doc_id", F.col("lang").cast("string").alias("lang"), F.substring(text, start, F.lit(LENGTH)).alias("text")))
    order = Window.partitionBy("lang", "part").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (stretch.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS))).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= PER_PART).select("lang", "text"))
    model = docs.sparkSession.sparkContext.broadcast(fitted(sample, fit))

    def run(batches):
        for batch in batches:
            network, n = model.value, len(batch)
            clear = batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
            names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
            asked = np.flatnonzero(clear) if network else []
            for part in np.array_split(asked, max(1, batch.column(2).nbytes >> 21)) if len(asked) else []:
                if not len(part):
                    continue
                cut, text = windows(batch.column(2).take(pa.array(part)))
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                mean = np.add.reduceat(network.predict(cut), starts, axis=0) / np.diff(starts, append=len(text))[:, None]
                names[part] = np.array(network.languages, object)[mean.argmax(axis=1)]
                scores[part] = np.minimum(mean.max(axis=1), 1)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores)],
                                  names=["doc_id", "held_out", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"),
                        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of the training."""
    held_out = id_fold(3) == 1
    return languages(read_table(spark, source_dir, "documents"), ~held_out, held_out)
