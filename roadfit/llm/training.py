"""Samples of labelled texts and models fitted in one task.

A model is fitted on a sample of bounded size, which one task can hold whatever the size
of the corpus; everything a model is applied to is spread over the cluster. The sample
takes the same number of texts of every class, chosen by a hash of their ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(folds: int, id_column: str = "doc_id") -> Column:
    """The fold of a row, from 0 to ``folds`` - 1: CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(y, text)`` of at most ``per_class`` texts labelled 1 and as many labelled 0.

    Only ids are sorted and broadcast, at most twice ``per_class`` of them.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id is not null")
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("y", "text"))


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """``fit`` applied to all rows of a bounded ``sample`` in one task; its result comes to the driver."""
    schema = pa.schema([(f.name, {"string": pa.string(), "int": pa.int32(), "array<int>": pa.list_(pa.int32())}[f.dataType.simpleString()])
                        for f in sample.schema])

    def run(batches):
        rows = [pa.Table.from_batches([b]).cast(schema) for b in batches]
        yield pa.record_batch([pa.array([pickle.dumps(fit(pa.concat_tables(rows) if rows else schema.empty_table()))], pa.binary())],
                              names=["model"])

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row[0]) if row else fit(schema.empty_table())  # Spark runs no task for an empty sample


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scored(docs: DataFrame, held_out: Column, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row, with ``score`` applied to batches of texts."""
    def run(batches):
        for batch in batches:
            scores = score(batch.column(2)).astype(np.float64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
