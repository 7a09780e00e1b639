"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it has kept and is written before the
next one reads it, so a lost executor or a restart costs one stage at most. All stages but
the last return the columns of ``documents``; the last returns the pieces of the packed
sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadfit.llm import exact_copies, mixture, packing, quality_rules, shingle_join
from roadfit.llm.tables import read_table, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    return quality_rules.accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of 5-word shingles are at least 80 % alike."""
    return shingle_join.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixture.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of equal length."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table below ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
