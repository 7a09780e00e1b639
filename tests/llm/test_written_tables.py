"""Tables written between the steps of a job."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from roadfit.llm import tables
from roadfit.llm.tables import SHUFFLE_CLEANUP, written


def _shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_shuffle_files_go_when_the_table_is_complete(spark):
    before = _shuffle_files(spark)
    numbers = spark.range(1000).repartition(4, "id")
    table = written(numbers, "numbers")
    until = time.time() + 20
    while _shuffle_files(spark) > before and time.time() < until:
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert table.count() == 1000
    assert numbers.count() == 1000  # the source can still be used


@pytest.mark.parametrize("setting", ["true", "false"])
def test_the_session_keeps_its_own_setting(spark, setting):
    own = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, setting)
    try:
        written(spark.range(3), "few")
        assert spark.conf.get(SHUFFLE_CLEANUP) == setting
        with pytest.raises(Exception, match="no such row"):
            written(spark.range(3).select(F.raise_error(F.lit("no such row")).alias("x").cast("string")), "broken")
        assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, own)


def test_stored_rows_get_keys_without_a_copy(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "some texts")
    spark.range(300).selectExpr("id % 7 AS doc_id", "'same' AS text").repartition(3).write.parquet(path)
    stored, names = spark.read.parquet(path), []
    monkeypatch.setattr(tables, "written", lambda df, name, write=tables.written: names.append(name) or write(df, name))
    for docs, steps in ((stored, ["files"]), (stored.where("doc_id > 2"), ["keyed"]), (stored.union(stored), ["keyed"])):
        names.clear()
        keyed = tables.with_row_keys(docs)
        assert names == steps and keyed.columns == ["doc_id", "text", tables.ROW_KEY]
        assert keyed.count() == keyed.select(tables.ROW_KEY).distinct().count() == docs.count()
