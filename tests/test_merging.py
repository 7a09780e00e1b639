"""Merging small files: no row changes, few files remain, and a second run does nothing."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from roadfit.sources.merging import merge_report, merge_years, read_merged, year_files

STATES = ["AL", "CA", "FL", "GA", None, "NY", "TN", "TX"]


def _appended(spark, path, appends):
    """Years 2016 to 2018 and rows without one, in ``appends`` files each; 2019 in one file."""
    rows = spark.range(4000).select(
        F.concat(F.lit("id"), F.col("id") % 3900).alias("event_id"),
        F.element_at(F.array(*map(F.lit, STATES)), (F.col("id") / 4 % 8 + 1).cast("int")).alias("state"),
        (F.col("id") % 5).cast("string").alias("county"), F.when(F.col("id") % 4 > 0, F.col("id") % 4 + 2015).cast("int").alias("event_year"))
    rows = rows.union(rows.limit(7))
    rows.repartition(appends).write.partitionBy("event_year").parquet(path)
    rows.limit(50).withColumn("event_year", F.lit(2019)).coalesce(1).write.mode("append").partitionBy("event_year").parquet(path)
    return path


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select("event_id", "state", "county", "event_year").collect())


def test_years_end_with_one_file(spark, scratch_dir):
    table, merged = _appended(spark, os.path.join(scratch_dir, "t"), 6), os.path.join(scratch_dir, "m")
    report = {r["event_year"]: (r["files_before"], r["files_after"]) for r in merge_report(spark, table, merged).collect()}
    assert report == {2016: (6, 1), 2017: (6, 1), 2018: (6, 1), None: (6, 1), 2019: (1, 1)}
    assert not os.path.exists(os.path.join(merged, "event_year=2019"))
    assert _rows(read_merged(spark, table, merged, [2016, 2017, 2018, None])) == _rows(spark.read.parquet(table))
    again = os.path.join(scratch_dir, "again")
    assert merge_years(spark, merged, again) == [] and not os.path.exists(again)


def test_one_state_lies_in_few_files(spark, scratch_dir):
    table, merged = _appended(spark, os.path.join(scratch_dir, "t"), 40), os.path.join(scratch_dir, "m")
    size = max(r["bytes"] for r in year_files(spark.read.parquet(table)).collect())
    years = merge_years(spark, table, merged, target_bytes=size // 8)
    assert _rows(read_merged(spark, table, merged, years)) == _rows(spark.read.parquet(table))
    after = spark.read.parquet(merged)
    assert max(r["files"] for r in year_files(after).where("event_year = 2018").collect()) >= 7
    assert year_files(after.where("state = 'CA'")).agg(F.max("files")).first()[0] <= 3
