"""New and corrected feed files: what is loaded, what is left alone, and a stop midway."""

from __future__ import annotations

import collections
import os

import pytest

from roadfit.operators import conform
from roadfit.plans import feed_changes
from roadfit.plans.feed_changes import current_events, load_changed_files, load_changes

SCHEMA = ("event_id string, source string, severity int, start_time string, end_time string, start_lat double, start_lng double, "
          "street string, city string, county string, state string, zipcode string, sunrise_sunset string, weather_condition string, "
          "junction string, crossing string, traffic_signal string, stop string")


def _deliver(spark, landing, name, events):
    rows = [(i, "s", 2, t, None, 36.0, None, "MAPLE RD", None, "Tallow", "TN", "37000", "Day", "Clear", "True", "no", None, "false")
            for i, t in events]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(os.path.join(landing, name))


def _rows(df):
    return collections.Counter(map(tuple, df.select(*conform.CURATED_COLUMNS).collect()))


def _one_load(spark, landing):
    return _rows(conform.curate_national(spark.read.option("recursiveFileLookup", True).parquet(landing)))


def _changes(spark, table):
    return sorted(map(tuple, load_changes(spark, table).collect()), key=str)


def test_new_and_corrected_files(spark, scratch_dir, monkeypatch):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "events")
    first = [("a", "2016-01-01 08:00:00"), ("a", "2016-01-01 08:00:00"), ("b", "2017-01-01 08:00:00"), ("c", None), ("c", "no time")]
    _deliver(spark, landing, "one", first)
    assert load_changed_files(spark, landing, table) == ["one"]
    assert _changes(spark, table) == [(1, 2016, 2, 0, 2), (1, 2017, 1, 0, 1), (1, None, 2, 0, 2)]

    _deliver(spark, landing, "two", [("d", "2016-05-01 08:00:00")])
    assert load_changed_files(spark, landing, table) == ["two"]
    assert load_changed_files(spark, landing, table) == []
    assert _rows(current_events(spark, table)) == _one_load(spark, landing)

    # The same rows in another order, delivered again: logged, but no year changes or is written.
    _deliver(spark, landing, "one", first[::-1])
    assert load_changed_files(spark, landing, table) == ["one"]
    assert len(os.listdir(os.path.join(table, "rows"))) == 2

    # A correction that stops before its log entry leaves the table as it was, and is repeated.
    before = _rows(current_events(spark, table))
    _deliver(spark, landing, "one", [first[0], first[2], ("e", "2018-01-01 08:00:00")])
    written = feed_changes.files.write_partitioned

    def stop_after_writing(*args, **kwargs):
        written(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(feed_changes.files, "write_partitioned", stop_after_writing)
        with pytest.raises(KeyboardInterrupt):
            load_changed_files(spark, landing, table)
    assert _rows(current_events(spark, table)) == before
    assert load_changed_files(spark, landing, table) == ["one"]
    assert _rows(current_events(spark, table)) == _one_load(spark, landing)
    assert [c for c in _changes(spark, table) if c[0] == 4] == [(4, 2016, 0, 1, 2), (4, 2018, 1, 0, 1), (4, None, 0, 2, 0)]
    newest = [f for f in os.listdir(os.path.join(table, "rows")) if f.startswith("load=4-")]
    assert all("event_year=2017" not in os.listdir(os.path.join(table, "rows", f)) for f in newest)


def test_file_without_rows(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "events")
    _deliver(spark, landing, "none", [])
    assert load_changed_files(spark, landing, table) == ["none"]
    assert load_changed_files(spark, landing, table) == []
    assert _changes(spark, table) == [] and current_events(spark, table).count() == 0
