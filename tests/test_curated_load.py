"""The curated national load: seed plus yearly appends, resumable and rerunnable."""

from __future__ import annotations

import os

from roadfit.plans.national import load_curated_by_year

RAW_COLUMNS = ["event_id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng", "distance_mi",
               "description", "street", "city", "county", "state", "zipcode", "timezone", "temperature_f",
               "weather_condition", "sunrise_sunset", "junction", "crossing", "traffic_signal", "stop"]


def _raw(spark):
    times = ["2016-02-01 08:00:00", "2016-05-01T09:30:00", "2017-03-03 10:00:00.000000000", "2018-12-31 23:59:59",
             "2018-12-31 23:59:59", "not a time", None]
    rows = []
    for i, t in enumerate(times):
        rows.append((f"A-{i}", "Source1", 2, t, None, 36.3, -87.3, 0.1, "d", "MAPLE RD", "Kessridge ", "Tallow", "TN",
                     "37000", "US/Central", 50.0, "Clear", "Day", "TRUE", "false", "True", "no"))
    rows.append(rows[3])   # a batch delivered twice
    schema = ", ".join(f"{c} {'int' if c == 'severity' else 'double' if c in ('start_lat', 'start_lng', 'distance_mi', 'temperature_f') else 'string'}"
                       for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _table(spark, path):
    return sorted((r["event_id"], r["event_year"], r["junction"], r["stop"]) for r in spark.read.parquet(path).collect())


def test_seed_then_appends_resume_and_rerun(spark, scratch_dir):
    raw = _raw(spark)
    one_shot = os.path.join(scratch_dir, "one")
    assert load_curated_by_year(spark, raw, one_shot, "feed") == ["2016", "2017", "2018", "unparsed"]
    want = _table(spark, one_shot)
    assert len(want) == 8 and sum(1 for r in want if r[1] is None) == 2
    assert ("A-0", 2016, True, False) in want

    stepped = os.path.join(scratch_dir, "stepped")
    assert load_curated_by_year(spark, raw, stepped, "feed", years=[2016]) == ["2016", "unparsed"]
    # A restart resumes with the years not yet written and duplicates nothing.
    assert load_curated_by_year(spark, raw, stepped, "feed") == ["2017", "2018"]
    assert load_curated_by_year(spark, raw, stepped, "feed") == []
    assert _table(spark, stepped) == want
    # Rerunning one year replaces only that year's partition.
    assert load_curated_by_year(spark, raw, stepped, "feed", years=[2017], resume=False) == ["2017", "unparsed"]
    assert _table(spark, stepped) == want
