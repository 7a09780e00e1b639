"""Reports recomputed in pandas from the rows that they group, on the odd and small tables."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadfit.operators import audit
from roadfit.plans import census, fitness, national, regional, study


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def _half_up(a: int, b: int, places: str = "0.1", scale: int = 100) -> float | None:
    return float((Decimal(scale * int(a)) / int(b)).quantize(Decimal(places), ROUND_HALF_UP)) if b else None


def test_recall_by_hour_adds_up(spark, tables):
    rows = census.recall_by_hour(spark, tables).collect()
    assert sorted(-1 if r["hour"] is None else r["hour"] for r in rows) == list(range(-1, 24))
    total = census.event_recall(spark, tables).first()
    assert all(sum(r[c] for r in rows) == total[c] for c in ("benchmark_n", "matched_n", "unmatched_n"))
    assert all(r["pct_missing"] == _half_up(r["unmatched_n"], r["benchmark_n"]) for r in rows)


def test_fatal_roadways(spark, tables):
    crashes = study.city_census(spark, tables).select("roadway", "fatalities").toPandas()
    want = {None if pd.isna(k) else k: (len(g), g["fatalities"].sum()) for k, g in crashes.groupby("roadway", dropna=False)}
    assert {r["roadway"]: (r["crashes"], r["deaths"]) for r in census.fatal_roadways(spark, tables).collect()} == want


def test_manner_figure_hides_unknown_but_counts_it(spark, tables):
    counts = study.city_silver(spark, tables).toPandas()["manner_of_collision"].value_counts()
    shown = sorted(((-n, manner) for manner, n in counts.items() if manner != "Unknown"))[:7]
    want = [(i, regional.MANNER_LABELS.get(m, m), -n, _half_up(-n, counts.sum())) for i, (n, m) in enumerate(shown, 1)]
    assert sorted(tuple(r) for r in regional.manner_figure(spark, tables).collect()) == want


def test_state_road_report(spark, tables):
    rows = study.in_city_classified(spark, tables).where(F.col("agency").startswith("TDOT")).collect()
    groups = {("feature", f, None): [] for f in ("junction", "crossing", "traffic_signal", "stop")}
    for r in rows:
        keys = [("year", r["start_time"][:4], None), ("road", r["seg_name"], r["route_stat"]),
                ("daylight", r["sunrise_sunset"], None), ("weather", r["weather_condition"], None)]
        keys += [k for k in list(groups)[:4] if (r[k[1]] or "").lower() == "true"]
        for key in keys:
            groups.setdefault(key, []).append(r["severity"])
    want = {}
    for key, found in groups.items():
        rated = [s for s in found if s is not None]
        serious = sum(s >= 3 for s in rated)
        want[key] = (len(found), serious, _half_up(sum(rated), len(rated), "0.01", 1), _half_up(serious, len(found)))
    got = national.state_road_report(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_coverage_by_road_class_adds_up(spark, tables):
    rows = fitness.coverage_by_road_class(spark, tables).collect()
    total = fitness.coverage_by_year(spark, tables).where("year is null").first()
    assert all(sum(r[c] for r in rows) == total[c] for c in ("benchmark_n", "candidate_n"))
    classes = study.streets(spark, tables).where("coordinates is not null").select("class").distinct().collect()
    assert len(rows) == len(classes) and {r["road_class"] for r in rows} == {r["class"] for r in classes}


def test_row_digests_follow_equality(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, None, 0.0), (1, "", 0.0), (None, "a", 0.0), (None, "a", 0.0), (2, "null", None)]
    df = spark.createDataFrame(rows, "k long, t string, x double")
    assert df.select(audit.row_digest(df)).distinct().count() == df.distinct().count() == 5
    got = {r["check"]: r["value"] for r in audit.key_profile(df, ["k"], "made up").collect()}
    assert got == {"rows": 7, "distinct_keys": 3, "surplus_keys": 4, "surplus_rows": 2}
    keys = {r["k"]: (r["rows"], r["distinct_rows"], r["identical"]) for r in audit.duplicate_keys(df, "k").collect()}
    assert keys == {1: (4, 3, False), None: (2, 1, True)}
