"""Set operators, id filters, duplicate members, sorting, recoding and small column helpers."""

from __future__ import annotations

import datetime as dt

from roadfit.functions.text import contains_text, place_is
from roadfit.functions.timecols import date_parts, year_or_derived
from roadfit.operators import sets
from roadfit.operators.classify import recode
from roadfit.sources.tables import register_tables


def test_key_sets_and_id_filters(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "k string, v int")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "k string")
    assert sorted(r["k"] for r in sets.intersect_keys(a, b, ["k"]).collect() if r["k"]) == ["x"]
    assert [r["k"] for r in sets.except_keys(a, b, ["k"]).collect()] == ["y"]
    assert sorted(r["v"] for r in sets.filter_by_ids(a, b, ["k"]).collect()) == [1, 2]
    assert sorted(r["v"] for r in sets.filter_by_ids(a, b, ["k"], keep=False).collect()) == [3, 4]
    assert sets.distinct_rows(a, ["k"]).count() == 3


def test_duplicate_members_keeps_every_row_of_larger_groups(spark):
    df = spark.createDataFrame([("d1", 1.0, "a"), ("d1", 1.0, "b"), ("d1", 2.0, "c"), (None, 5.0, "d"),
                                (None, 5.0, "e")], "day string, x double, id string")
    got = sorted((r["id"], r["group_rows"]) for r in sets.duplicate_members(df, ["day", "x"]).collect())
    assert got == [("a", 2), ("b", 2), ("d", 2), ("e", 2)]


def test_sort_rows_puts_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "i int, v int")
    assert [r["i"] for r in sets.sort_rows(df, [("v", False)]).collect()] == [3, 2, 1]
    assert [r["i"] for r in sets.sort_rows(df, [("v", True)]).collect()] == [2, 3, 1]


def test_recode_and_text_predicates(spark):
    df = spark.createDataFrame([("Angle",), ("Rear End",), (None,), (" kessridge ",)], "m string")
    assert [r["m"] for r in recode(df, "m", {"Angle": "Angle crash"}).collect()] == \
        ["Angle crash", "Rear End", None, " kessridge "]
    assert [r[0] for r in df.select(place_is("m", "Kessridge")).collect()] == [False, False, False, True]
    assert [r[0] for r in df.select(contains_text("m", "end")).collect()] == [False, True, False, False]
    assert [r[0] for r in df.select(contains_text("m", "an", prefix=True)).collect()] == [True, False, False, False]


def test_date_parts_and_year_fallback(spark):
    df = spark.createDataFrame([("2020", dt.datetime(2019, 3, 6, 7, 8, 9)), ("", dt.datetime(2018, 1, 1))],
                               "y string, ts timestamp_ntz")
    row = df.select(*date_parts("ts")).first()
    assert (row["year"], row["hour"], row["weekday"], row["date"], row["time_of_day"]) == \
        (2019, 7, "Wednesday", dt.date(2019, 3, 6), "07:08:09")
    assert [r[0] for r in df.select(year_or_derived("y", "ts")).collect()] == [2020, 2018]


def test_register_tables_for_sql(spark, small_dir):
    names = register_tables(spark, small_dir)
    assert "crash_events" in names
    assert spark.sql("SELECT count(*) FROM city_boundary").first()[0] == 2


def test_exact_quantile_narrows_large_brackets(spark):
    import numpy as np

    from roadfit.operators.summaries import exact_quantile

    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.gamma(2.0, 10.0, size=4001)] + [3.0] * 500
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "d double")
    ordered = sorted(values)
    n = len(ordered)
    assert exact_quantile(df, "d", 0.5, accuracy=100, max_ranked=50) == ordered[(n + 1) // 2 - 1]
    assert exact_quantile(df, "d", 0.9, accuracy=100, max_ranked=50) == ordered[int(np.ceil(0.9 * n)) - 1]
    even = spark.createDataFrame([(float(v),) for v in range(10)], "d double")
    assert exact_quantile(even, "d", 0.5, max_ranked=3) == 4.5
    ties = spark.createDataFrame([(7.0,)] * 300 + [(1.0,), (9.0,)], "d double")
    assert exact_quantile(ties, "d", 0.5, accuracy=100, max_ranked=10) == 7.0
