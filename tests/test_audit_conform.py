"""Audits, expectation checks, conforming and schema drift on rows built here."""

from __future__ import annotations

from roadfit.operators import audit, conform


def test_key_profile_counts_null_keys_as_one_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 4)], "k string, v int")
    got = {r["check"]: r["value"] for r in audit.key_profile(df, ["k"], "t").collect()}
    assert got == {"rows": 5, "distinct_keys": 3, "surplus_keys": 2, "surplus_rows": 1}


def test_duplicate_keys_and_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", 4)], "k string, v int")
    keys = {r["k"]: (r["rows"], r["identical"]) for r in audit.duplicate_keys(df, "k").collect()}
    assert keys == {"a": (2, True), "b": (2, False)}
    rows = [tuple(r) for r in audit.duplicate_rows(df, ["k", "v"]).collect()]
    assert rows == [("a", 1, 2, 1)]


def test_check_expectations_fails_missing_metrics(spark):
    metrics = spark.createDataFrame([("x", 10.0), ("y", 3.2)], "check string, actual double")
    expected = spark.createDataFrame([("x", 10.0, 0.0), ("y", 3.0, 0.3), ("z", 1.0, 0.0)],
                                     "check string, expected double, tol double")
    got = {r["check"]: r["passed"] for r in audit.check_expectations(metrics, expected).collect()}
    assert got == {"x": True, "y": True, "z": False, "verdict": False}


def test_union_drifting_and_column_styles(spark):
    a = spark.createDataFrame([(1, "x")], "id int, only_a string")
    b = spark.createDataFrame([(2, 5)], "id int, only_b int")
    got = sorted(tuple(r) for r in conform.union_drifting([a, b]).select("id", "only_a", "only_b").collect())
    assert got == [(1, "x", None), (2, None, 5)]
    named = conform.normalize_columns(spark.createDataFrame([(1, 2, 3)], "`Nbr Fatalit` int, `nbr-fatalit` int, "
                                                                         "`Year` int"))
    assert named.columns == ["nbr_fatalit", "nbr_fatalit_2", "year"]
    empty = spark.createDataFrame([(1, None), (2, None)], "a int, b string")
    assert conform.drop_empty_columns(empty).columns == ["a"]


def test_census_cleaning_nulls_sentinels_then_signs_west(spark):
    rows = [(1, 2019, 47, 36.1, 87.2), (2, 2019, 47, 77.7777, 777.7777), (3, 2019, 47, 99.9999, -87.1),
            (4, 2019, 12, 30.0, -80.0)]
    df = spark.createDataFrame(rows, "st_case long, year int, state int, latitude double, longitud double")
    lat, lon = conform.clean_coordinates(df["latitude"], df["longitud"])
    got = [tuple(r) for r in df.select("st_case", lat.alias("lat"), lon.alias("lon")).orderBy("st_case").collect()]
    assert got == [(1, 36.1, -87.2), (2, None, None), (3, None, -87.1), (4, 30.0, -80.0)]


def test_normalized_names_are_distinct(spark):
    frame = spark.createDataFrame([(1, 2, 3, 4)], "`a b` int, `a-b` int, `a b 2` int, `A_B` int")
    assert conform.normalize_columns(frame).columns == ["a_b", "a_b_2", "a_b_2_2", "a_b_3"]
