"""Edge cases of the snap, nearest join, street keys, rule labels and ratios."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadfit.functions.numbers import pct
from roadfit.functions.text import street_key
from roadfit.operators import spatial
from roadfit.operators.classify import agency_label, jurisdiction_class

SEGS = "objectid long, x1 double, y1 double, x2 double, y2 double, seg_key string"


def test_snap_name_priority_radius_edge_and_cell_border(spark):
    segs = spark.createDataFrame([(1, -500.0, 5.0, 500.0, 5.0, ""), (2, -500.0, 80.0, 500.0, 80.0, "MAIN"),
                                  (3, -500.0, -101.0, 500.0, -101.0, "OAK"), (4, -500.0, -100.0, 500.0, -100.0, "ELM")],
                                 SEGS)
    pts = spark.createDataFrame([(1, 0.0, 0.0, "MAIN"), (2, 0.0, 0.0, "OAK"), (3, 0.0, 0.0, "ELM"),
                                 (4, 49.99, 0.0, "MAIN")], "pid int, x_ft double, y_ft double, key string")
    for cell in (50.0, 1000.0):
        got = {r["pid"]: r["snap"] for r in
               spatial.snap_by_name(pts, segs, 100.0, "key", "seg_key", cell=cell).collect()}
        assert got[1]["objectid"] == 2 and got[1]["rank"] == 0      # named at 80 ft beats unnamed at 5 ft
        assert got[2]["objectid"] == 1 and got[2]["rank"] == 1      # a named street at 101 ft is out of reach
        assert got[3]["objectid"] == 4 and got[3]["rank"] == 0      # exactly 100 ft is in reach
        assert got[4]["objectid"] == 2                              # the same near a cell border


def test_nearest_with_an_empty_line_layer_gives_nulls(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, None)], "pid int, x_ft double, y_ft double")
    empty = spark.createDataFrame([], "objectid long, x1 double, y1 double, x2 double, y2 double")
    rows = spatial.nearest_segment(pts, empty).collect()
    assert sorted((r["pid"], r["objectid"], r["dist_ft"]) for r in rows) == [(1, None, None), (2, None, None)]


def test_street_key_examples(spark):
    df = spark.createDataFrame([("N. Main St",), ("I-65 S",), ("West Way",)], "t string")
    assert [r[0] for r in df.select(street_key("t")).collect()] == ["MAIN", "I 65", ""]


def test_agency_and_jurisdiction_rules_differ_where_documented(spark):
    df = spark.createDataFrame([("INTERSTATE", None), (" INTERSTATE ", "YES"), (None, "yes"), ("US_HIGHWAY", "NO")],
                               "route_stat string, accepted string")
    rows = df.select(agency_label().alias("a"), jurisdiction_class().alias("j")).collect()
    assert [(r["a"], r["j"]) for r in rows] == [("Unmatched", "interstate"), ("TDOT interstate", "city"),
                                                ("City", "other"), ("TDOT state route", "state")]


def test_one_of_sixteen_is_six_point_three(spark):
    assert spark.range(1).select(pct(F.lit(1), F.lit(16))).first()[0] == 6.3
