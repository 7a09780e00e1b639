"""Column functions: street keys, half-up percentages, lenient casts, times, projection."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadfit.functions.geo import TENNESSEE_FT, US_SURVEY_FOOT_M, LambertConic, equirect_distance_m, to_state_plane
from roadfit.functions.numbers import count_or_zero, flag_01, pct, to_int, true_text
from roadfit.functions.text import snake_name, street_key, strip_text, upper_name
from roadfit.functions.timecols import date_from_parts, from_epoch_ms, parse_date, parse_wall_time


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_street_key_drops_stopwords_keeps_order_and_repeats(spark):
    texts = [("N Maple Rd",), ("I-47 S",), ("Interstate 47 ",), ("MAPLE  MAPLE st",), ("North St",),
             (None,), ("the-old\tmill pike",)]
    got = _one(spark, texts, "t string", street_key("t"))
    assert got == ["MAPLE", "I 47", "INTERSTATE 47", "MAPLE MAPLE", "", None, "OLD MILL"]


@pytest.mark.parametrize("n,d,want", [(1, 8, 12.5), (1, 3, 33.3), (2, 3, 66.7), (1, 200, 0.5),
                                      (201, 1000, 20.1), (0, 5, 0.0), (3, 0, None), (7, 7, 100.0)])
def test_pct_rounds_half_up_exactly(spark, n, d, want):
    assert _one(spark, [(n, d)], "n long, d long", pct("n", "d")) == [want]


def test_lenient_number_and_flag_parsing(spark):
    rows = [("1.0",), ("2",), ("x",), ("",), ("1.5",), ("NaN",), (None,)]
    assert _one(spark, rows, "t string", to_int("t")) == [1, 2, None, None, None, None, None]
    assert _one(spark, rows, "t string", count_or_zero("t")) == [1, 2, None, 0, None, None, None]
    assert _one(spark, rows, "t string", flag_01("t")) == [1, None, None, 0, None, None, None]
    flags = [("True",), ("FALSE",), ("true",), ("yes",), (None,)]
    assert _one(spark, flags, "t string", true_text("t")) == [True, False, True, False, False]


def test_wall_time_shapes(spark):
    rows = [("2019-03-04 05:06:07",), ("2019-03-04T05:06:07",), ("2019-03-04 05:06:07.000000000",),
            ("2019-03-04",), ("junk",), (None,)]
    got = _one(spark, rows, "t string", parse_wall_time("t"))
    want = dt.datetime(2019, 3, 4, 5, 6, 7)
    assert got == [want, want, want, None, None, None]


def test_dates_from_text_parts_and_epoch(spark):
    assert _one(spark, [("2020-02-29",), ("2020-13-01",), ("",)], "t string", parse_date("t")) == \
        [dt.date(2020, 2, 29), None, None]
    parts = [(2021, 2, 28), (2021, 2, 30), (2021, 1, 99)]
    assert _one(spark, parts, "y int, m int, d int", date_from_parts("y", "m", "d")) == \
        [dt.date(2021, 2, 28), None, None]
    assert _one(spark, [(1577836800000,), (None,)], "ms long", from_epoch_ms("ms")) == \
        [dt.datetime(2020, 1, 1), None]


def test_text_cleaning_and_name_styles(spark):
    assert _one(spark, [("\t a b \n",)], "t string", strip_text("t")) == ["a b"]
    assert snake_name("Nbr Fatalit.1") == "nbr_fatalit_1"
    assert upper_name("﻿st_case ") == "ST_CASE"


def test_projection_origin_and_scale(spark):
    """The projection origin maps to the false easting; one degree of latitude near the
    standard parallels is about 364,000 ft; x grows east and y grows north."""
    rows = [(-86.0, 34.0 + 20.0 / 60.0), (-86.0, 35.8333), (-86.0, 36.8333), (-85.0, 35.8333)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    x, y = to_state_plane("lon", "lat")
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0]["x"] == pytest.approx(600000.0 / US_SURVEY_FOOT_M, abs=1e-6)
    assert got[0]["y"] == pytest.approx(0.0, abs=1e-6)
    assert got[2]["y"] - got[1]["y"] == pytest.approx(364000, rel=0.01)
    assert got[3]["x"] > got[1]["x"]
    n, _, _ = TENNESSEE_FT.constants
    assert n == pytest.approx(math.sin(math.radians(35.8333)), abs=0.002)


def test_projection_meets_a_published_worked_example(spark):
    """Snyder, Map Projections: A Working Manual (1987), Lambert conformal conic on the
    Clarke 1866 ellipsoid: 35° N 75° W lies at 1,894,410.9 m, 1,564,649.5 m."""
    conic = LambertConic(a=6378206.4, inv_f=294.978698, lat1=33.0, lat2=45.0, lat0=23.0, lon0=-96.0,
                         false_easting_m=0.0, false_northing_m=0.0, unit_m=1.0)
    x, y = to_state_plane("lon", "lat", conic)
    got = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double").select(x.alias("x"), y.alias("y")).first()
    assert got["x"] == pytest.approx(1894410.9, abs=0.5)
    assert got["y"] == pytest.approx(1564649.5, abs=0.5)


def test_equirectangular_metres(spark):
    df = spark.createDataFrame([(-87.0, 36.0, -87.0, 36.001), (-87.001, 36.0, -87.0, 36.0)],
                               "lon double, lat double, rlon double, rlat double")
    got = [r[0] for r in df.select(equirect_distance_m(F.col("lon"), F.col("lat"), F.col("rlon"),
                                                       F.col("rlat"))).collect()]
    assert got[0] == pytest.approx(111.32, rel=1e-6)
    assert got[1] == pytest.approx(111.32 * math.cos(math.radians(36.0)), rel=1e-6)


def test_shuffle_partitions_grow_with_input():
    from roadfit.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024 ** 2) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
