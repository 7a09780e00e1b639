"""The nearest search and the match within a limit against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roadfit.functions.geo import METRES_PER_DEGREE, equirect_distance_m
from roadfit.operators import nearest
from roadfit.plans.census import match_same_day


def _rows():
    draw = random.Random(1)
    points = [(draw.randint(0, 3), *((draw.uniform(-90, -80), draw.uniform(30, 40)) if i % 3 else (-85.0, 35.0))) for i in range(120)]
    items = [(draw.randint(0, 2), draw.gauss(-85, 0.5), draw.gauss(35, 0.5)) for _ in range(600)] + [(1, -85.0, 35.0)] * 20
    return points, items


def _metres(point, item, latitude):
    return METRES_PER_DEGREE * math.hypot(math.cos(math.radians(latitude)) * (item[1] - point[1]), item[2] - point[2])


def test_matches_within_a_limit(spark):
    points, items = _rows()
    a, b = spark.createDataFrame(points, "day int, px double, py double"), spark.createDataFrame(items, "day int, x double, y double")
    for limit in (250.0, 30_000.0):
        want = {p for p in points if any(i[0] == p[0] and _metres(p, i, p[2]) <= limit for i in items)}
        assert {tuple(r) for r in nearest.any_within(a, b, limit, ["day"]).collect()} == want
    edge = spark.createDataFrame([(1, 0.0, 0.0), (1, 10.0, 90.0), (1, None, 0.0)], "day int, px double, py double")
    other = spark.createDataFrame([(1, 0.0, 1000 / METRES_PER_DEGREE), (1, 179.0, 90.0)], "day int, x double, y double")
    assert {r.px for r in nearest.any_within(edge, other, 1000.0, ["day"]).collect()} == {0.0, 10.0}


def test_points_within_a_limit_are_not_broadcast(spark, capsys):
    a, b = spark.range(9).selectExpr("id AS day", "id * 0.5D AS px", "id * 0.5D AS py"), spark.range(9).selectExpr("id AS day", "id * 0.5D AS x", "id * 0.5D AS y")
    nearest.any_within(a, b, 250.0, ["day"]).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


@pytest.mark.parametrize("candidate_cosine", [False, True])
def test_nearest_of_the_same_day(spark, candidate_cosine):
    points, items = _rows()
    day = lambda n: f"2020-01-0{n + 1}"
    bench = spark.createDataFrame([(i, day(p[0]), p[1], p[2]) for i, p in enumerate(points)] + [(-1, None, -85.0, 35.0), (-2, day(1), None, 35.0)],
                                  "n int, d string, longitude double, latitude double").withColumn("crash_date", F.to_date("d"))
    cands = spark.createDataFrame([(day(i[0]), i[1], i[2]) for i in items], "d string, cand_lon double, cand_lat double").withColumn("cand_date", F.to_date("d"))
    got = {r.n: r.nearest_m for r in match_same_day(bench, cands, candidate_cosine).collect()}
    assert len(got) == len(points) + 2 and got[-1] is None and got[-2] is None
    for n, p in enumerate(points):
        own = [_metres(p, i, i[2] if candidate_cosine else p[2]) for i in items if i[0] == p[0]]
        assert got[n] == (pytest.approx(min(own), abs=1e-6) if own else None)


def test_distances_a_rounding_limit_apart_are_a_tie(spark):
    points = spark.createDataFrame([(0.0, 0.0)], "px double, py double")
    items = spark.createDataFrame([(2, 1.0000004999), (1, 1.0000005001), (0, 1.1)], "id int, x0 double").selectExpr("id", "x0", "x0 AS x1", "0D AS y0", "0D AS y1")
    row = nearest.nearest_items(points, items, equirect_distance_m(F.col("x0"), F.col("y0"), F.col("px"), F.lit(0.0)) / METRES_PER_DEGREE, keep=["id"]).first()
    assert row.id == 1 and row.distance == pytest.approx(1.0000005001, abs=1e-12)
