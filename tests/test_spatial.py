"""Spatial joins against brute force on rows built here.

Containment covers holes, points on edges and vertices, a second feature and null
coordinates. The grid joins are compared with an all-pairs NumPy computation at two
cell sizes, so the cell cover cannot hide a candidate.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfit.operators import spatial

SQUARE_WITH_HOLE = [[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]],
                     [[4.0, 4.0], [6.0, 4.0], [6.0, 6.0], [4.0, 6.0], [4.0, 4.0]]]]
TWO_TRIANGLES = [[[[20.0, 0.0], [30.0, 0.0], [25.0, 8.0], [20.0, 0.0]]],
                 [[[40.0, 0.0], [50.0, 0.0], [45.0, 8.0], [40.0, 0.0]]]]


@pytest.fixture(scope="module")
def boundary(spark):
    return spark.createDataFrame([(1, SQUARE_WITH_HOLE), (2, TWO_TRIANGLES)],
                                 "objectid long, coordinates array<array<array<array<double>>>>")


POINTS = [
    ("inside", 1.0, 1.0, True), ("inside_again", 1.0, 1.0, True), ("hole", 5.0, 5.0, False),
    ("hole_edge", 4.0, 5.0, False), ("shell_edge", 0.0, 5.0, False), ("vertex", 10.0, 10.0, False),
    ("outside", 15.0, 5.0, False), ("tri1", 25.0, 2.0, True), ("tri2", 45.0, 2.0, True),
    ("tri_apex", 25.0, 8.0, False), ("null", None, None, None), ("far", -100.0, 300.0, False),
]


@pytest.mark.parametrize("band_height", [None, 0.7, 50.0])
def test_tag_within_keeps_rows_and_excludes_holes_and_edges(spark, boundary, band_height):
    pts = spark.createDataFrame([p[:3] for p in POINTS], "pid string, x double, y double")
    got = {r["pid"]: r["in_city"] for r in
           spatial.tag_within(pts, boundary, "x", "y", "in_city", band_height=band_height).collect()}
    assert len(got) == len(POINTS)
    assert got == {p[0]: p[3] for p in POINTS}


def test_contains_join_gives_the_containing_feature(spark, boundary):
    pts = spark.createDataFrame([p[:3] for p in POINTS], "pid string, x double, y double")
    got = sorted((r["pid"], r["objectid"]) for r in
                 spatial.contains_join(pts, boundary, "x", "y").collect())
    assert got == [("inside", 1), ("inside_again", 1), ("tri1", 2), ("tri2", 2)]


def _random_layers(seed: int, n_points: int = 300, n_segments: int = 60, extent: float = 3000.0):
    rng = np.random.default_rng(seed)
    pts = rng.uniform(0, extent, size=(n_points, 2))
    pts[:5] = pts[5:10]                       # repeated points
    pieces = []
    for sid in range(n_segments):
        n = int(rng.integers(1, 4))
        start = rng.uniform(0, extent, size=2)
        for _ in range(n):
            end = start + rng.normal(0, 400, size=2)
            pieces.append((sid + 100, *start, *end))
            start = end
    pieces.append((999, 1500.0, 1500.0, 1500.0, 1500.0))   # zero-length piece
    return pts, pieces


def _brute_distances(pts, pieces):
    p = np.asarray(pts)[:, None, :]
    seg = np.asarray([q[1:] for q in pieces])
    a, b = seg[None, :, :2], seg[None, :, 2:]
    ab = b - a
    l2 = (ab ** 2).sum(-1)
    t = np.where(l2 == 0, 0.0, np.clip(((p - a) * ab).sum(-1) / np.where(l2 == 0, 1, l2), 0, 1))
    d = np.sqrt(((p - (a + t[..., None] * ab)) ** 2).sum(-1))
    ids = np.asarray([q[0] for q in pieces])
    out = {}
    for i in range(d.shape[0]):
        for sid in np.unique(ids):
            out[(i, int(sid))] = float(d[i, ids == sid].min())
    return out


def _frames(spark, pts, pieces):
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                   "pid int, x_ft double, y_ft double")
    segs = spark.createDataFrame([tuple(float(v) if k else int(v) for k, v in enumerate(q)) for q in pieces],
                                 "objectid long, x1 double, y1 double, x2 double, y2 double")
    return points, segs


@pytest.mark.parametrize("cell", [130.0, 900.0])
def test_distance_join_equals_brute_force(spark, cell):
    pts, pieces = _random_layers(7)
    points, segs = _frames(spark, pts, pieces)
    got = {(r["pid"], r["objectid"]): r["dist_ft"] for r in
           spatial.distance_join(points, segs, 100.0, cell=cell).collect()}
    want = {k: v for k, v in _brute_distances(pts, pieces).items() if v <= 100.0}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_nearest_segment_equals_brute_force_with_id_ties(spark):
    pts, pieces = _random_layers(11, n_points=200, extent=20000.0)
    pieces.append((5, *pieces[0][1:]))        # same geometry as segment 100, lower id
    points, segs = _frames(spark, pts, pieces)
    points = points.unionByName(spark.createDataFrame([(-1, None, None)], "pid int, x_ft double, y_ft double"))
    got = {r["pid"]: (r["objectid"], r["dist_ft"]) for r in
           spatial.nearest_segment(points, segs).collect()}
    brute = _brute_distances(pts, pieces)
    assert len(got) == len(pts) + 1 and got[-1] == (None, None)
    for i in range(len(pts)):
        best = min((round(d, 6), sid, d) for (j, sid), d in brute.items() if j == i)
        assert got[i][0] == best[1]
        assert got[i][1] == pytest.approx(best[2], abs=1e-6)


def test_snap_prefers_equal_names_within_radius(spark):
    points = spark.createDataFrame(
        [(1, 0.0, 10.0, "MAPLE"), (2, 0.0, 10.0, ""), (3, 0.0, 10.0, None), (4, 0.0, 500.0, "MAPLE")],
        "pid int, x_ft double, y_ft double, key string")
    segs = spark.createDataFrame(
        [(1, -100.0, 0.0, 100.0, 0.0, "OAK"), (2, -100.0, 40.0, 100.0, 40.0, "MAPLE"),
         (3, -100.0, 5.0, 100.0, 5.0, "")],
        "objectid long, x1 double, y1 double, x2 double, y2 double, seg_key string")
    got = {r["pid"]: r["snap"] for r in
           spatial.snap_by_name(points, segs, 100.0, "key", "seg_key").collect()}
    assert got[1]["objectid"] == 2 and got[1]["rank"] == 0 and got[1]["dist"] == pytest.approx(30.0)
    assert got[2]["objectid"] == 3 and got[2]["rank"] == 1
    assert got[3]["objectid"] == 3 and got[3]["rank"] == 1
    assert got[4] is None


def test_spatial_plans_have_no_cartesian_product_or_python(spark, boundary):
    pts, pieces = _random_layers(3, n_points=20, n_segments=5)
    points, segs = _frames(spark, pts, pieces)
    plans = [spatial.distance_join(points, segs, 100.0),
             spatial.tag_within(points.withColumn("x", F.col("x_ft") / 100).withColumn("y", F.col("y_ft") / 100),
                                boundary, "x", "y")]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
