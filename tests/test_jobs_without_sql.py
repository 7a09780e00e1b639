"""Jobs whose result SQL cannot state: round trips, brute force and rank bounds."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from roadfit.plans import fitness, layers, national

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
HOLE_OUTSIDE = [[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]
BOWTIE = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
OPEN_RING = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]
FLAT = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 0.0]]
TRIANGLE_SHORT = [[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]


def test_polygon_validity_flags_each_fault(spark, scratch_dir):
    polys = [(1, [[SQUARE, HOLE], [BOWTIE]]), (2, [[SQUARE, HOLE_OUTSIDE], [OPEN_RING], [FLAT], [TRIANGLE_SHORT]])]
    folder = os.path.join(scratch_dir, "layers")
    spark.createDataFrame([(i, "P", "MultiPolygon", c, 1, "") for i, c in polys],
                          "objectid long, name string, geometry_type string, "
                          "coordinates array<array<array<array<double>>>>, county_id int, wkt string") \
        .write.parquet(os.path.join(folder, "city_boundary.parquet"))
    got = {(r["objectid"], r["part"]): r["valid"] for r in layers.polygon_validity(spark, folder).collect()}
    assert got == {(1, 0): True, (1, 1): False, (2, 0): False, (2, 1): False, (2, 2): False, (2, 3): False}


def test_probe_points_all_agree(spark, small_dir):
    rows = layers.probe_points(spark, small_dir).collect()
    assert rows and all(r["ok"] for r in rows)
    assert {r["expected"] for r in rows} == {True, False}


def test_raw_csv_round_trip_equals_the_table(spark, odd_dir):
    got = national.read_raw_csv(spark, odd_dir)
    table = spark.read.parquet(os.path.join(odd_dir, "crash_events.parquet")).select(*got.columns)
    types = dict(table.dtypes)
    assert all(t == "string" for _, t in got.dtypes)

    def norm(row, from_csv):
        out = []
        for c in got.columns:
            v = row[c]
            if types[c] == "string":
                out.append(None if v in ("", None) else v)
            elif v is None or (not from_csv and isinstance(v, float) and math.isnan(v)):
                out.append(None)
            else:
                out.append(float(v) if types[c] == "double" else int(v))
        return tuple(out)

    want = sorted((norm(r, False) for r in table.collect()), key=repr)
    back = sorted((norm(r, True) for r in got.collect()), key=repr)
    assert back == want


def test_interstate_geojson_parses_back_to_the_table(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "interstates")
    feats = layers.write_geojson(spark, small_dir, out_path=out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    streets = spark.read.parquet(os.path.join(small_dir, "street_segments.parquet")).where(
        (F.col("route_stat") == "INTERSTATE") & F.col("coordinates").isNotNull()).collect()
    assert len(lines) == len(streets) == feats.count()
    by_id = {r["objectid"]: r for r in streets}
    for line in lines:
        doc = json.loads(line)
        row = by_id[doc["properties"]["OBJECTID"]]
        geom = doc["geometry"]
        coords = [geom["coordinates"]] if geom["type"] == "LineString" else geom["coordinates"]
        assert geom["type"] == row["geometry_type"] and coords == [[list(v) for v in p] for p in row["coordinates"]]
        assert (doc["properties"]["NAME"], doc["properties"]["ACCEPTED"]) == (row["name"], row["accepted"])


def test_snap_percentiles_within_rank_bounds(spark, odd_dir):
    dists = sorted(r["dist_ft"] for r in national.classify_study_events(spark, odd_dir).collect()
                   if r["dist_ft"] is not None)
    n = len(dists)
    rows = national.snap_distance_percentiles(spark, odd_dir).collect()
    assert [r["q"] for r in sorted(rows, key=lambda r: r["q"])] == [0.5, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r["q"] * n)
        allowed = {dists[k - 1] for k in range(max(1, math.ceil(target - 0.01 * n)),
                                                  min(n, math.floor(target + 0.01 * n)) + 1)}
        assert r["value_ft"] in allowed


def test_map_layer_counts_match_points(spark, small_dir):
    maps = fitness.map_layers(spark, small_dir)
    points = maps.where("layer = 'points'").groupBy("source", "jclass").count().collect()
    counts = maps.where("layer = 'class_counts'").select("source", "jclass", "n").collect()
    assert sorted((r["source"], r["jclass"], r["count"]) for r in points) == \
        sorted((r["source"], r["jclass"], r["n"]) for r in counts)
    assert maps.where("layer = 'boundary_rings'").count() > 0


def test_snap_sensitivity_is_monotone_and_stable_at_the_study_radius(spark, odd_dir):
    rows = {r["radius_ft"]: r for r in national.snap_sensitivity(spark, odd_dir).collect()}
    assert sorted(rows) == [50.0, 100.0, 200.0]
    assert rows[100.0]["changed_n"] == 0
    assert rows[50.0]["snapped_n"] <= rows[100.0]["snapped_n"] <= rows[200.0]["snapped_n"]
    assert len({r["events_n"] for r in rows.values()}) == 1
