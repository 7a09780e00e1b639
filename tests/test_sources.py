"""Readers and writers through exact round trips on rows built here."""

from __future__ import annotations

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from roadfit.sources import archives, files, pages


def test_csv_round_trip_keeps_quotes_commas_and_newlines(spark, scratch_dir):
    rows = [("A-1", 'say "hi", then go', "3"), ("A-2", "two\nlines", ""), ("A-3", None, "7")]
    df = spark.createDataFrame(rows, "id string, text string, n string")
    path = files.write_csv(df.coalesce(1), os.path.join(scratch_dir, "csv"))
    back = files.read_raw_csv(spark, path, ["id", "text", "n"])
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("A-1", 'say "hi", then go', "3"), ("A-2", "two\nlines", None), ("A-3", None, "7")]


LINES = [
    (1, "MAPLE", "LineString", [[[-87.3, 36.3], [-87.31, 36.31]]]),
    (2, None, "MultiLineString", [[[-87.2, 36.2], [-87.21, 36.2]], [[-87.22, 36.2], [-87.23, 36.21]]]),
    (3, "OAK", None, None),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "objectid long, name string, geometry_type string, "
                                        "coordinates array<array<array<double>>>")


def test_geojson_round_trip_one_feature_per_line_and_collection(spark, scratch_dir):
    lines = _lines(spark)
    feats = lines.select("objectid", files.feature_json("geometry_type", "coordinates",
                                                        [("OBJECTID", "objectid"), ("NAME", "name")]).alias("feature"))
    for text in feats.collect():
        doc = json.loads(text["feature"])
        assert doc["type"] == "Feature" and set(doc["properties"]) == {"OBJECTID", "NAME"}
    per_line = files.write_geojson(feats, os.path.join(scratch_dir, "lines"))
    whole = files.write_feature_collection(feats, os.path.join(scratch_dir, "collection"))
    want = sorted((r[0], r[1], r[2], r[3]) for r in LINES)
    for path, one in ((per_line, True), (whole, False)):
        back = files.read_geojson(spark, path, ["OBJECTID", "NAME"], one_per_line=one)
        got = sorted((int(r["objectid"]), r["name"], r["geometry_type"], r["coordinates"]) for r in back.collect())
        assert got == want


def test_wkt_polygon_and_multipolygon_to_vertices(spark):
    df = spark.createDataFrame(
        [(1, "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 1 2, 1 1))"),
         (2, "MULTIPOLYGON (((10 10, 11 10, 10 11, 10 10)), ((-1.5 -2.25, -1 -2, -1.5 -2, -1.5 -2.25)))")],
        "objectid long, wkt string")
    rows = files.parse_wkt_polygons(df).collect()
    assert len(rows) == 16
    got = {(r["objectid"], r["part"], r["ring"], r["seq"]): (r["lon"], r["lat"]) for r in rows}
    assert got[(1, 0, 1, 2)] == (1.0, 2.0)
    assert got[(2, 1, 0, 0)] == (-1.5, -2.25)
    assert max(k[2] for k in got if k[0] == 1) == 1 and max(k[1] for k in got if k[0] == 2) == 1


def _zip(path: str, member: str, payload: bytes) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, payload)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_zipped_csv_encodings_member_case_and_rejects(spark, scratch_dir):
    # Made-up archives for the test: a UTF-8 one with a byte-order mark, a Latin-1 one,
    # one without the member and one that is not a ZIP file at all.
    _zip(os.path.join(scratch_dir, "census2019.zip"), "data/ACCIDENT.CSV",
         "﻿st_case,COUNTYNAME\n1,Tallow\n2,\n".encode("utf-8"))
    _zip(os.path.join(scratch_dir, "census2020.zip"), "accident.csv", "ST_CASE,countyname\n7,Caf\xe9\n".encode("latin-1"))
    _zip(os.path.join(scratch_dir, "census2021.zip"), "person.csv", b"ST_CASE\n1\n")
    with open(os.path.join(scratch_dir, "census2022.zip"), "wb") as fh:
        fh.write(b"not a zip")
    rows = archives.read_zipped_csv(spark, os.path.join(scratch_dir, "*.zip"), "accident.csv",
                                    ["st_case", "countyname", "missing_col"])
    good = sorted(tuple(r) for r in archives.accepted(rows).select("ST_CASE", "COUNTYNAME", "MISSING_COL",
                                                                    "src_year").collect())
    assert good == [("1", "Tallow", None, "2019"), ("2", None, None, "2019"), ("7", "Café", None, "2020")]
    bad = sorted(r["src_year"] for r in archives.rejects(rows).collect())
    assert bad == ["2021", "2022"]


def test_zipped_csv_is_parsed_in_parts(scratch_dir):
    n, path = archives.PARSED_ROWS * 2 + 5, os.path.join(scratch_dir, "census2018.zip")
    text = "ST_CASE,COUNTYNAME\n" + "".join(f"{i},C{i}\n" for i in range(n))

    def parts(payload):
        _zip(path, "accident.csv", payload)
        with open(path, "rb") as fh:
            return list(archives._archive_rows(path, fh.read(), "accident.csv", ["ST_CASE", "COUNTYNAME"], r"(\d{4})"))

    for encoding in ("utf-8", "latin-1"):
        found = parts(f"{text}x,é\n".encode(encoding))
        assert max(map(len, found)) == archives.PARSED_ROWS and sum(map(len, found)) == n + 1
        assert found[-1]["COUNTYNAME"].iloc[-1] == "é"
    (reject,) = parts(text.encode() + b"1,2,3,4\n")  # made up: a line with too many fields at the end
    assert len(reject) == 1 and "ParserError" in reject["error"][0]


def test_feature_pages_flatten_counts_a_repeated_page_once(spark):
    feature = {"type": "Feature", "id": 5, "geometry": {"type": "Point", "coordinates": [-87.3, 36.3]},
               "properties": {"MstrRecNbr": "20001", "CollisionD": 1577836800000, "Year": None, "year": "2020"}}
    empty_geom = {"type": "Feature", "id": 6, "geometry": None, "properties": {"MstrRecNbr": "", "Year": "2019"}}
    body = json.dumps({"type": "FeatureCollection", "features": [feature, feature, empty_geom],
                       "exceededTransferLimit": False})
    df = spark.createDataFrame([(1, "a", body), (1, "a", body), (2, "b", json.dumps(
        {"type": "FeatureCollection", "features": []}))], "page_id long, layer string, body string")
    flat = pages.flatten_feature_pages(df, keep=["layer"])
    lon, lat = pages.point_lon_lat()
    got = sorted(tuple(r) for r in flat.select("layer", "feature_id", pages.prop("MstrRecNbr"),
                                               pages.prop("CollisionD"), lon, lat).collect())
    assert got == [("a", 5, "20001", "1577836800000", -87.3, 36.3), ("a", 5, "20001", "1577836800000", -87.3, 36.3),
                   ("a", 6, "", None, None, None)]


def test_partitioned_write_prunes_partitions(spark, scratch_dir):
    df = spark.createDataFrame([(y, f"A-{y}-{i}") for y in (2016, 2017, 2018) for i in range(3)],
                               "year int, event_id string")
    path = files.write_partitioned(df, os.path.join(scratch_dir, "curated"), ["year"])
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=2016", "year=2017", "year=2018"]
    scan = files.scan_curated(spark, path, F.col("year") == 2017)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and scan.count() == 3
