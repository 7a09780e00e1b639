"""Geometry over tables: vertices, edges, extents, areas, lengths, profiles and validity.

Geometries stay in the nested coordinate arrays they arrive in:

* lines     ``array<array<array<double>>>``         parts -> vertices -> [lon, lat]
* polygons  ``array<array<array<array<double>>>>``  polygons -> rings -> vertices -> [lon, lat]

Measures and joins work on derived *edge tables* (one row per straight piece), built with
``posexplode``/``transform``, so every step is a native expression and the work is spread
over the features' partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfit.functions.geo import FEET_PER_MILE, SQ_FEET_PER_SQ_MILE, to_state_plane
from roadfit.operators.sizing import remember


def _xy(v: Column) -> Column:
    return F.struct(v[0].alias("x"), v[1].alias("y"))


def pieces_of(path: Column) -> Column:
    """Array of straight pieces ``struct(x1, y1, x2, y2)`` along an array of ``struct(x, y)``.

    A path with one vertex gives one zero-length piece, so that distances to it are
    distances to the vertex.
    """
    n = F.size(path)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).when(n == 1, F.array(F.lit(0))).otherwise(
        F.array().cast("array<int>"))

    def piece(i: Column) -> Column:
        a = path[i]
        b = F.when(n >= 2, path[i + 1]).otherwise(path[i])
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))

    return F.transform(idx, piece)


def projected_path(vertices: Column) -> Column:
    """Array of [lon, lat] vertices projected to state-plane feet, as ``struct(x, y)``."""
    def proj(v: Column) -> Column:
        x, y = to_state_plane(v[0], v[1])
        return F.struct(x.alias("x"), y.alias("y"))
    return F.transform(vertices, proj)


def degree_path(vertices: Column) -> Column:
    """Array of [lon, lat] vertices as ``struct(x, y)`` in degrees."""
    return F.transform(vertices, _xy)


# ---------------------------------------------------------------------------- lines

def line_vertices(lines: DataFrame, id_col: str = "objectid", coords: str = "coordinates") -> DataFrame:
    """One row per line vertex: id, part, seq, lon, lat (features without geometry drop out)."""
    parts = lines.select(id_col, F.posexplode(coords).alias("part", "verts"))
    verts = parts.select(id_col, "part", F.posexplode("verts").alias("seq", "v"))
    return verts.select(id_col, "part", "seq", F.col("v")[0].alias("lon"), F.col("v")[1].alias("lat"))


def line_pieces(lines: DataFrame, id_col: str = "objectid", coords: str = "coordinates",
                keep: list[str] | None = None, projected: bool = True) -> DataFrame:
    """One row per straight piece of every line part: id, part, x1, y1, x2, y2 (+ ``keep``).

    With ``projected`` the vertices are in state-plane feet, otherwise in degrees.
    """
    keep = keep or []
    path = projected_path if projected else degree_path
    parts = lines.select(id_col, *keep, F.posexplode(coords).alias("part", "verts"))
    with_pieces = parts.select(id_col, *keep, "part", F.explode(pieces_of(path(F.col("verts")))).alias("p"))
    return with_pieces.select(id_col, *keep, "part", "p.x1", "p.y1", "p.x2", "p.y2")


# ---------------------------------------------------------------------------- polygons

def polygon_vertices(polys: DataFrame, id_col: str = "objectid", coords: str = "coordinates") -> DataFrame:
    """One row per polygon vertex: id, part, ring, seq, lon, lat (closing vertex included)."""
    parts = polys.select(id_col, F.posexplode(coords).alias("part", "rings"))
    rings = parts.select(id_col, "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select(id_col, "part", "ring", F.posexplode("verts").alias("seq", "v"))
    return verts.select(id_col, "part", "ring", "seq", F.col("v")[0].alias("lon"), F.col("v")[1].alias("lat"))


def polygon_rings(polys: DataFrame, id_col: str = "objectid", coords: str = "coordinates",
                  projected: bool = False) -> DataFrame:
    """One row per ring: id, part, ring, path (array of struct(x, y))."""
    path = projected_path if projected else degree_path
    parts = polys.select(id_col, F.posexplode(coords).alias("part", "rings"))
    rings = parts.select(id_col, "part", F.posexplode("rings").alias("ring", "verts"))
    return rings.select(id_col, "part", "ring", path(F.col("verts")).alias("path"))


def closed(path: Column) -> Column:
    """The path with its first vertex appended when it does not already end there."""
    return F.when(F.size(path) == 0, path).when(
        path[0] == F.element_at(path, -1), path).otherwise(F.concat(path, F.array(path[0])))


def polygon_edges(polys: DataFrame, id_col: str = "objectid", coords: str = "coordinates",
                  projected: bool = False) -> DataFrame:
    """One row per ring edge: id, part, ring, x1, y1, x2, y2 (rings closed if open)."""
    rings = polygon_rings(polys, id_col, coords, projected)
    edges = rings.select(id_col, "part", "ring", F.explode(pieces_of(closed(F.col("path")))).alias("e"))
    return edges.select(id_col, "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2")


def shoelace(path: Column) -> Column:
    """Signed shoelace area of a closed path of struct(x, y) (positive when counter-clockwise)."""
    pieces = pieces_of(path)
    twice = F.aggregate(pieces, F.lit(0.0), lambda acc, p: acc + (p["x1"] * p["y2"] - p["x2"] * p["y1"]))
    return twice / 2.0


def path_length(path: Column) -> Column:
    """Sum of straight piece lengths of a path of struct(x, y)."""
    pieces = pieces_of(path)
    return F.aggregate(pieces, F.lit(0.0), lambda acc, p: acc + F.sqrt(
        (p["x2"] - p["x1"]) * (p["x2"] - p["x1"]) + (p["y2"] - p["y1"]) * (p["y2"] - p["y1"])))


# ---------------------------------------------------------------------------- layer measures

def layer_extent(vertices: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row: min_lon, min_lat, max_lon, max_lat over the vertices."""
    return vertices.agg(F.min(lon).alias("min_lon"), F.min(lat).alias("min_lat"),
                        F.max(lon).alias("max_lon"), F.max(lat).alias("max_lat"))


def pad_extent(extent: DataFrame, pad: float) -> DataFrame:
    return extent.select((F.col("min_lon") - pad).alias("min_lon"), (F.col("min_lat") - pad).alias("min_lat"),
                         (F.col("max_lon") + pad).alias("max_lon"), (F.col("max_lat") + pad).alias("max_lat"))


def collect_extent(extent: DataFrame) -> tuple[float, float, float, float] | None:
    """The one-row extent as Python floats, for literal (pushed-down) box filters."""
    row = remember(extent, "extent", lambda df: df.first())
    if row is None or row["min_lon"] is None:
        return None
    return (row["min_lon"], row["min_lat"], row["max_lon"], row["max_lat"])


def polygon_part_areas(polys: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Square miles per (id, part) in state-plane feet: |shell| minus the |holes|."""
    rings = polygon_rings(polys, id_col, projected=True)
    signed = rings.select(id_col, "part", "ring", F.abs(shoelace(closed(F.col("path")))).alias("a"))
    per_part = signed.groupBy(id_col, "part").agg(
        F.sum(F.when(F.col("ring") == 0, F.col("a")).otherwise(-F.col("a"))).alias("sq_ft"))
    return per_part.select(id_col, "part", (F.col("sq_ft") / SQ_FEET_PER_SQ_MILE).alias("area_sq_mi"))


def polygon_area(polys: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Area per part, per feature (part null) and in total (both null), in square miles."""
    parts = polygon_part_areas(polys, id_col)
    rolled = parts.rollup(id_col, "part").agg(F.sum("area_sq_mi").alias("area_sq_mi"))
    # rollup also yields (id, null) rows, the per-feature sums, and (null, null), the total.
    return rolled.select(F.col(id_col).cast("long").alias(id_col), F.col("part").cast("int").alias("part"),
                         "area_sq_mi")


def boundary_perimeters(polys: DataFrame, id_col: str = "objectid") -> DataFrame:
    """Miles of all rings (shells and holes) per feature, in state-plane feet."""
    rings = polygon_rings(polys, id_col, projected=True)
    lengths = rings.select(id_col, path_length(closed(F.col("path"))).alias("ft"))
    return lengths.groupBy(id_col).agg((F.sum("ft") / FEET_PER_MILE).alias("miles"))


def centerline_miles(lines: DataFrame, coords: str = "coordinates") -> DataFrame:
    """One row: total length of every part of every line, in miles."""
    parts = lines.select(F.explode(coords).alias("verts"))
    ft = parts.select(path_length(projected_path(F.col("verts"))).alias("ft"))
    return ft.agg((F.coalesce(F.sum("ft"), F.lit(0.0)) / FEET_PER_MILE).alias("miles"))
