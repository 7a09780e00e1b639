"""Spatial joins written as equi-joins, so Spark never plans a cartesian product.

Containment (``tag_within``, ``contains_join``)
    Boundary edges are copied to every horizontal band their latitude range touches and
    gathered into one edge array per band, sorted by feature. Each point joins the single
    row of its band; a higher-order ``aggregate`` counts ray crossings per feature (odd
    means inside; holes fall out of the parity) and tests whether the point lies on an
    edge (on the boundary counts as outside). A band holds every edge that crosses the
    band's latitudes, which is exactly what the ray test needs, whatever the band height.

Distance and snap (``distance_join``, ``snap_by_name``)
    Line pieces in state-plane feet are copied to every grid cell within the search
    radius of the piece (an exact cover computed per column strip, so long diagonal
    pieces do not fill their bounding box), then gathered per cell into an array of
    segments. Each point joins the single row of its own cell, so the point side keeps
    its rows without any id, and every segment within the radius is in that row.

Unbounded nearest (``nearest_segment``)
    The search through occupied cells of ``roadfit.operators.nearest``.

The index side (bands or cells) is broadcast only when a bounded count proves it small;
otherwise both sides shuffle on the band or cell key and adaptive execution splits hot
keys. The point side is never collected, grouped or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfit.functions.geo import point_segment_distance, to_state_plane
from roadfit.operators.geometry import polygon_edges
from roadfit.operators.nearest import nearest_items
from roadfit.operators.sizing import MAX_BROADCAST_INDEX_ROWS, checked_broadcast, remember

# ---------------------------------------------------------------------------- containment

_HITS = "__hits"


def band_index(boundary: DataFrame, id_col: str = "objectid", coords: str = "coordinates",
               band_height: float | None = None) -> tuple[DataFrame, float]:
    """(bands, height): one row per band with the sorted array of edges that touch it.

    The height defaults to the boundary's latitude span over about a quarter of its edge
    count (at most 4,096 bands), which keeps band arrays short for detailed boundaries.
    """
    edges = polygon_edges(boundary, id_col, coords).select(
        F.col(id_col).cast("long").alias("fid"), "x1", "y1", "x2", "y2")
    if band_height is None:
        stats = remember(edges.agg(F.count("*").alias("n"), F.min(F.least("y1", "y2")).alias("lo"),
                                   F.max(F.greatest("y1", "y2")).alias("hi")), "band_stats", lambda df: df.first())
        n, lo, hi = stats["n"], stats["lo"], stats["hi"]
        if not n or lo is None or hi <= lo:
            band_height = 1.0
        else:
            band_height = (hi - lo) / max(1, min(4096, n // 4))
    h = float(band_height)
    spans = edges.select(
        "*", F.explode(F.sequence(F.floor(F.least("y1", "y2") / h).cast("long"),
                                  F.floor(F.greatest("y1", "y2") / h).cast("long"))).alias("band"))
    bands = spans.groupBy("band").agg(
        F.array_sort(F.collect_list(F.struct("fid", "x1", "y1", "x2", "y2"))).alias("edges"))
    return bands, h


def _containing(edges: Column, px: Column, py: Column) -> Column:
    """Ids of the features whose rings strictly contain (px, py), from a band's edge array."""
    init = F.struct(F.lit(None).cast("long").alias("fid"), F.lit(0).alias("par"),
                    F.lit(False).alias("on"), F.array().cast("array<long>").alias("hits"))

    def step(acc: Column, e: Column) -> Column:
        same = acc["fid"].eqNullSafe(e["fid"])
        straddles = (e["y1"] > py) != (e["y2"] > py)
        crosses = F.when(straddles, px < e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
                         ).otherwise(F.lit(False))
        cross_prod = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        on_edge = ((cross_prod == 0)
                   & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                   & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))
        closing = (~same) & acc["fid"].isNotNull() & (acc["par"] == 1) & (~acc["on"])
        hits = F.when(closing, F.concat(acc["hits"], F.array(acc["fid"]))).otherwise(acc["hits"])
        par = F.when(same, acc["par"]).otherwise(F.lit(0))
        on = F.when(same, acc["on"]).otherwise(F.lit(False))
        return F.struct(e["fid"].alias("fid"),
                        ((par + crosses.cast("int")) % 2).alias("par"),
                        (on | on_edge).alias("on"),
                        hits.alias("hits"))

    def finish(acc: Column) -> Column:
        last = acc["fid"].isNotNull() & (acc["par"] == 1) & (~acc["on"])
        return F.when(last, F.concat(acc["hits"], F.array(acc["fid"]))).otherwise(acc["hits"])

    return F.aggregate(edges, init, step, finish)


def _with_hits(points: DataFrame, boundary: DataFrame, x: str, y: str, id_col: str,
               band_height: float | None) -> DataFrame:
    bands, h = band_index(boundary, id_col, band_height=band_height)
    bands = checked_broadcast(bands.withColumnRenamed("band", "__band"), MAX_BROADCAST_INDEX_ROWS)
    keyed = points.withColumn("__band", F.floor(F.col(y) / h).cast("long"))
    joined = keyed.join(bands, on="__band", how="left")
    hits = F.when(F.col(x).isNull() | F.col(y).isNull(), F.lit(None).cast("array<long>")).otherwise(
        F.coalesce(_containing(F.col("edges"), F.col(x), F.col(y)), F.array().cast("array<long>")))
    return joined.withColumn(_HITS, hits).drop("__band", "edges")


def tag_within(points: DataFrame, boundary: DataFrame, x: str = "start_lng", y: str = "start_lat",
               out: str = "in_city", id_col: str = "objectid", band_height: float | None = None) -> DataFrame:
    """Add ``out``: strictly inside any boundary polygon (holes, edges and vertices outside).

    Every input row is kept once; null coordinates give null.
    """
    tagged = _with_hits(points, boundary, x, y, id_col, band_height)
    return tagged.withColumn(out, F.size(F.col(_HITS)) > 0).drop(_HITS)


def contains_join(points: DataFrame, boundary: DataFrame, x: str, y: str,
                  id_col: str = "objectid", out: str = "objectid", band_height: float | None = None) -> DataFrame:
    """Inner join of points with each boundary feature that strictly contains them."""
    tagged = _with_hits(points, boundary, x, y, id_col, band_height)
    return tagged.select(*[c for c in tagged.columns if c != _HITS],
                         F.explode(F.col(_HITS)).alias(out))


def containing_ids(points: DataFrame, boundary: DataFrame, x: str, y: str, id_col: str = "objectid",
                   out: str = "containing", band_height: float | None = None) -> DataFrame:
    """Add ``out``: the ids of all boundary features strictly containing each point
    (empty when none, null for null coordinates). Every input row is kept once."""
    return _with_hits(points, boundary, x, y, id_col, band_height).withColumnRenamed(_HITS, out)


def inside_filter(points: DataFrame, boundary: DataFrame, x: str, y: str,
                  id_col: str = "objectid") -> DataFrame:
    """Only the points strictly inside some boundary polygon."""
    return tag_within(points, boundary, x, y, "__inside", id_col).where("__inside").drop("__inside")


def box_filter(df: DataFrame, x: str, y: str, box: tuple[float, float, float, float] | None) -> DataFrame:
    """Inclusive literal box filter (pushed down to Parquet); no box keeps no rows."""
    if box is None:
        return df.where(F.lit(False))
    min_x, min_y, max_x, max_y = box
    return df.where(F.col(x).between(min_x, max_x) & F.col(y).between(min_y, max_y))


# ---------------------------------------------------------------------------- grid index

# Distances are compared after rounding to this many decimals of a foot.
DIST_DIGITS = 6

def project_points(df: DataFrame, lon: str, lat: str, x: str = "x_ft", y: str = "y_ft") -> DataFrame:
    px, py = to_state_plane(lon, lat)
    return df.withColumn(x, px).withColumn(y, py)


def piece_cells(pieces: DataFrame, radius: float, cell: float, id_col: str = "objectid",
                payload: list[str] | None = None) -> DataFrame:
    """One row per (piece, grid cell ``cx, cy``) for every cell within ``radius`` of the
    piece: an exact cover per column strip, so long diagonal pieces do not fill their
    bounding box."""
    payload = payload or []
    # A slightly wider cover keeps floating-point error in the strip clipping from
    # dropping a cell; extra cells only add candidates that the exact test rejects.
    r = radius * (1 + 1e-9) + 1e-6
    c = float(cell)
    xlo, xhi = F.least("x1", "x2"), F.greatest("x1", "x2")
    cols = pieces.select(id_col, *payload, "x1", "y1", "x2", "y2",
                         F.explode(F.sequence(F.floor((xlo - r) / c).cast("long"),
                                              F.floor((xhi + r) / c).cast("long"))).alias("cx"))
    # Clip the piece to the column strip grown by the radius, then take its y range.
    sa = F.greatest(F.least("x1", "x2"), F.col("cx") * c - r)
    sb = F.least(F.greatest("x1", "x2"), (F.col("cx") + 1) * c + r)
    vertical = F.col("x1") == F.col("x2")
    slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    ya = F.when(vertical, F.least("y1", "y2")).otherwise(F.col("y1") + (sa - F.col("x1")) * slope)
    yb = F.when(vertical, F.greatest("y1", "y2")).otherwise(F.col("y1") + (sb - F.col("x1")) * slope)
    return cols.select(id_col, *payload, "x1", "y1", "x2", "y2", "cx",
                       F.explode(F.sequence(F.floor((F.least(ya, yb) - r) / c).cast("long"),
                                            F.floor((F.greatest(ya, yb) + r) / c).cast("long"))).alias("cy"))


def cell_index(pieces: DataFrame, radius: float, cell: float, id_col: str = "objectid",
               payload: list[str] | None = None) -> DataFrame:
    """One row per grid cell ``(cx, cy)`` with ``segs``: every segment having a piece within
    ``radius`` of the cell, as ``struct(id, payload..., pieces array<struct(x1, y1, x2, y2)>)``."""
    payload = payload or []
    cells = piece_cells(pieces, radius, cell, id_col, payload)
    per_seg = cells.groupBy("cx", "cy", id_col, *payload).agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("pieces"))
    return per_seg.groupBy("cx", "cy").agg(
        F.collect_list(F.struct(id_col, *payload, "pieces")).alias("segs"))


def _segment_distances(segs: Column, px: Column, py: Column, id_col: str, payload: list[str]) -> Column:
    """Array of ``struct(dkey, id, dist, payload...)``: each segment's least distance to the point.

    ``dkey`` is the distance rounded to a millionth of a foot. Ordering on it first and the
    id second makes the choice among segments at the same distance (a point on a shared
    vertex) independent of floating-point noise in the projection.
    """
    def seg_dist(s: Column) -> Column:
        d = F.aggregate(s["pieces"], F.lit(float("inf")), lambda acc, p: F.least(
            acc, point_segment_distance(px, py, p["x1"], p["y1"], p["x2"], p["y2"])))
        return F.struct(F.round(d, DIST_DIGITS).alias("dkey"), s[id_col].alias(id_col), d.alias("dist"),
                        *[s[c].alias(c) for c in payload])
    return F.transform(segs, seg_dist)


def _join_cells(points: DataFrame, cells: DataFrame, cell: float, x: str, y: str) -> DataFrame:
    cells = checked_broadcast(cells.withColumnRenamed("cx", "__cx").withColumnRenamed("cy", "__cy"),
                              MAX_BROADCAST_INDEX_ROWS)
    keyed = (points.withColumn("__cx", F.floor(F.col(x) / cell).cast("long"))
             .withColumn("__cy", F.floor(F.col(y) / cell).cast("long")))
    return keyed.join(cells, on=["__cx", "__cy"], how="left").drop("__cx", "__cy")


def segments_within(points: DataFrame, pieces: DataFrame, radius: float, x: str = "x_ft", y: str = "y_ft",
                    id_col: str = "objectid", payload: list[str] | None = None, cell: float | None = None,
                    out: str = "near") -> DataFrame:
    """Add ``out``: array of ``struct(dkey, id, dist, payload...)`` for segments within
    ``radius`` (inclusive) of each point, one entry per segment. Every point row is kept once."""
    payload = payload or []
    cell = float(cell or max(radius, 1.0) * 4)
    cells = cell_index(pieces, radius, cell, id_col, payload)
    joined = _join_cells(points, cells, cell, x, y)
    dists = _segment_distances(F.col("segs"), F.col(x), F.col(y), id_col, payload)
    # A point whose cell has no segment keeps a null list: no candidate.
    near = F.filter(dists, lambda d: d["dist"] <= F.lit(float(radius)))
    return joined.withColumn(out, near).drop("segs")


def distance_join(points: DataFrame, pieces: DataFrame, radius: float, x: str = "x_ft", y: str = "y_ft",
                  id_col: str = "objectid", cell: float | None = None) -> DataFrame:
    """Every (point row, segment) pair with least distance <= radius, with ``dist_ft``."""
    near = segments_within(points, pieces, radius, x, y, id_col, cell=cell, out="__near")
    pairs = near.select(*[c for c in near.columns if c != "__near"], F.explode("__near").alias("__m"))
    return pairs.select(*[c for c in pairs.columns if c != "__m"],
                        F.col("__m")[id_col].alias(id_col), F.col("__m")["dist"].alias("dist_ft"))


def snap_by_name(points: DataFrame, pieces: DataFrame, radius: float, point_key: str, seg_key: str,
                 x: str = "x_ft", y: str = "y_ft", id_col: str = "objectid",
                 payload: list[str] | None = None, cell: float | None = None, out: str = "snap") -> DataFrame:
    """Add ``out``: the chosen segment within ``radius``, or null.

    Choice order: equal non-empty keys of point and segment first, then the least
    distance, then the least id. ``out`` is ``struct(rank, dkey, id, dist, payload...)`` where
    rank 0 means the keys matched.
    """
    payload = [c for c in (payload or []) if c != seg_key]
    near = segments_within(points, pieces, radius, x, y, id_col, [seg_key, *payload], cell, "__near")
    pk = F.col(point_key)

    def ranked(d: Column) -> Column:
        match = F.coalesce((pk != F.lit("")) & (d[seg_key] == pk), F.lit(False))
        return F.struct(F.when(match, F.lit(0)).otherwise(F.lit(1)).alias("rank"), d["dkey"].alias("dkey"),
                        d[id_col].alias(id_col), d["dist"].alias("dist"), d[seg_key].alias(seg_key), *[d[c].alias(c) for c in payload])

    return near.withColumn(out, F.array_min(F.transform(F.col("__near"), ranked))).drop("__near")


# ---------------------------------------------------------------------------- nearest, unbounded

def nearest_segment(points: DataFrame, pieces: DataFrame, x: str = "x_ft", y: str = "y_ft", id_col: str = "objectid",
                    payload: list[str] | None = None) -> DataFrame:
    """Left nearest-neighbour join with no distance limit: add ``id_col``, payload and ``dist_ft``.

    Of segments less than a millionth of a foot apart the one with the least id is taken.
    Every point row is kept once; points with a null coordinate get nulls.
    """
    fields = [id_col, *(payload or [])]
    boxed = pieces.select(*fields, "x1", "y1", "x2", "y2", *[
        side(f"{c}1", f"{c}2").alias(f"b{c}{i}") for c in "xy" for i, side in enumerate((F.least, F.greatest))])
    items = boxed.select(*fields, F.struct("x1", "y1", "x2", "y2").alias("piece"), *[F.col(f"b{c}{i}").alias(f"{c}{i}") for c in "xy" for i in (0, 1)])
    distance = point_segment_distance(F.col("px"), F.col("py"), *[F.col(f"piece.{c}") for c in ("x1", "y1", "x2", "y2")])
    found = nearest_items(points.select(F.col(x).alias("px"), F.col(y).alias("py")), items, distance, keep=fields)
    found = found.withColumnsRenamed({"px": "__x", "py": "__y", "distance": "dist_ft"})
    return points.join(found, (F.col(x) == F.col("__x")) & (F.col(y) == F.col("__y")), "left").select(*points.columns, *fields, "dist_ft")
