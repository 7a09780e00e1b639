"""Jobs over the spatial layers: projection, measures, profiles, validity and formats.

The boundary and street layers are feature tables with nested coordinate arrays. Every
measure here is an expression over exploded vertices or edges, aggregated per feature;
no geometry library and no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.functions.geo import to_state_plane
from roadfit.operators import geometry, spatial
from roadfit.operators.classify import agency_label, jurisdiction_class
from roadfit.plans import study as st
from roadfit.session import fresh_dir, source_tag, write_mode
from roadfit.sources import files


# ---------------------------------------------------------------------------- street labels

def classify_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each street segment with its maintaining agency by the ordered snap rules."""
    segs = st.streets(spark, source_dir)
    return segs.select(F.col("objectid").cast("long"), agency_label("route_stat", "accepted").alias("agency"))


def classify_jurisdiction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each street segment with its jurisdiction class by exact comparisons."""
    segs = st.streets(spark, source_dir)
    return segs.select(F.col("objectid").cast("long"), jurisdiction_class("route_stat", "accepted").alias("jclass"))


def value_profile(spark: SparkSession, source_dir: str,
                  columns: tuple[str, ...] = ("route_stat", "accepted", "class")) -> DataFrame:
    """Value frequencies of street attributes; blank and null counted as '<blank>' and '<null>'."""
    segs = st.streets(spark, source_dir)

    def label(c: str) -> Column:
        v = F.col(c)
        return F.when(v.isNull(), F.lit("<null>")).when(F.trim(v) == "", F.lit("<blank>")).otherwise(v)

    stacked = segs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), label(c).alias("value")) for c in columns])).alias("p"))
    return stacked.groupBy("p.column_name", "p.value").agg(F.count("*").cast("long").alias("n"))


# ---------------------------------------------------------------------------- projection and measures

def project_to_state_plane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every street vertex with its position in state-plane feet (EPSG:2274)."""
    verts = geometry.line_vertices(st.streets(spark, source_dir).where(F.col("coordinates").isNotNull()))
    x, y = to_state_plane("lon", "lat")
    return verts.select(F.col("objectid").cast("long"), F.col("part").cast("int"), F.col("seq").cast("int"),
                        "lon", "lat", x.alias("x_ft"), y.alias("y_ft"))


def polygon_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boundary area in square miles per part, per feature and in total, holes subtracted."""
    return geometry.polygon_area(st.boundary(spark, source_dir))


def geometry_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perimeter miles per boundary feature (all rings) and total street centerline miles."""
    per = geometry.boundary_perimeters(st.boundary(spark, source_dir)).select(
        F.lit("boundary").alias("layer"), F.col("objectid").cast("long"), "miles")
    streets = geometry.centerline_miles(st.streets(spark, source_dir).where(F.col("coordinates").isNotNull()))
    total = streets.select(F.lit("streets").alias("layer"), F.lit(None).cast("long").alias("objectid"), "miles")
    return per.unionByName(total)


def layer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features, parts, holes and vertices per layer and stored geometry type."""
    b = read_all_boundary(spark, source_dir)
    has = F.col("coordinates").isNotNull()
    b_rows = b.select(
        F.lit("boundary").alias("layer"), F.when(has, F.col("geometry_type")).alias("geometry_type"),
        F.when(has, F.size("coordinates")).otherwise(0).alias("parts"),
        F.when(has, F.aggregate("coordinates", F.lit(0), lambda a, p: a + F.size(p) - 1)).otherwise(0).alias("holes"),
        F.when(has, F.aggregate("coordinates", F.lit(0), lambda a, p: a + F.aggregate(
            p, F.lit(0), lambda a2, r: a2 + F.size(r)))).otherwise(0).alias("vertices"))
    s = st.streets(spark, source_dir)
    s_rows = s.select(
        F.lit("streets").alias("layer"), F.when(has, F.col("geometry_type")).alias("geometry_type"),
        F.when(has, F.size("coordinates")).otherwise(0).alias("parts"), F.lit(0).alias("holes"),
        F.when(has, F.aggregate("coordinates", F.lit(0), lambda a, p: a + F.size(p))).otherwise(0).alias("vertices"))
    rows = b_rows.unionByName(s_rows)
    return rows.groupBy("layer", "geometry_type").agg(
        F.count("*").cast("long").alias("features"), F.sum("parts").cast("long").alias("parts"),
        F.sum("holes").cast("long").alias("holes"), F.sum("vertices").cast("long").alias("vertices"))


def read_all_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    from roadfit.sources.tables import read_table
    return read_table(spark, source_dir, "city_boundary")


def layer_bounds(spark: SparkSession, source_dir: str, pads: tuple[float, ...] = (0.02, 0.01)) -> DataFrame:
    """Extents of the boundary and street layers in degrees, and padded boundary boxes."""
    b = geometry.layer_extent(geometry.polygon_vertices(st.boundary(spark, source_dir)))
    s = geometry.layer_extent(geometry.line_vertices(st.streets(spark, source_dir).where(
        F.col("coordinates").isNotNull())))
    rows = b.select(F.lit("boundary").alias("layer"), "*").unionByName(
        s.select(F.lit("streets").alias("layer"), "*"))
    for pad in pads:
        rows = rows.unionByName(geometry.pad_extent(b, pad).select(F.lit(f"boundary_pad_{pad}").alias("layer"), "*"))
    return rows


# ---------------------------------------------------------------------------- validity

def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _sign(v: Column) -> Column:
    return F.signum(v)


def polygon_validity(spark: SparkSession, source_dir: str, cell_deg: float | None = None) -> DataFrame:
    """Validity per (objectid, part): rings closed, at least 4 vertices, non-zero area, no
    two edges crossing or touching (except consecutive edges of a ring at their shared
    vertex) and every hole inside its shell. Tested in degrees as stored. A disconnected
    interior is not detected, so this is less than full polygon validity.

    Edge pairs are found with a grid self-join on (objectid, part, cell), never by pairing
    all edges of a part.
    """
    bnd = st.boundary(spark, source_dir)
    rings = geometry.polygon_rings(bnd)
    ring_checks = rings.select(
        "objectid", "part", "ring",
        (F.col("path")[0] == F.element_at("path", -1)).alias("closed"),
        (F.size("path") >= 4).alias("enough"),
        (geometry.shoelace(F.col("path")) != 0).alias("area"))
    per_part = ring_checks.groupBy("objectid", "part").agg(
        F.bool_and(F.col("closed") & F.col("enough") & F.col("area")).alias("rings_ok"))

    edges = rings.select("objectid", "part", "ring", F.size("path").alias("n"),
                         F.posexplode(geometry.pieces_of(F.col("path"))).alias("i", "e")).select(
        "objectid", "part", "ring", "n", "i", "e.x1", "e.y1", "e.x2", "e.y2")
    if cell_deg is None:
        ext = edges.agg(F.max(F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1"))))
                        .alias("m")).first()["m"]
        cell_deg = max(float(ext or 1.0), 1e-9)
    c = float(cell_deg)
    cells = edges.select("*", F.explode(F.sequence(F.floor(F.least("x1", "x2") / c).cast("long"),
                                                   F.floor(F.greatest("x1", "x2") / c).cast("long"))).alias("cx"))
    cells = cells.select("*", F.explode(F.sequence(F.floor(F.least("y1", "y2") / c).cast("long"),
                                                   F.floor(F.greatest("y1", "y2") / c).cast("long"))).alias("cy"))
    a = cells.select(*[F.col(k).alias(f"a_{k}") for k in ("objectid", "part", "ring", "n", "i", "x1", "y1", "x2", "y2",
                                                         "cx", "cy")])
    b = cells.select(*[F.col(k).alias(f"b_{k}") for k in ("objectid", "part", "ring", "i", "x1", "y1", "x2", "y2",
                                                         "cx", "cy")])
    pairs = a.join(b, (F.col("a_objectid") == F.col("b_objectid")) & (F.col("a_part") == F.col("b_part"))
                   & (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy"))
                   & ((F.col("a_ring") < F.col("b_ring"))
                      | ((F.col("a_ring") == F.col("b_ring")) & (F.col("a_i") < F.col("b_i")))))
    o1 = _sign(_orient(F.col("a_x1"), F.col("a_y1"), F.col("a_x2"), F.col("a_y2"), F.col("b_x1"), F.col("b_y1")))
    o2 = _sign(_orient(F.col("a_x1"), F.col("a_y1"), F.col("a_x2"), F.col("a_y2"), F.col("b_x2"), F.col("b_y2")))
    o3 = _sign(_orient(F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2"), F.col("a_x1"), F.col("a_y1")))
    o4 = _sign(_orient(F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2"), F.col("a_x2"), F.col("a_y2")))
    boxes = ((F.least("a_x1", "a_x2") <= F.greatest("b_x1", "b_x2")) & (F.least("b_x1", "b_x2") <= F.greatest("a_x1", "a_x2"))
             & (F.least("a_y1", "a_y2") <= F.greatest("b_y1", "b_y2")) & (F.least("b_y1", "b_y2") <= F.greatest("a_y1", "a_y2")))
    meet = (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes
    last = F.col("a_n") - 2
    same_ring = F.col("a_ring") == F.col("b_ring")
    next_edge = same_ring & (F.col("b_i") == F.col("a_i") + 1)
    wrap_edge = same_ring & (F.col("a_i") == 0) & (F.col("b_i") == last)
    # Consecutive edges share a vertex; they are faulty only when the second folds back
    # along the first (collinear and pointing back).
    fold_next = (o2 == 0) & (((F.col("b_x2") - F.col("b_x1")) * (F.col("a_x1") - F.col("a_x2"))
                              + (F.col("b_y2") - F.col("b_y1")) * (F.col("a_y1") - F.col("a_y2"))) > 0)
    fold_wrap = (o1 == 0) & (((F.col("a_x2") - F.col("a_x1")) * (F.col("b_x1") - F.col("b_x2"))
                              + (F.col("a_y2") - F.col("a_y1")) * (F.col("b_y1") - F.col("b_y2"))) > 0)
    bad = (F.when(next_edge, fold_next).when(wrap_edge, fold_wrap).otherwise(meet))
    crossings = pairs.where(bad).select(F.col("a_objectid").alias("objectid"), F.col("a_part").alias("part")).distinct()

    # Holes: the first vertex of every hole must lie strictly inside its own shell.
    key = (F.col("objectid").cast("long") * F.lit(1 << 20) + F.col("part")).alias("fid")
    shells = rings.where(F.col("ring") == 0).select(
        key, F.array(F.array(F.transform("path", lambda v: F.array(v["x"], v["y"])))).alias("coordinates"))
    holes = rings.where(F.col("ring") > 0).select(
        "objectid", "part", key, F.col("path")[0]["x"].alias("hx"), F.col("path")[0]["y"].alias("hy"))
    tested = spatial.containing_ids(holes, shells, "hx", "hy", id_col="fid", out="__in")
    holes_ok = tested.groupBy("objectid", "part").agg(
        F.bool_and(F.coalesce(F.array_contains("__in", F.col("fid")), F.lit(False))).alias("holes_ok"))

    out = (per_part.join(holes_ok, ["objectid", "part"], "left")
           .join(crossings.withColumn("crossed", F.lit(True)), ["objectid", "part"], "left"))
    valid = F.col("rings_ok") & F.coalesce("holes_ok", F.lit(True)) & ~F.coalesce("crossed", F.lit(False))
    return out.select(F.col("objectid").cast("long"), F.col("part").cast("int"), valid.alias("valid"))


# ---------------------------------------------------------------------------- control points

def boundary_probes(boundary: DataFrame, offset_deg: float = 1e-6) -> DataFrame:
    """Control points derived from the boundary with their expected containment:

    * ``vertex``  every ring vertex (on the boundary: expected outside)
    * ``inner``   each edge midpoint moved ``offset_deg`` toward the polygon interior
    * ``outer``   the same point moved toward the exterior

    The interior side follows ring orientation: left of a counter-clockwise shell edge,
    right of a counter-clockwise hole edge.
    """
    rings = geometry.polygon_rings(boundary)
    oriented = rings.withColumn("__ccw", geometry.shoelace(F.col("path")) > 0)
    verts = oriented.select("objectid", "part", "ring", F.posexplode("path").alias("seq", "v")).select(
        "objectid", "part", "ring", "seq", F.lit("vertex").alias("kind"), F.col("v.x").alias("lon"),
        F.col("v.y").alias("lat"), F.lit(False).alias("expected"))
    edges = oriented.select("objectid", "part", "ring", "__ccw",
                            F.posexplode(geometry.pieces_of(F.col("path"))).alias("seq", "e"))
    dx = F.col("e.x2") - F.col("e.x1")
    dy = F.col("e.y2") - F.col("e.y1")
    norm = F.sqrt(dx * dx + dy * dy)
    interior_left = F.col("__ccw") == (F.col("ring") == 0)
    side = F.when(interior_left, F.lit(1.0)).otherwise(F.lit(-1.0))
    mx = (F.col("e.x1") + F.col("e.x2")) / 2
    my = (F.col("e.y1") + F.col("e.y2")) / 2
    lx = -dy / norm * offset_deg * side
    ly = dx / norm * offset_deg * side
    base = edges.where(norm > 0)
    inner = base.select("objectid", "part", "ring", "seq", F.lit("inner").alias("kind"), (mx + lx).alias("lon"),
                        (my + ly).alias("lat"), F.lit(True).alias("expected"))
    outer = base.select("objectid", "part", "ring", "seq", F.lit("outer").alias("kind"), (mx - lx).alias("lon"),
                        (my - ly).alias("lat"), F.lit(False).alias("expected"))
    return verts.unionByName(inner).unionByName(outer)


def probe_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control points of every boundary feature tested against containment in that feature:
    expected and actual flags per point, and ``ok`` when they agree."""
    bnd = st.boundary(spark, source_dir)
    probes = boundary_probes(bnd)
    tested = spatial.containing_ids(probes, bnd, "lon", "lat", out="__in")
    inside = F.coalesce(F.array_contains("__in", F.col("objectid").cast("long")), F.lit(False))
    return tested.select(F.col("objectid").cast("long"), F.col("part").cast("int"), F.col("ring").cast("int"),
                         F.col("seq").cast("int"), "kind", "lon", "lat", "expected", inside.alias("inside"),
                         (inside == F.col("expected")).alias("ok"))


def check_control_points(points: DataFrame, boundary: DataFrame) -> DataFrame:
    """The caller's labelled points tested against the boundary, before any count relies on it.

    ``points`` has ``objectid``, ``lon``, ``lat`` and ``expected``, whether the point should lie
    strictly inside some boundary polygon. Every row comes back with ``inside`` and ``ok``,
    whether that is as expected; ``ok`` is null where nothing is expected or the point has no
    coordinates. Other columns stay.
    """
    tested = spatial.tag_within(points, boundary, "lon", "lat", "inside")
    return tested.withColumn("ok", F.col("inside") == F.col("expected"))


# ---------------------------------------------------------------------------- formats

def read_wkt_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The boundary WKT text parsed into vertices with part and ring numbers."""
    b = read_all_boundary(spark, source_dir).where(F.col("wkt").isNotNull())
    return files.parse_wkt_polygons(b.select(F.col("objectid").cast("long"), "wkt"))


STREET_PROPERTIES = [("OBJECTID", "objectid"), ("NAME", "name"), ("CLASS", "class"),
                     ("ROUTE_STAT", "route_stat"), ("ACCEPTED", "accepted")]


def street_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """(objectid, feature): each street segment as GeoJSON Feature text."""
    segs = st.streets(spark, source_dir)
    return segs.select(F.col("objectid").cast("long"),
                       files.feature_json("geometry_type", "coordinates", STREET_PROPERTIES).alias("feature"))


def read_geojson(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the street layer as one GeoJSON FeatureCollection (a bounded layer) and read it
    back as one row per feature with properties and coordinates."""
    path = out_path or fresh_dir(spark, source_tag(source_dir), "streets_geojson")
    files.write_feature_collection(street_features(spark, source_dir), path, mode=write_mode(out_path is None))
    feats = files.read_geojson(spark, path, [p for p, _ in STREET_PROPERTIES])
    return feats.select(F.col("objectid").cast("long").alias("objectid"), "name", "class", "route_stat", "accepted",
                        "geometry_type", "coordinates")


def write_geojson(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Interstate centerlines with geometry as GeoJSON, written one feature per line."""
    segs = st.streets(spark, source_dir).where((F.col("route_stat") == "INTERSTATE")
                                               & F.col("coordinates").isNotNull())
    feats = segs.select(F.col("objectid").cast("long"),
                        files.feature_json("geometry_type", "coordinates", STREET_PROPERTIES).alias("feature"))
    path = out_path or fresh_dir(spark, source_tag(source_dir), "interstates_geojson")
    files.write_geojson(feats, path, mode=write_mode(out_path is None))
    return feats
