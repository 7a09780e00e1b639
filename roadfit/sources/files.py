"""File readers and writers: quoted CSV, GeoJSON, WKT text and partitioned Parquet.

* ``write_csv`` / ``read_raw_csv``        CSV with a header, quotes doubled inside fields;
                                          raw reads bind a declared all-text schema by position
* ``read_inferred_csv``                   CSV with inferred types (exploration only)
* ``feature_json`` / ``write_geojson``    GeoJSON Feature text per row, one feature per line
* ``read_geojson``                        FeatureCollection files or one feature per line
* ``parse_wkt_polygons``                  POLYGON / MULTIPOLYGON text to vertex rows
* ``write_partitioned`` / ``load_by_period`` / ``scan_curated``: partitioned Parquet sinks
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------------------- CSV


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header; fields quoted with '"' when needed and inner quotes doubled.

    Leading and trailing spaces are kept (Spark's writer trims them by default), since
    raw text such as a street name with a trailing space must survive the round trip.
    """
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV read with every column as text, bound by position, header skipped.

    Empty fields and quoted empty fields both read as null.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
           .option("quote", '"').option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                        for c in columns])


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types (costs an extra pass; for exploration)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').csv(path))


# ---------------------------------------------------------------------------- GeoJSON

def feature_json(geometry_type: str, coordinates: str, properties: list[tuple[str, str]]) -> Column:
    """GeoJSON Feature text: a geometry of the stored type (a LineString is the single part
    of the stored parts array) and the given ``(property name, column)`` pairs, nulls kept."""
    coords = F.col(coordinates)
    # A feature with coordinates but no stored type is written by its number of parts,
    # so its geometry is never lost; a LineString of several parts is written whole.
    gt = F.coalesce(F.col(geometry_type),
                    F.when(F.size(coords) == 1, F.lit("LineString")).otherwise(F.lit("MultiLineString")))
    single = (gt == "LineString") & (F.size(coords) == 1)
    line = F.to_json(F.struct(F.lit("LineString").alias("type"), coords[0].alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiLineString").alias("type"), coords.alias("coordinates")))
    geometry = (F.when(coords.isNull(), F.lit("null"))
                .when(single, line).otherwise(multi))
    props = F.to_json(F.struct(*[F.col(c).alias(name) for name, c in properties]),
                      {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), props, F.lit("}"))


def write_geojson(features: DataFrame, path: str, feature_col: str = "feature", mode: str = "errorifexists") -> str:
    """Text files with one GeoJSON Feature per line (splittable; each task writes its part)."""
    features.select(feature_col).write.mode(mode).text(path)
    return path


def write_feature_collection(features: DataFrame, path: str, feature_col: str = "feature",
                             order_col: str = "objectid", mode: str = "errorifexists") -> str:
    """One FeatureCollection document. A single JSON document is written by one task, so
    use this only for bounded layers; ``write_geojson`` scales."""
    first = features.agg(F.min(order_col).alias("m"))
    lines = features.crossJoin(F.broadcast(first)).select(
        F.lit(1).alias("__part"), F.col(order_col).cast("double").alias("__ord"),
        F.concat(F.when(F.col(order_col) == F.col("m"), F.lit("")).otherwise(F.lit(",")),
                 F.col(feature_col)).alias("value"))
    head = features.sparkSession.createDataFrame([(0, 0.0, '{"type":"FeatureCollection","features":[')],
                                                 "__part int, __ord double, value string")
    tail = features.sparkSession.createDataFrame([(2, 0.0, "]}")], "__part int, __ord double, value string")
    doc = head.unionByName(lines).unionByName(tail).orderBy("__part", "__ord").coalesce(1)
    doc.select("value").write.mode(mode).text(path)
    return path


LINE_COORDS = "array<array<array<double>>>"


def read_geojson(spark: SparkSession, path: str, properties: list[str], one_per_line: bool = False) -> DataFrame:
    """Features of line layers as rows: the named properties (lower-cased column names),
    ``geometry_type`` and ``coordinates`` as parts of [lon, lat] vertices.

    A FeatureCollection file is one JSON document (one task per file); files with one
    Feature per line split like any text. Coordinates are read as raw JSON and decoded
    per geometry type, since LineString and MultiLineString nest differently.
    """
    prop_fields = ", ".join(f"`{p}`:string" for p in properties)
    feature = f"struct<type:string, geometry:struct<type:string, coordinates:string>, properties:struct<{prop_fields}>>"
    if one_per_line:
        raw = spark.read.text(path)
        feats = raw.select(F.from_json("value", feature).alias("f")).where(F.col("f").isNotNull())
    else:
        doc = spark.read.schema(f"type string, features array<{feature}>").option("multiLine", True).json(path)
        feats = doc.select(F.explode("features").alias("f"))
    gtype = F.col("f.geometry.type")
    raw_coords = F.col("f.geometry.coordinates")
    coords = (F.when(gtype == "LineString", F.array(F.from_json(raw_coords, "array<array<double>>")))
              .when(gtype == "MultiLineString", F.from_json(raw_coords, LINE_COORDS)))
    return feats.select(*[F.col(f"f.properties.`{p}`").alias(p.lower()) for p in properties],
                        gtype.alias("geometry_type"), coords.alias("coordinates"))


# ---------------------------------------------------------------------------- WKT

def parse_wkt_polygons(df: DataFrame, wkt: str = "wkt", id_col: str = "objectid") -> DataFrame:
    """POLYGON / MULTIPOLYGON text to one row per vertex: id, part, ring, seq, lon, lat.

    The text is rewritten into JSON arrays with regular expressions ('(' -> '[', pairs
    'x y' -> '[x,y]') and decoded with ``from_json``; numbers keep their written value.
    """
    text = F.upper(F.trim(F.col(wkt)))
    body = F.regexp_replace(text, r"^(MULTIPOLYGON|POLYGON)\s*", "")
    pairs = F.regexp_replace(body, r"(-?[0-9.eE+-]+)\s+(-?[0-9.eE+-]+)", "[$1,$2]")
    arr = F.translate(F.regexp_replace(pairs, r"\s+", ""), "()", "[]")
    multi = text.startswith("MULTIPOLYGON")
    polys = F.when(multi, F.from_json(arr, "array<array<array<array<double>>>>")).otherwise(
        F.array(F.from_json(arr, "array<array<array<double>>>")))
    parts = df.select(F.col(id_col), F.posexplode(polys).alias("part", "rings"))
    rings = parts.select(id_col, "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select(id_col, "part", "ring", F.posexplode("verts").alias("seq", "v"))
    return verts.select(id_col, F.col("part").cast("int"), F.col("ring").cast("int"), F.col("seq").cast("int"),
                        F.col("v")[0].alias("lon"), F.col("v")[1].alias("lat"))


# ---------------------------------------------------------------------------- partitioned Parquet

def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      sort_within: list[str] | None = None) -> str:
    """Snappy Parquet partitioned by ``by``. Rows are clustered by the partition keys first
    (one shuffle) so each partition is written as few files rather than one per task.
    The ``rebalance`` hint lets adaptive execution split a partition key that holds a
    large share of the rows over several tasks (and files) and merge small ones, so a
    hot year never lands in a single task. ``sort_within`` orders rows inside files so
    row-group statistics prune well. With dynamic partition overwrite only the
    partitions present in ``df`` are replaced.
    """
    out = df.hint("rebalance", *by)
    if sort_within:
        out = out.sortWithinPartitions(*by, *sort_within)
    (out.write.mode(mode).option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    return path


def scan_curated(spark: SparkSession, path: str, predicate: Column | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Read a partitioned table; partition filters prune folders, other filters row groups."""
    df = spark.read.parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns) if columns else df
