"""Landed API pages: GeoJSON FeatureCollections stored one page per row.

``flatten_feature_pages`` parses each page body with ``from_json`` (a declared schema,
no inference) and explodes its features, so pages are spread over tasks like any other
rows. Property values are read as text exactly as published, whatever their JSON type.
``land_by_layer`` writes one raw table per layer with snake_case names, without the
columns a layer never fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfit.functions.text import distinct_names, snake_name
from roadfit.operators.conform import drop_empty_columns

# A FeatureCollection page: features with an id, an optional Point geometry and
# properties kept as text.
PAGE_SCHEMA = ("struct<type:string, features:array<struct<type:string, id:long, "
               "geometry:struct<type:string, coordinates:array<double>>, properties:map<string,string>>>, "
               "exceededTransferLimit:boolean>")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``(layer, page_no, fc)``, one row per stored page; ``fc.features`` is null where the
    body is no JSON or has no list of features."""
    return pages.dropDuplicates(["page_id"]).select("layer", "page_no", F.from_json("body", PAGE_SCHEMA).alias("fc"))


def flatten_feature_pages(pages: DataFrame, body: str = "body", keep: list[str] | None = None,
                          dedupe_on: str | None = "page_id") -> DataFrame:
    """One row per feature: ``keep`` columns, feature_id, properties (map), geometry.

    A page stored more than once (same ``dedupe_on`` value) counts once; repeated
    features inside bodies are kept.
    """
    keep = keep or []
    rows = pages.dropDuplicates([dedupe_on]) if dedupe_on else pages
    parsed = rows.select(*keep, F.from_json(F.col(body), PAGE_SCHEMA).alias("fc"))
    feats = parsed.select(*keep, F.explode("fc.features").alias("f"))
    return feats.select(*keep, F.col("f.id").alias("feature_id"), F.col("f.properties").alias("properties"),
                        F.col("f.geometry").alias("geometry"))


def prop(name: str) -> Column:
    """A property's published text (null when absent or JSON null)."""
    return F.col("properties")[name]


def point_lon_lat(geometry: str = "geometry") -> tuple[Column, Column]:
    g = F.col(geometry)
    is_point = g["type"] == F.lit("Point")
    return (F.when(is_point, g["coordinates"][0]), F.when(is_point, g["coordinates"][1]))


def feature_rows(features: DataFrame, layer_col: str = "layer") -> DataFrame:
    """The raw row of each flattened feature: layer, feature_id, record number, collision
    time in epoch milliseconds, year (published ``Year``, else lower-case ``year``),
    fatality, latitude and longitude text as published, and the Point coordinates."""
    lon, lat = point_lon_lat()
    return features.select(
        F.col(layer_col).alias("layer"), F.col("feature_id").cast("long"), prop("MstrRecNbr").alias("record_no"),
        prop("CollisionD").try_cast("long").alias("collision_ms"),
        F.coalesce(prop("Year"), prop("year")).alias("year"), prop("NbrFatalit").alias("fatalities_text"),
        prop("LatDecimal").alias("lat_text"), prop("LongDecima").alias("lon_text"),
        lon.cast("double").alias("point_lon"), lat.cast("double").alias("point_lat"))


def land_by_layer(features: DataFrame, root: str, layer_col: str = "layer", mode: str = "errorifexists") -> dict[str, str]:
    """Write one raw Parquet table per layer below ``root``: every property as a snake_case
    text column, plus feature_id and point coordinates; columns a layer never fills are
    dropped. Returns the written path per layer.

    The set of property names per layer is schema-sized, so it is the only thing
    collected; the rows are written by the executors.
    """
    keys = (features.select(layer_col, F.explode(F.map_keys("properties")).alias("k"))
            .distinct().collect())
    by_layer: dict[str, list[str]] = {}
    for row in keys:
        by_layer.setdefault(row[layer_col], []).append(row["k"])
    lon, lat = point_lon_lat()
    written = {}
    for layer, names in sorted(by_layer.items()):
        names = sorted(names)
        own = distinct_names(map(snake_name, names), taken=("feature_id", "point_lon", "point_lat"))
        cols = [prop(k).alias(name) for k, name in zip(names, own, strict=True)]
        rows = features.where(F.col(layer_col) == layer).select(
            F.col("feature_id"), *cols, lon.alias("point_lon"), lat.alias("point_lat"))
        path = f"{root.rstrip('/')}/{snake_name(layer)}"
        drop_empty_columns(rows).write.mode(mode).parquet(path)
        written[layer] = path
    return written
