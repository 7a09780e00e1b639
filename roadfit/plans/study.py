"""The study's scope and the derived inputs every job shares.

A ``Study`` names the place under test (state, county and city labels of the national
feed, the census state code), the comparison window and the spatial thresholds. The
functions below read the named tables below a source folder and derive the common
inputs: the boundary and its boxes, the study-state events, the conformed regional
benchmark, the cleaned census and the street pieces with their attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.functions.text import street_key
from roadfit.functions.timecols import parse_wall_time
from roadfit.operators import conform, geometry, spatial
from roadfit.operators.classify import agency_label
from roadfit.session import shared_dir
from roadfit.sources.tables import read_table


@dataclass(frozen=True)
class Study:
    state: str = "TN"
    county: str = "Tallow"
    city: str = "Kessridge"
    census_state: int = 47
    first_year: int = 2016
    last_year: int = 2020
    envelope_pad: float = 0.02
    regional_pad: float = 0.01
    snap_radius_ft: float = 100.0
    match_radius_m: float = 250.0
    serious_severity: int = 3


DEFAULT = Study()

STREET_ATTRS = ["name", "class", "route_no", "route_stat", "accepted", "spdlimit", "lanes"]

_REUSED: dict[tuple, DataFrame] | None = None


@contextmanager
def reused_inputs() -> Iterator[None]:
    """Within the block, each derived study-area input (events in the box or the city,
    in-city benchmark rows, in-city census crashes, classified events) is computed once
    and checkpointed to the shared folder, and every job built inside reads that copy.

    These inputs are bounded by the study area, not by the national table. Jobs that
    combine many figures (the verification of published figures) use this so that the
    spatial joins behind the figures run once instead of once per figure.
    """
    global _REUSED
    outer = _REUSED
    _REUSED = {} if outer is None else outer
    try:
        yield
    finally:
        _REUSED = outer


def _reused(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    if _REUSED is None:
        return build()
    if key not in _REUSED:
        shared_dir(spark)
        _REUSED[key] = build().checkpoint()
    return _REUSED[key]


# ---------------------------------------------------------------------------- layers

def boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """City boundary features that have geometry."""
    return read_table(spark, source_dir, "city_boundary").where(F.col("coordinates").isNotNull())


def boundary_box(spark: SparkSession, source_dir: str, pad: float = 0.0) -> tuple[float, float, float, float] | None:
    """The boundary extent in degrees, grown by ``pad``: four literals for pushed-down filters."""
    verts = geometry.polygon_vertices(boundary(spark, source_dir))
    ext = geometry.collect_extent(geometry.layer_extent(verts))
    if ext is None:
        return None
    return (ext[0] - pad, ext[1] - pad, ext[2] + pad, ext[3] + pad)


def streets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "street_segments")


def street_pieces(spark: SparkSession, source_dir: str, attrs: list[str] | None = None) -> DataFrame:
    """Street pieces in state-plane feet with ``seg_key`` (the name's street key) and attributes."""
    attrs = STREET_ATTRS if attrs is None else attrs
    segs = streets(spark, source_dir).where(F.col("coordinates").isNotNull()).withColumn(
        "seg_key", street_key("name"))
    return geometry.line_pieces(segs, keep=["seg_key", *attrs])


# ---------------------------------------------------------------------------- national events

def national(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "crash_events")


def state_events(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """National rows of the study state (repeats kept)."""
    return national(spark, source_dir).where(F.col("state") == study.state)


def envelope_events(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Study-state rows with both coordinates inside the boundary box padded by ``envelope_pad``."""
    def build() -> DataFrame:
        box = boundary_box(spark, source_dir, study.envelope_pad)
        return spatial.box_filter(state_events(spark, source_dir, study), "start_lng", "start_lat", box)
    return _reused(spark, ("envelope_events", source_dir, study), build)


def city_events(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Study-state rows strictly inside the boundary, with ``start_ts`` parsed (repeats kept).

    The unpadded boundary box is applied first as literal bounds, so the scan reads only
    row groups that can hold in-city points.
    """
    def build() -> DataFrame:
        box = boundary_box(spark, source_dir)
        rows = spatial.box_filter(state_events(spark, source_dir, study), "start_lng", "start_lat", box)
        inside = spatial.inside_filter(rows, boundary(spark, source_dir), "start_lng", "start_lat")
        return inside.withColumn("start_ts", parse_wall_time("start_time"))
    return _reused(spark, ("city_events", source_dir, study), build)


def classified_events(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Study events placed in the city or not, snapped by name then distance, with agency.

    Scope: study-state rows with both coordinates in the padded boundary box, one row
    each, repeats kept.
    """
    def build() -> DataFrame:
        events = envelope_events(spark, source_dir, study)
        tagged = spatial.tag_within(events, boundary(spark, source_dir), "start_lng", "start_lat", "in_city")
        pts = spatial.project_points(tagged.withColumn("__key", street_key("street")), "start_lng", "start_lat")
        pieces = street_pieces(spark, source_dir)
        snapped = spatial.snap_by_name(pts, pieces, study.snap_radius_ft, "__key", "seg_key",
                                       payload=STREET_ATTRS, out="__snap")
        s = F.col("__snap")
        return snapped.select(
            "event_id", F.col("severity").cast("int"), "start_time", "start_lat", "start_lng", "street", "city",
            "county", "zipcode", "sunrise_sunset", "weather_condition", "junction", "crossing", "traffic_signal",
            "stop", "in_city",
            agency_label(s["route_stat"], s["accepted"]).alias("agency"),
            s["name"].alias("seg_name"), s["class"].alias("seg_class"), s["route_no"].alias("route_no"),
            s["route_stat"].alias("route_stat"), s["accepted"].alias("accepted"),
            s["spdlimit"].cast("int").alias("spdlimit"), s["lanes"].cast("int").alias("lanes"),
            s["dist"].alias("dist_ft"), F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(
                s["rank"] == 0).alias("name_match"))
    return _reused(spark, ("classified_events", source_dir, study), build)


def in_city_classified(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    return classified_events(spark, source_dir, study).where(F.col("in_city"))


# ---------------------------------------------------------------------------- regional benchmark

def regional_layers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "regional_crash_2010s"),
            read_table(spark, source_dir, "regional_crash_2020"))


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conformed regional rows of both layers (repeats kept)."""
    older, newer = regional_layers(spark, source_dir)
    return conform.conform_regional(older, newer)


def city_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed regional rows strictly inside the boundary."""
    def build() -> DataFrame:
        box = boundary_box(spark, source_dir)
        rows = spatial.box_filter(silver(spark, source_dir), "longitude", "latitude", box)
        return spatial.inside_filter(rows, boundary(spark, source_dir), "longitude", "latitude")
    return _reused(spark, ("city_silver", source_dir), build)


# ---------------------------------------------------------------------------- census

def census(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """The cleaned census extract of the study state."""
    return conform.clean_census(read_table(spark, source_dir, "fatal_accidents"), study.census_state)


def city_census(spark: SparkSession, source_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Cleaned census crashes strictly inside the boundary."""
    def build() -> DataFrame:
        box = boundary_box(spark, source_dir)
        rows = spatial.box_filter(census(spark, source_dir, study), "longitude", "latitude", box)
        return spatial.inside_filter(rows, boundary(spark, source_dir), "longitude", "latitude")
    return _reused(spark, ("city_census", source_dir, study), build)


def year_spine(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per year from ``first`` to ``last``, for zero-filled yearly reports."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
