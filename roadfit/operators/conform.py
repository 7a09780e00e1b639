"""Conform sources whose schemas drift into typed tables.

* ``conform_regional``   two text-only regional layers -> one 17-column silver table
* ``curate_national``    the national text feed -> typed, trimmed, renamed events
* ``clean_census``       the fatal-crash census -> the 20-column analysis extract
* ``union_drifting``     stack frames by name, nulls for the columns a frame lacks
* ``normalize_columns``, ``drop_empty_columns``, ``select_present``: schema helpers

A field a layer does not publish stays null; a blank published count is 0. Missing and
zero mean different things, and the silver table keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfit.functions.numbers import count_or_zero, flag_01, to_double, to_int, true_text
from roadfit.functions.text import blank_to_null, distinct_names, snake_name, upper_name
from roadfit.functions.timecols import date_from_parts, parse_date, parse_wall_time

OLDER_LAYER = "2010_2019"
NEWER_LAYER = "2020"

SILVER_COLUMNS = [
    ("record_no", "string"), ("source_layer", "string"), ("collision_date", "date"),
    ("latitude", "double"), ("longitude", "double"), ("fatalities", "int"), ("non_motorists", "int"),
    ("crash_year", "int"), ("truck_involved", "int"), ("serious_injuries", "int"), ("pedestrian", "int"),
    ("bicycle", "int"), ("crash_type", "string"), ("manner_of_collision", "string"), ("lighting", "string"),
    ("weather", "string"), ("first_harmful_event", "string"),
]


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def _usable(lat_text: str, lon_text: str, date_text: str) -> Column:
    return ((F.trim(F.col(lat_text)) != "") & (F.trim(F.col(lon_text)) != "")
            & (F.trim(F.col(date_text)) != ""))


def conform_older_layer(raw: DataFrame, layer: str = OLDER_LAYER, keep_unusable: bool = False) -> DataFrame:
    """Silver rows of the 2010-2019 layer (published fields typed, the others null)."""
    date = parse_date("collisiond")
    cols = {
        "record_no": F.col("mstrrecnbr"), "source_layer": F.lit(layer), "collision_date": date,
        "latitude": to_double("latdecimal"), "longitude": to_double("longdecima"),
        "fatalities": count_or_zero("nbrfatalit"), "non_motorists": count_or_zero("nbrnonmoto"),
        "crash_year": F.coalesce(to_int("year"), F.year(date)), "truck_involved": flag_01("truck_c"),
    }
    out = _silver_select(raw, cols)
    return out if keep_unusable else out.transform(_keep_usable)


def conform_newer_layer(raw: DataFrame, layer: str = NEWER_LAYER, keep_unusable: bool = False) -> DataFrame:
    """Silver rows of the 2020 layer (published fields typed, the others null)."""
    date = parse_date("collisiond")
    cols = {
        "record_no": F.col("mstrrecnbr"), "source_layer": F.lit(layer), "collision_date": date,
        "latitude": to_double("latdecimal"), "longitude": to_double("longdecima"),
        "fatalities": count_or_zero("nbrfatalit"), "non_motorists": count_or_zero("nbrnonmoto"),
        "crash_year": F.year(date), "serious_injuries": flag_01("si_c"), "pedestrian": flag_01("ped"),
        "bicycle": flag_01("bike"), "crash_type": blank_to_null("crash_type"),
        "manner_of_collision": blank_to_null("manner_of"), "lighting": blank_to_null("lighting_c"),
        "weather": blank_to_null("weather"), "first_harmful_event": blank_to_null("first_harm"),
    }
    out = _silver_select(raw, cols)
    return out if keep_unusable else out.transform(_keep_usable)


def _silver_select(raw: DataFrame, cols: dict[str, Column]) -> DataFrame:
    exprs = [cols.get(name, _null(t)).cast(t).alias(name) for name, t in SILVER_COLUMNS]
    # The raw text of the coordinates is kept until the usability filter has run.
    return raw.select(*exprs, F.col("latdecimal").alias("__lat_text"), F.col("longdecima").alias("__lon_text"),
                      F.col("collisiond").alias("__date_text"))


def _keep_usable(df: DataFrame) -> DataFrame:
    ok = (_usable("__lat_text", "__lon_text", "__date_text") & F.col("collision_date").isNotNull()
          & F.col("crash_year").isNotNull())
    return df.where(ok).drop("__lat_text", "__lon_text", "__date_text")


def conform_regional(older: DataFrame, newer: DataFrame) -> DataFrame:
    """The 17-column silver table: both layers conformed and stacked, repeats kept."""
    return conform_older_layer(older).unionByName(conform_newer_layer(newer))


def silver_with_drops(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Silver columns plus ``__usable`` for every raw row, for drop reports."""
    def tag(df: DataFrame) -> DataFrame:
        ok = (_usable("__lat_text", "__lon_text", "__date_text") & F.col("collision_date").isNotNull()
              & F.col("crash_year").isNotNull())
        return df.withColumn("usable", F.coalesce(ok, F.lit(False))).drop("__lat_text", "__lon_text", "__date_text")
    return conform_older_layer(older, keep_unusable=True).transform(tag).unionByName(
        conform_newer_layer(newer, keep_unusable=True).transform(tag))


# ---------------------------------------------------------------------------- national feed

CURATED_COLUMNS = ["event_id", "severity", "start_time", "start_lat", "start_lng", "street", "city", "county",
                   "state", "zipcode", "sunrise_sunset", "weather_condition", "junction", "crossing",
                   "traffic_signal", "stop", "event_year"]


def curate_national(raw: DataFrame) -> DataFrame:
    """Typed national events: parsed wall time, true/false flags, ``event_year``."""
    ts = parse_wall_time("start_time")
    return raw.select(
        F.col("event_id").cast("string"), F.col("severity").cast("int"), ts.alias("start_time"),
        F.col("start_lat").cast("double"), F.col("start_lng").cast("double"),
        "street", "city", "county", "state", "zipcode", "sunrise_sunset", "weather_condition",
        *[true_text(c).alias(c) for c in ("junction", "crossing", "traffic_signal", "stop")],
        F.year(ts).cast("int").alias("event_year"))


# ---------------------------------------------------------------------------- census

# Coordinates the census uses for "not reported".
LATITUDE_SENTINELS = (77.7777, 88.8888, 99.9999)
LONGITUDE_SENTINELS = (777.7777, 888.8888, 999.9999)

CENSUS_COLUMNS = ["case_id", "year", "month", "day", "hour", "minute", "county", "county_name", "city",
                  "city_name", "latitude", "longitude", "fatalities", "route_type", "roadway",
                  "functional_system", "first_harmful_event", "lighting", "weather", "crash_date"]


def clean_coordinates(lat: Column, lon: Column, west: bool = True) -> tuple[Column, Column]:
    """Sentinels to null first, then (with ``west``) longitudes forced negative."""
    lat_c = F.when(lat.isin(*LATITUDE_SENTINELS), _null("double")).otherwise(lat)
    lon_n = F.when(lon.isin(*LONGITUDE_SENTINELS), _null("double")).otherwise(lon)
    lon_c = -F.abs(lon_n) if west else lon_n
    return lat_c, lon_c


def clean_census(census: DataFrame, state_code: int | None = 47) -> DataFrame:
    """The census extract: renamed, sentinels removed, longitudes west, ``crash_date``."""
    rows = census if state_code is None else census.where(F.col("state") == state_code)
    lat, lon = clean_coordinates(F.col("latitude"), F.col("longitud"))
    return rows.select(
        F.col("st_case").cast("long").alias("case_id"), F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("day").cast("int"), F.col("hour").cast("int"), F.col("minute").cast("int"),
        F.col("county").cast("int"), F.col("countyname").alias("county_name"), F.col("city").cast("int"),
        F.col("cityname").alias("city_name"), lat.alias("latitude"), lon.alias("longitude"),
        F.col("fatals").cast("int").alias("fatalities"), F.col("routename").alias("route_type"),
        F.col("tway_id").alias("roadway"), F.col("func_sysname").alias("functional_system"),
        F.col("harm_evname").alias("first_harmful_event"), F.col("lgt_condname").alias("lighting"),
        F.col("weathername").alias("weather"), date_from_parts("year", "month", "day").alias("crash_date"))


# ---------------------------------------------------------------------------- schema helpers

def union_drifting(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is null in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_present(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    have = set(df.columns)
    return df.select(*[c for c in wanted if c in have])


def normalize_columns(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename columns to snake or upper style; collisions get ``_2``, ``_3`` suffixes."""
    fn = snake_name if style == "snake" else upper_name
    return df.toDF(*distinct_names(fn(c) or "col" for c in df.columns))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row (one aggregate over all columns)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])
