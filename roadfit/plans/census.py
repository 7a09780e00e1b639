"""Jobs over the fatal-crash census: the cleaned extract and event-level recall.

Recall asks, per in-city census crash, whether the national dataset holds an event on
the same calendar day within a distance threshold. Matching goes by day and place: a
crash meets only the events in the few cells that can hold its nearest one, so neither a
busy day nor a busy place is ever paired as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.functions.geo import METRES_PER_DEGREE, equirect_distance_m
from roadfit.functions.numbers import pct
from roadfit.functions.timecols import date_from_parts, parse_wall_time
from roadfit.operators import conform, geometry, nearest, spatial
from roadfit.plans import study as st
from roadfit.session import fresh_dir, source_tag, write_mode
from roadfit.sources import files
from roadfit.sources.tables import read_table

MUNICIPAL_ROUTE = "Local Street - Municipality"


def extract_fatal_census(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                         out_path: str | None = None) -> DataFrame:
    """The 20-column census extract of the study state (plus crash_date), written as CSV
    with a header and returned."""
    extract = st.census(spark, source_dir, study).select(*conform.CENSUS_COLUMNS)
    path = out_path or fresh_dir(spark, source_tag(source_dir), "census_extract_csv")
    files.write_csv(extract, path, write_mode(out_path is None))
    return extract


def match_same_day(benchmark: DataFrame, candidates: DataFrame, candidate_cosine: bool = False) -> DataFrame:
    """``benchmark`` with ``nearest_m``, the least equirectangular distance to a candidate on
    the same ``crash_date``, whatever it is; null when there is none or the date is null.

    ``benchmark`` has crash_date, longitude and latitude; ``candidates`` has cand_date,
    cand_lon and cand_lat. Differences of longitude shrink by the cosine of the benchmark's
    latitude, with ``candidate_cosine`` of the candidate's.
    """
    points = benchmark.select("crash_date", F.col("longitude").alias("px"), F.col("latitude").alias("py"))
    items = candidates.select(F.col("cand_date").alias("crash_date"), *[
        F.col(c).alias(name) for c, names in (("cand_lon", ("x0", "x1")), ("cand_lat", ("y0", "y1"))) for name in names])
    items = items.where("crash_date is not null and x0 is not null and y0 is not null").distinct()
    cosine = lambda latitude: F.cos(F.radians(latitude)) * METRES_PER_DEGREE
    if candidate_cosine:
        distance = equirect_distance_m(F.col("px"), F.col("py"), F.col("x0"), F.col("y0"))
        scale = lambda cell: (F.least(cosine(cell["y0"]), cosine(cell["y1"])), METRES_PER_DEGREE, METRES_PER_DEGREE)
    else:
        distance = equirect_distance_m(F.col("x0"), F.col("y0"), F.col("px"), F.col("py"))
        scale = lambda cell: (cosine("py"), cosine("py"), METRES_PER_DEGREE)
    found = nearest.nearest_items(points.where("crash_date is not null"), items, distance, ["crash_date"], levels=nearest.DEGREE_LEVELS, scale=scale)
    found = found.select(F.col("crash_date").alias("__day"), F.col("px").alias("__x"), F.col("py").alias("__y"), F.col("distance").alias("nearest_m"))
    same = (F.col("crash_date") == F.col("__day")) & (F.col("longitude") == F.col("__x")) & (F.col("latitude") == F.col("__y"))
    return benchmark.join(found, same, "left").select(*benchmark.columns, "nearest_m")


def _matches(spark: SparkSession, source_dir: str, study: st.Study) -> DataFrame:
    bench = st.city_census(spark, source_dir, study)
    cands = st.envelope_events(spark, source_dir, study).select(
        F.to_date(parse_wall_time("start_time")).alias("cand_date"), F.col("start_lng").alias("cand_lon"),
        F.col("start_lat").alias("cand_lat")).where(F.col("cand_date").isNotNull())
    return match_same_day(bench, cands)


def match_events(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Per in-city census crash: the nearest same-day national event in metres and whether
    it is within the match radius (false when there is none)."""
    m = _matches(spark, source_dir, study)
    return m.select("case_id", "year", "crash_date", "nearest_m",
                    F.coalesce(F.col("nearest_m") <= study.match_radius_m, F.lit(False)).alias("matched"))


def event_recall(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city census crashes: total, on municipal streets, matched, unmatched, % missing."""
    m = _matches(spark, source_dir, study)
    matched = F.coalesce(F.col("nearest_m") <= study.match_radius_m, F.lit(False))
    one = m.agg(F.count("*").cast("long").alias("benchmark_n"),
                F.count_if(F.col("route_type") == MUNICIPAL_ROUTE).cast("long").alias("municipal_n"),
                F.count_if(matched).cast("long").alias("matched_n"))
    return one.select("benchmark_n", "municipal_n", "matched_n",
                      (F.col("benchmark_n") - F.col("matched_n")).alias("unmatched_n"),
                      pct(F.col("benchmark_n") - F.col("matched_n"), F.col("benchmark_n")).alias("pct_missing"))


def recall_by_year(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Event recall per census year: in-city census crashes, matched, unmatched and %
    missing, one row per year that has crashes, so a drift in the national dataset's
    coverage over time shows up. The same day-blocked match as ``event_recall``."""
    m = _matches(spark, source_dir, study)
    matched = F.coalesce(F.col("nearest_m") <= study.match_radius_m, F.lit(False))
    per = m.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count("*").cast("long").alias("benchmark_n"), F.count_if(matched).cast("long").alias("matched_n"))
    return per.select("year", "benchmark_n", "matched_n",
                      (F.col("benchmark_n") - F.col("matched_n")).alias("unmatched_n"),
                      pct(F.col("benchmark_n") - F.col("matched_n"), F.col("benchmark_n")).alias("pct_missing"))


def recall_by_route(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Event recall per census route type (null route is a group): in-city census crashes,
    matched, unmatched and % missing. Shows whether the national dataset misses crashes
    on municipal streets more often than on highways."""
    m = _matches(spark, source_dir, study)
    matched = F.coalesce(F.col("nearest_m") <= study.match_radius_m, F.lit(False))
    per = m.groupBy("route_type").agg(F.count("*").cast("long").alias("benchmark_n"),
                                      F.count_if(matched).cast("long").alias("matched_n"))
    return per.select("route_type", "benchmark_n", "matched_n",
                      (F.col("benchmark_n") - F.col("matched_n")).alias("unmatched_n"),
                      pct(F.col("benchmark_n") - F.col("matched_n"), F.col("benchmark_n")).alias("pct_missing"))


def recall_by_hour(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Event recall per census hour of day, to show whether the national dataset misses
    night crashes more often. All 24 hours are listed; the row with a null hour holds the
    crashes whose hour is unknown."""
    hour = F.when(F.col("hour").between(0, 23), F.col("hour")).cast("int")
    matched = F.coalesce(F.col("nearest_m") <= study.match_radius_m, F.lit(False))
    per = _matches(spark, source_dir, study).select(hour.alias("hour"), F.lit(1).alias("n"), matched.cast("int").alias("k"))
    listed = spark.range(25).select(F.when(F.col("id") < 24, F.col("id")).cast("int").alias("hour"), F.lit(0).alias("n"),
                                    F.lit(0).alias("k"))
    both = per.unionByName(listed).groupBy("hour").agg(F.sum("n").alias("benchmark_n"), F.sum("k").alias("matched_n"))
    unmatched = F.col("benchmark_n") - F.col("matched_n")
    return both.select("hour", "benchmark_n", "matched_n", unmatched.alias("unmatched_n"),
                       pct(unmatched, F.col("benchmark_n")).alias("pct_missing"))


def fatal_roadways(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Fatal census crashes and deaths inside the city per roadway as the census names it
    (null is a group), to show where fatal crashes concentrate."""
    return st.city_census(spark, source_dir, study).groupBy(F.col("roadway").alias("roadway")).agg(
        F.count("*").alias("crashes"), F.sum("fatalities").cast("long").alias("deaths"))


def recall_thresholds(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                      thresholds_m: tuple[float, ...] = (100.0, 250.0, 500.0)) -> DataFrame:
    """Recall of in-city census crashes at several match distances from one same-day match:
    per threshold, crashes matched, unmatched and % missing. Shows how much the recall
    figure depends on the chosen threshold."""
    m = _matches(spark, source_dir, study)
    one = m.agg(F.count("*").alias("n"), *[
        F.count_if(F.coalesce(F.col("nearest_m") <= t, F.lit(False))).alias(f"k{i}") for i, t in enumerate(thresholds_m)])
    rows = one.select("n", F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold_m"), F.col(f"k{i}").alias("k")) for i, t in enumerate(thresholds_m)
    ])).alias("x"))
    return rows.select(F.col("x.threshold_m").alias("threshold_m"), F.col("n").cast("long").alias("benchmark_n"),
                       F.col("x.k").cast("long").alias("matched_n"), (F.col("n") - F.col("x.k")).cast("long")
                       .alias("unmatched_n"), pct(F.col("n") - F.col("x.k"), F.col("n")).alias("pct_missing"))


def threshold_margin(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """The largest matched distance and the closest miss around the match radius."""
    m = _matches(spark, source_dir, study)
    r = study.match_radius_m
    return m.agg(F.max(F.when(F.col("nearest_m") <= r, F.col("nearest_m"))).alias("max_matched_m"),
                 F.min(F.when(F.col("nearest_m") > r, F.col("nearest_m"))).alias("min_missed_m"),
                 F.count("nearest_m").cast("long").alias("n_with_candidate"))


def nationwide_recall(spark: SparkSession, source_dir: str, radius_m: float = st.DEFAULT.match_radius_m) -> DataFrame:
    """For every county of the census, how many of its fatal crashes the national dataset
    records, to show where else it could be relied on.

    A crash counts as recorded when any event of its day lies within ``radius_m``, whatever
    state or county either names. Crashes without usable coordinates cannot be looked up and
    stay out of the percentage; those without a valid date are missing.
    """
    raw = read_table(spark, source_dir, "fatal_accidents")
    lat, lon = conform.clean_coordinates(F.col("latitude"), F.col("longitud"))
    crashes = raw.select(F.col("state").cast("int").alias("state"), F.col("county").cast("int").alias("county"),
                         date_from_parts("year", "month", "day").alias("day"), lon.alias("px"), lat.alias("py"))
    events = st.national(spark, source_dir).select(F.to_date(parse_wall_time("start_time")).alias("day"), F.col("start_lng").alias("x"),
                                                   F.col("start_lat").alias("y"))
    found = nearest.any_within(crashes.where("day is not null"), events.where("day is not null"), radius_m, ["day"])
    flagged = crashes.join(found.withColumn("matched", F.lit(1)), ["day", "px", "py"], "left")
    per = flagged.groupBy("state", "county").agg(F.count("*").alias("crashes"), F.count_if(F.col("px").isNotNull() & F.col("py").isNotNull()).alias("located_n"),
                                                 F.count("matched").alias("matched_n"))
    return per.select("*", pct(F.col("located_n") - F.col("matched_n"), "located_n").alias("pct_missing"))


def corroborate_fatal_crashes(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Every fatal in-city crash of the regional benchmark and of the census, with the
    distance to the nearest fatal crash that the other source has on that day, in the city
    or not. Equal yearly totals can hide different crashes; this shows whether they are the
    same."""
    columns = ["source", "crash_id", "year", "crash_date", "deaths", "longitude", "latitude"]

    def regional(rows: DataFrame) -> DataFrame:
        return rows.where("fatalities > 0").select(F.lit("regional").alias("source"), F.col("record_no").alias("crash_id"), F.col("crash_year").alias("year"),
                                                   F.col("collision_date").alias("crash_date"), F.col("fatalities").alias("deaths"), "longitude", "latitude")

    def census(rows: DataFrame) -> DataFrame:
        return rows.select(F.lit("census").alias("source"), F.col("case_id").cast("string").alias("crash_id"), "year", "crash_date",
                           F.col("fatalities").alias("deaths"), "longitude", "latitude")

    def nearest_other(own: DataFrame, other: DataFrame, candidate_cosine: bool) -> DataFrame:
        candidates = other.select(F.col("crash_date").alias("cand_date"), F.col("longitude").alias("cand_lon"), F.col("latitude").alias("cand_lat"))
        window = own.where(F.col("year").between(study.first_year, study.last_year)).select(columns)
        return match_same_day(window, candidates, candidate_cosine)

    both = (nearest_other(regional(st.city_silver(spark, source_dir)), census(st.census(spark, source_dir, study)), True)
            .unionByName(nearest_other(census(st.city_census(spark, source_dir, study)), regional(st.silver(spark, source_dir)), False)))
    return both.select("source", "crash_id", F.col("year").cast("int"), "crash_date", F.col("deaths").cast("int"), "nearest_m")


def benchmark_profile(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Census crashes and deaths by year and route type, inside the city and in its county."""
    city = st.city_census(spark, source_dir, study).withColumn("scope", F.lit("city"))
    counties = st.boundary(spark, source_dir).select(F.col("county_id").alias("county")).distinct()
    county = (st.census(spark, source_dir, study).join(counties, "county", "left_semi")
              .withColumn("scope", F.lit("county")))
    rows = city.unionByName(county)
    return rows.groupBy("scope", "year", F.col("route_type")).agg(
        F.count("*").cast("long").alias("crashes"), F.sum("fatalities").cast("long").alias("deaths"))


def envelope_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census crashes and deaths per year with raw coordinates inside the boundary's box."""
    box = st.boundary_box(spark, source_dir)
    rows = spatial.box_filter(read_table(spark, source_dir, "fatal_accidents"), "longitud", "latitude", box)
    return rows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count("*").cast("long").alias("fatal_crashes"), F.sum("fatals").cast("long").alias("fatalities"))


def source_agreement(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Fatal in-city crashes per year from the regional benchmark and from the census."""
    regional = (st.city_silver(spark, source_dir).where(F.col("fatalities") > 0)
                .groupBy(F.col("crash_year").alias("year")).agg(F.count("*").alias("regional_n")))
    census = st.city_census(spark, source_dir, study).groupBy("year").agg(F.count("*").alias("census_n"))
    years = st.year_spine(spark, study.first_year, study.last_year)
    yearly = (years.join(regional, "year", "left").join(census, "year", "left")
              .select("year", F.coalesce("regional_n", F.lit(0)).cast("long").alias("regional_n"),
                      F.coalesce("census_n", F.lit(0)).cast("long").alias("census_n")))
    yearly = yearly.withColumn("equal", F.col("regional_n") == F.col("census_n"))
    overall = yearly.agg(F.lit(None).cast("int").alias("year"), F.sum("regional_n").cast("long").alias("regional_n"),
                         F.sum("census_n").cast("long").alias("census_n"), F.bool_and("equal").alias("equal"))
    return yearly.unionByName(overall)


def census_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The boundary's unpadded extent, used as the census envelope."""
    return geometry.layer_extent(geometry.polygon_vertices(st.boundary(spark, source_dir)))
