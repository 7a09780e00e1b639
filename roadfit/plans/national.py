"""Jobs over the national event feed: placement, snapping and the in-city reports.

Every job reads ``crash_events`` (and the boundary and streets where it places events)
below ``source_dir``. The study-state filter and the literal boundary boxes reach the
Parquet scan as pushed filters; the spatial steps are the band and grid equi-joins of
``roadfit.operators.spatial``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.functions.numbers import pct, ratio_half_up, true_text
from roadfit.functions.text import street_key as street_key_expr
from roadfit.functions.timecols import parse_wall_time
from roadfit.operators import audit, conform, geometry, spatial, summaries
from roadfit.operators.classify import TDOT_COMBINED, TDOT_INTERSTATE, TDOT_STATE_ROUTE, CITY
from roadfit.plans import study as st
from roadfit.operators.sizing import file_state
from roadfit.session import fresh_dir, output_dir, source_tag, write_mode
from roadfit.sources import files


# ---------------------------------------------------------------------------- placement

def classify_study_events(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                          out_path: str | None = None) -> DataFrame:
    """Write and return the classified study events: in_city, the name-aware snap within
    the snap radius and the maintaining agency, one row per scoped event (repeats kept)."""
    path = out_path or fresh_dir(spark, source_tag(source_dir), "classified_events")
    st.classified_events(spark, source_dir, study).write.mode(write_mode(out_path is None)).parquet(path)
    return spark.read.parquet(path)


def tag_within(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Every study-state event with ``in_city`` (strictly inside; null coordinates give null)."""
    events = st.state_events(spark, source_dir, study).select("event_id", "start_lng", "start_lat")
    return spatial.tag_within(events, st.boundary(spark, source_dir), "start_lng", "start_lat", "in_city")


def distance_join(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Every (study-area event, street segment) pair within the snap radius, with dist_ft."""
    events = st.envelope_events(spark, source_dir, study).select("event_id", "start_lng", "start_lat")
    pts = spatial.project_points(events, "start_lng", "start_lat")
    pairs = spatial.distance_join(pts, st.street_pieces(spark, source_dir, attrs=[]), study.snap_radius_ft)
    return pairs.select("event_id", F.col("objectid").cast("long"), "dist_ft")


def snap_reassignment(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events a distance-only snap puts on the interstate but the name-aware snap
    moves elsewhere: the two chosen segments and the new route status."""
    events = st.city_events(spark, source_dir, study).withColumn("__key", street_key_expr("street"))
    pts = spatial.project_points(events, "start_lng", "start_lat")
    near = spatial.segments_within(pts, st.street_pieces(spark, source_dir, attrs=["route_stat"]),
                                   study.snap_radius_ft, payload=["seg_key", "route_stat"], out="__near")
    pk = F.col("__key")

    def ranked(d):
        match = F.coalesce((pk != F.lit("")) & (d["seg_key"] == pk), F.lit(False))
        return F.struct(F.when(match, F.lit(0)).otherwise(F.lit(1)).alias("rank"), d["dkey"].alias("dkey"),
                        d["objectid"].alias("objectid"), d["dist"].alias("dist"), d["route_stat"].alias("route_stat"))

    chosen = near.select(
        "event_id", F.array_min(F.col("__near")).alias("before"),
        F.array_min(F.transform(F.col("__near"), ranked)).alias("after"))
    moved = chosen.where((F.col("before.route_stat") == "INTERSTATE")
                         & ~F.coalesce(F.col("after.route_stat") == "INTERSTATE", F.lit(False)))
    return moved.select("event_id", F.col("before.objectid").cast("long").alias("before_objectid"),
                        F.col("after.objectid").cast("long").alias("after_objectid"),
                        F.col("after.route_stat").alias("after_route_stat"))


def snap_sensitivity(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                     radii: tuple[float, ...] = (50.0, 100.0, 200.0)) -> DataFrame:
    """How much the name-aware snap depends on its radius: per radius, the study events
    snapped and those whose chosen segment differs from the choice at the study's radius
    (snapped at only one of the two counts as a change), with the changed share.

    One grid join at the widest radius finds every candidate; each radius then picks from
    the candidates within it, so the events are joined to the streets once.
    """
    events = st.envelope_events(spark, source_dir, study).withColumn("__key", street_key_expr("street"))
    pts = spatial.project_points(events, "start_lng", "start_lat")
    near = spatial.segments_within(pts, st.street_pieces(spark, source_dir, attrs=[]), max(*radii, study.snap_radius_ft),
                                   payload=["seg_key"], out="__near")
    pk = F.col("__key")

    def pick(r: float):
        def ranked(d):
            match = F.coalesce((pk != F.lit("")) & (d["seg_key"] == pk), F.lit(False))
            return F.struct(F.when(match, F.lit(0)).otherwise(F.lit(1)).alias("rank"), d["dkey"].alias("dkey"),
                            d["objectid"].alias("objectid"))
        within = F.filter(F.col("__near"), lambda d: d["dist"] <= F.lit(float(r)))
        return F.array_min(F.transform(within, ranked))["objectid"]

    picks = near.select(pick(study.snap_radius_ft).alias("base"),
                        *[pick(r).alias(f"r{i}") for i, r in enumerate(radii)])
    one = picks.agg(F.count("*").alias("events"),
                    *[F.count(f"r{i}").alias(f"s{i}") for i in range(len(radii))],
                    *[F.count_if(~F.col(f"r{i}").eqNullSafe(F.col("base"))).alias(f"c{i}")
                      for i in range(len(radii))])
    stacked = one.select("events", F.explode(F.array(*[
        F.struct(F.lit(float(r)).alias("radius_ft"), F.col(f"s{i}").alias("snapped"), F.col(f"c{i}").alias("changed"))
        for i, r in enumerate(radii)])).alias("x"))
    return stacked.select(F.col("x.radius_ft").alias("radius_ft"), F.col("events").cast("long").alias("events_n"),
                          F.col("x.snapped").cast("long").alias("snapped_n"),
                          F.col("x.changed").cast("long").alias("changed_n"),
                          pct("x.changed", "events").alias("changed_pct"))


def join_fanout(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """One row: scoped input rows, classified output rows, distinct ids, and whether the
    classification kept exactly one row per input event."""
    scoped = st.envelope_events(spark, source_dir, study).agg(
        F.count("*").alias("input_rows"), F.count_distinct("event_id").alias("distinct_ids"))
    out = st.classified_events(spark, source_dir, study).agg(F.count("*").alias("output_rows"))
    both = scoped.crossJoin(out)
    return both.select(F.col("input_rows").cast("long"), F.col("output_rows").cast("long"),
                       F.col("distinct_ids").cast("long"),
                       (F.col("output_rows") == F.col("input_rows")).alias("one_per_event"))


def street_key(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Each distinct reported street text of the study state, its street key and row count."""
    rows = st.state_events(spark, source_dir, study).where(F.col("street").isNotNull())
    counts = rows.groupBy("street").agg(F.count("*").alias("rows"))
    return counts.select("street", street_key_expr("street").alias("street_key"), F.col("rows").cast("long"))


# ---------------------------------------------------------------------------- in-city reports

def agency_burden(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events per agency plus the combined state-agency row, with shares."""
    rows = st.in_city_classified(spark, source_dir, study)
    combined = {TDOT_COMBINED: (TDOT_INTERSTATE, TDOT_STATE_ROUTE)}
    labels = rows.select(F.explode(summaries.labels_with_combined(F.col("agency"), combined)).alias("agency"))
    counts = labels.groupBy("agency").agg(F.count("*").cast("long").alias("n"))
    zero = spark.createDataFrame([(TDOT_COMBINED, 0)], "agency string, n long")
    full = counts.unionByName(zero).groupBy("agency").agg(F.sum("n").cast("long").alias("n"))
    return summaries.share_of_total(full, "n", "pct", "total", exclude=F.col("agency") == TDOT_COMBINED).select(
        "agency", "n", "total", "pct")


def severity_summary(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Per agency: crashes, serious crashes, mean severity (2 dp), share and serious rate."""
    rows = st.in_city_classified(spark, source_dir, study)
    per = rows.groupBy("agency").agg(
        F.count("*").alias("crashes"),
        F.count_if(F.col("severity") >= study.serious_severity).alias("serious"),
        F.sum("severity").alias("sev_sum"), F.count("severity").alias("sev_n"))
    per = per.withColumn("total", F.sum("crashes").over(Window.partitionBy()))
    return per.select(
        "agency", F.col("crashes").cast("long"), F.col("serious").cast("long"),
        ratio_half_up("sev_sum", "sev_n", scale=1, digits=2).alias("mean_severity"),
        pct("crashes", "total").alias("share_pct"), pct("serious", "crashes").alias("serious_rate_pct"))


def hourly_profile(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events per hour of day, all 24 hours listed (0 when none)."""
    rows = st.city_events(spark, source_dir, study).where(F.col("start_ts").isNotNull())
    counts = rows.groupBy(F.hour("start_ts").alias("hour")).agg(F.count("*").alias("crashes"))
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    return summaries.zero_filled(hours, counts, "hour", "crashes")


def peak_shares(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                windows: tuple[tuple[str, int, int], ...] = (("am", 6, 9), ("pm", 15, 18))) -> DataFrame:
    """Morning and afternoon peak counts and shares of in-city events on state roads."""
    rows = st.in_city_classified(spark, source_dir, study).where(
        F.col("agency").isin(TDOT_INTERSTATE, TDOT_STATE_ROUTE))
    hour = F.hour(parse_wall_time("start_time"))
    aggs = [F.count_if(hour.between(a, b)).alias(name) for name, a, b in windows]
    one = rows.agg(F.count("*").alias("total"), *aggs)
    stacked = one.select("total", F.explode(F.array(*[
        F.struct(F.lit(name).alias("window"), F.col(name).alias("n")) for name, _, _ in windows])).alias("w"))
    return stacked.select(F.col("w.window").alias("window"), F.col("w.n").cast("long").alias("n"),
                          F.col("total").cast("long"), pct("w.n", "total").alias("pct"))


def growth_ratio(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                 first: int = 2016, last: int = 2022) -> DataFrame:
    """In-city events in the first and last year, and last / greatest(first, 1) half up."""
    rows = st.city_events(spark, source_dir, study)
    year = F.year("start_ts")
    one = rows.agg(F.count_if(year == first).alias("a"), F.count_if(year == last).alias("b"))
    return one.select(F.col("a").cast("long").alias(f"n_{first}"), F.col("b").cast("long").alias(f"n_{last}"),
                      ratio_half_up("b", F.greatest(F.col("a"), F.lit(1)), scale=1, digits=1).alias("ratio"))


def span_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and first and last event year per national data source."""
    rows = st.national(spark, source_dir)
    year = F.year(parse_wall_time("start_time"))
    return rows.groupBy("source").agg(F.count("*").cast("long").alias("rows"),
                                      F.min(year).cast("int").alias("first_year"),
                                      F.max(year).cast("int").alias("last_year"))


def drilldown_funnel(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Rows left after each nested exact place filter: all, state, county, city (one scan)."""
    s = F.col("state") == study.state
    c = s & (F.col("county") == study.county)
    t = c & (F.col("city") == study.city)
    one = st.national(spark, source_dir).agg(F.count("*").alias("a"), F.count_if(s).alias("b"),
                                             F.count_if(c).alias("c"), F.count_if(t).alias("d"))
    steps = [(1, "all", "a"), (2, "state", "b"), (3, "county", "c"), (4, "city", "d")]
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"), F.col(col).cast("long").alias("rows"))
        for i, label, col in steps])).alias("s"))
    return stacked.select(F.col("s.step").cast("int").alias("step"), "s.label", "s.rows")


def top_k_by_count(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT, k: int = 8) -> DataFrame:
    """The ``k`` most frequent weather conditions of in-city events (null is a group)."""
    counts = st.city_events(spark, source_dir, study).groupBy("weather_condition").agg(
        F.count("*").cast("long").alias("crashes"))
    ranked = summaries.top_k(counts, k, [F.desc("crashes"), F.asc_nulls_last("weather_condition")])
    return ranked.select("rank", "weather_condition", "crashes")


def distinct_count(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Rows, distinct events, distinct snapped street names and distinct points in the city."""
    rows = st.in_city_classified(spark, source_dir, study)
    return rows.agg(F.count("*").cast("long").alias("rows"),
                    F.count_distinct("event_id").cast("long").alias("distinct_events"),
                    F.count_distinct("seg_name").cast("long").alias("distinct_street_names"),
                    F.count_distinct("start_lng", "start_lat").cast("long").alias("distinct_points"))


def flag_counts(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events meeting each road-feature, street-class and match condition."""
    flags = [("junction", true_text("junction")), ("crossing", true_text("crossing")),
             ("traffic_signal", true_text("traffic_signal")), ("stop", true_text("stop")),
             ("freeway", F.col("seg_class") == "FREEWAY_EXPRESSWAY"), ("arterial", F.col("seg_class") == "ARTERIAL"),
             ("name_match", F.col("name_match")), ("unsnapped", F.col("dist_ft").isNull())]
    one = st.in_city_classified(spark, source_dir, study).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("flag"), F.col(name).cast("long").alias("n")) for name, _ in flags])).alias("f"))
    return stacked.select("f.flag", "f.n")


def class_share(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events per functional class of the snapped street (unsnapped: class null)."""
    counts = st.in_city_classified(spark, source_dir, study).groupBy("seg_class").agg(
        F.count("*").cast("long").alias("n"))
    return summaries.share_of_total(counts, "n", "pct", total=None)


def agency_road_ranking(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                        tdot_k: int = 12, city_k: int = 10) -> DataFrame:
    """State-maintained roads (top ``tdot_k``) and city streets (top ``city_k``) by in-city
    events, with serious counts."""
    rows = st.in_city_classified(spark, source_dir, study)
    kind = (F.when(F.col("agency").isin(TDOT_INTERSTATE, TDOT_STATE_ROUTE), F.lit("tdot"))
            .when(F.col("agency") == CITY, F.lit("city")))
    counts = rows.withColumn("kind", kind).where(F.col("kind").isNotNull()).groupBy("kind", "seg_name").agg(
        F.count("*").cast("long").alias("crashes"),
        F.count_if(F.col("severity") >= study.serious_severity).cast("long").alias("serious"))
    ranked = summaries.top_k_per(counts, "kind", {"tdot": tdot_k, "city": city_k},
                                 [F.desc("crashes"), F.asc_nulls_last("seg_name")])
    return ranked.select("kind", "rank", "seg_name", "crashes", "serious")


def state_road_report(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events on state-maintained roads by year, road, daylight, weather and road
    feature, with how serious they were.

    One row per ``(section, item, route_stat)``; ``route_stat`` is set for roads only. Null
    items are groups of their own. An event counts once in each section but for road
    features, where it counts under each one it has; all four features are listed.
    """
    features = ("junction", "crossing", "traffic_signal", "stop")

    def entry(section: str, item: Column, route: Column | None = None) -> Column:
        route = F.lit(None) if route is None else route
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), route.cast("string").alias("route_stat"))

    always = F.array(entry("year", F.year(parse_wall_time("start_time"))), entry("road", F.col("seg_name"), F.col("route_stat")),
                     entry("daylight", F.col("sunrise_sunset")), entry("weather", F.col("weather_condition")))
    present = F.array_compact(F.array(*[F.when(true_text(f), entry("feature", F.lit(f))) for f in features]))
    rows = (st.in_city_classified(spark, source_dir, study).where(F.col("agency").isin(TDOT_INTERSTATE, TDOT_STATE_ROUTE))
            .select("severity", F.lit(1).alias("n"), F.explode(F.concat(always, present)).alias("e"))
            .select("e.*", "severity", "n"))
    listed = spark.createDataFrame([("feature", f, None, None, 0) for f in features],
                                   "section string, item string, route_stat string, severity int, n int")
    per = rows.unionByName(listed).groupBy("section", "item", "route_stat").agg(
        F.sum("n").alias("crashes"), F.count_if(F.col("severity") >= study.serious_severity).alias("serious"),
        F.coalesce(F.sum("severity"), F.lit(0)).alias("total"), F.count("severity").alias("rated"))
    return per.select("section", "item", "route_stat", "crashes", "serious",
                      ratio_half_up("total", "rated", scale=1, digits=2).alias("mean_severity"),
                      pct("serious", "crashes").alias("serious_pct"))


def snap_distance_summary(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """n, exact median, mean and max of the non-null name-aware snap distances."""
    dists = st.classified_events(spark, source_dir, study).select("dist_ft").where(F.col("dist_ft").isNotNull())
    dists = dists.checkpoint()
    median = summaries.exact_quantile(dists, "dist_ft", 0.5)
    one = dists.agg(F.count("*").cast("long").alias("n"), F.avg("dist_ft").alias("mean_ft"),
                    F.max("dist_ft").alias("max_ft"))
    return one.select("n", F.lit(median).cast("double").alias("median_ft"), "mean_ft", "max_ft")


def snap_distance_percentiles(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                              qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of snap distances from a mergeable sketch (rank error at most
    n / accuracy); no row when there are no distances."""
    dists = st.classified_events(spark, source_dir, study).where(F.col("dist_ft").isNotNull())
    one = dists.agg(F.percentile_approx("dist_ft", list(qs), accuracy).alias("v"), F.count("*").alias("n"))
    rows = one.where(F.col("n") > 0).select(F.posexplode("v").alias("i", "value_ft"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select(qarr[F.col("i")].alias("q"), F.col("value_ft").cast("double"))


# ---------------------------------------------------------------------------- name filter error

def _name_and_polygon_flags(spark: SparkSession, source_dir: str, study: st.Study) -> DataFrame:
    rows = st.state_events(spark, source_dir, study).select("street", "county", "city", "start_lng", "start_lat")
    tagged = spatial.tag_within(rows, st.boundary(spark, source_dir), "start_lng", "start_lat", "__in")
    by_name = F.coalesce((F.upper(F.trim("county")) == study.county.upper())
                         & (F.upper(F.trim("city")) == study.city.upper()), F.lit(False))
    return tagged.select("street", "county", "city", by_name.alias("by_name"),
                         F.coalesce(F.col("__in"), F.lit(False)).alias("by_polygon"))


def filter_error(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Selecting city events by reported place names against the boundary polygon."""
    f = _name_and_polygon_flags(spark, source_dir, study)
    one = f.agg(F.count_if("by_name").alias("name_n"), F.count_if("by_polygon").alias("polygon_n"),
                F.count_if(F.col("by_name") & F.col("by_polygon")).alias("agree_n"),
                F.count_if(F.col("by_name") & ~F.col("by_polygon")).alias("wrong_n"),
                F.count_if(~F.col("by_name") & F.col("by_polygon")).alias("missed_n"))
    return one.select(*[F.col(c).cast("long") for c in ("name_n", "polygon_n", "agree_n", "wrong_n", "missed_n")],
                      pct("wrong_n", "name_n").alias("wrong_pct"),
                      pct(F.col("wrong_n") + F.col("missed_n"), F.col("name_n")).alias("error_pct"))


def filter_error_breakdown(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                           k: int = 8) -> DataFrame:
    """Wrong inclusions by reported street and misses by reported county / city, top ``k`` each."""
    f = _name_and_polygon_flags(spark, source_dir, study)
    kind = (F.when(F.col("by_name") & ~F.col("by_polygon"), F.lit("wrong"))
            .when(~F.col("by_name") & F.col("by_polygon"), F.lit("missed")))
    label = F.when(kind == "wrong", F.col("street")).otherwise(
        F.concat(F.coalesce("county", F.lit("(null)")), F.lit(" / "), F.coalesce("city", F.lit("(null)"))))
    errors = f.select(kind.alias("kind"), label.alias("label")).where(F.col("kind").isNotNull())
    counts = errors.groupBy("kind", "label").agg(F.count("*").cast("long").alias("n"))
    ranked = summaries.top_k_per(counts, "kind", {"wrong": k, "missed": k},
                                 [F.desc("n"), F.asc_nulls_last("label")])
    return ranked.select("kind", "rank", "label", "n")


def event_density(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city events, distinct years, boundary area, events per year and per square mile-year."""
    rows = st.city_events(spark, source_dir, study)
    ev = rows.agg(F.count("*").cast("long").alias("events"),
                  F.count_distinct(F.year("start_ts")).cast("int").alias("years"))
    area = geometry.polygon_area(st.boundary(spark, source_dir)).where(
        F.col("objectid").isNull() & F.col("part").isNull()).select("area_sq_mi")
    both = ev.crossJoin(area)
    per_year = F.when(F.col("years") > 0, F.col("events") / F.col("years"))
    return both.select("events", "years", "area_sq_mi", per_year.alias("per_year"),
                       (per_year / F.col("area_sq_mi")).alias("per_sq_mi_year"))


# ---------------------------------------------------------------------------- curated table

def _loaded_periods(spark: SparkSession, manifest: str, source: str) -> set[str]:
    """Periods already written from ``source``, read from the load manifest (none if absent)."""
    try:
        rows = spark.read.schema("period string, source string").json(manifest)
        return {r["period"] for r in rows.where(F.col("source") == source).select("period").distinct().collect()}
    except Exception as exc:  # a missing manifest folder means nothing was loaded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def load_curated_by_year(spark: SparkSession, raw: DataFrame, path: str, source: str,
                         years: list[int] | None = None, resume: bool = True) -> list[str]:
    """Load the curated event table as a seed and one append per year.

    The raw feed is read and curated once, into a staging table partitioned by
    ``event_year`` beside the target. Each load step then copies one year's partition
    (a pruned read of that year's files only) into the target with dynamic partition
    overwrite, so a rerun of a year replaces only that year. The first year is the seed;
    a last step loads the rows whose time does not parse (null ``event_year``). Every
    finished step is recorded in a manifest below the table (``_loads``, which readers
    skip); with ``resume`` a restarted load skips the steps already written from the
    same source, so nothing is duplicated. Returns the steps run.
    """
    manifest = path.rstrip("/") + "/_loads"
    staging = path.rstrip("/") + "_staging"
    done = _loaded_periods(spark, manifest, source) if resume else set()

    def record(step: str) -> None:
        spark.createDataFrame([(step, source)], "period string, source string").write.mode("append").json(manifest)

    if "staged" not in done:
        files.write_partitioned(conform.curate_national(raw), staging, ["event_year"], sort_within=["state", "county"])
        record("staged")
    staged = spark.read.parquet(staging)
    if years is None:
        # Only the partition column is read: Parquet footers, no data pages.
        years = sorted(r[0] for r in staged.select("event_year").where(F.col("event_year").isNotNull())
                       .distinct().collect())
    ran = []
    for step in [str(y) for y in years] + ["unparsed"]:
        if step in done:
            continue
        year = F.col("event_year")
        rows = staged.where(year.isNull() if step == "unparsed" else year == int(step))
        files.write_partitioned(rows, path, ["event_year"], sort_within=["state", "county"])
        record(step)
        ran.append(step)
    return ran


def _curated_path(spark: SparkSession, source_dir: str, out_path: str | None) -> str:
    """The table's folder for the feed as it is now.

    It is named for the names, sizes and times of the feed's files. A feed that has grown or
    lost a year is loaded into a folder of its own, and an unfinished load of the same files
    is resumed.
    """
    state = hashlib.sha1(repr(file_state(st.national(spark, source_dir))).encode()).hexdigest()[:12]
    root = out_path or output_dir(spark, source_tag(source_dir), "curated_events")
    return f"{root.rstrip('/')}/feed-{state}"


def curate_national_events(spark: SparkSession, source_dir: str, out_path: str | None = None,
                           resume: bool = True) -> DataFrame:
    """Write the curated national table (Snappy Parquet partitioned by event_year, loaded as
    a seed and yearly appends, resumable) and return it with the curated columns. Each state
    of the feed has its own table below ``out_path``."""
    path = _curated_path(spark, source_dir, out_path)
    load_curated_by_year(spark, st.national(spark, source_dir), path, source_dir, resume=resume)
    return spark.read.parquet(path).select(*[F.col(c) for c in conform.CURATED_COLUMNS])


def top_counties(events: DataFrame, state: str, k: int = 15) -> DataFrame:
    """The ``k`` counties of ``state`` with the most rows (null county is a group)."""
    counts = events.where(F.col("state") == state).groupBy("county").agg(F.count("*").cast("long").alias("crashes"))
    ranked = summaries.top_k(counts, k, [F.desc("crashes"), F.asc_nulls_last("county")])
    return ranked.select("rank", "county", "crashes")


def top_counties_curated(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT,
                         out_path: str | None = None, k: int = 15) -> DataFrame:
    """The ``k`` study-state counties with the most events, read from the curated table.

    Only ``state`` and ``county`` are read, and the state filter is pushed to the scan;
    the curated files are sorted by state within each year, so row groups of other states
    are skipped by their statistics.
    """
    path = _curated_path(spark, source_dir, out_path)
    load_curated_by_year(spark, st.national(spark, source_dir), path, source_dir)
    curated = files.scan_curated(spark, path, F.col("state") == study.state, ["state", "county"])
    return top_counties(curated, study.state, k)


# ---------------------------------------------------------------------------- feed audits

def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """National event ids occurring more than once, and whether the copies are identical."""
    return audit.duplicate_keys(st.national(spark, source_dir), "event_id")


def granularity_profile(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Per source, whether only dates are recorded and whether points are snapped."""
    nat = audit.granularity(st.state_events(spark, source_dir, study), "national",
                            parse_wall_time("start_time"), "start_lng", "start_lat")
    silver = st.silver(spark, source_dir)
    parts = [nat]
    for layer in (conform.OLDER_LAYER, conform.NEWER_LAYER):
        rows = silver.where(F.col("source_layer") == layer)
        parts.append(audit.granularity(rows, layer, F.col("collision_date").cast("timestamp_ntz"),
                                       "longitude", "latitude"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NATIONAL_RAW_COLUMNS = ["event_id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng",
                        "distance_mi", "description", "street", "city", "county", "state", "zipcode", "timezone",
                        "temperature_f", "weather_condition", "sunrise_sunset", "junction", "crossing",
                        "traffic_signal", "stop"]


def read_raw_csv(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the national feed as a quoted CSV with a header (the raw-delivery form) and read
    it back with the declared all-text schema bound by position."""
    path = out_path or fresh_dir(spark, source_tag(source_dir), "national_raw_csv")
    files.write_csv(st.national(spark, source_dir).select(*NATIONAL_RAW_COLUMNS), path, write_mode(out_path is None))
    return files.read_raw_csv(spark, path, NATIONAL_RAW_COLUMNS)
