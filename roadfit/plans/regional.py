"""Jobs over the regional benchmark: landing, conforming, auditing and in-city reports.

The two regional layers arrive as text with different field sets. They are conformed
into one silver table (``conform_regional_silver``) whose unpublished fields stay null;
the reports below read the same conformed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.functions.numbers import flag_set, pct
from roadfit.operators import audit, conform, spatial, summaries
from roadfit.operators.classify import JURISDICTION_CLASSES, TDOT_CLASSES, jurisdiction_class, recode
from roadfit.plans import study as st
from roadfit.session import fresh_dir, source_tag, write_mode
from roadfit.sources import files, pages
from roadfit.sources.tables import read_table

SILVER_FIELDS = [name for name, _ in conform.SILVER_COLUMNS if name != "source_layer"]
LAYERS = (conform.OLDER_LAYER, conform.NEWER_LAYER)
#: The layers' names in the landed pages, in the same order.
LANDED_LAYERS = ("crashes_2010_2019", "crashes_2020")
FEET_PER_MILE = 5280.0


# ---------------------------------------------------------------------------- landing and conforming

def land_regional_pages(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Flatten the landed API pages into one raw row per feature, write one raw table per
    layer (snake_case, empty columns dropped) and return the feature rows."""
    feats = pages.flatten_feature_pages(read_table(spark, source_dir, "feature_pages"), keep=["layer"])
    root = out_root or fresh_dir(spark, source_tag(source_dir), "landed_regional")
    pages.land_by_layer(feats, root, mode=write_mode(out_root is None))
    return pages.feature_rows(feats)


def audit_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the landed API pages hold each regional layer completely, since a download
    that breaks off ends without an error.

    Missing page numbers, pages that are no feature lists and a last page that announces more
    show a gap in the download; record numbers that only one side has show its effect.
    """
    landed = pages.parsed_pages(read_table(spark, source_dir, "feature_pages"))
    layer_of = spark.createDataFrame(list(zip(LANDED_LAYERS, LAYERS, strict=True)), "layer string, source_layer string").select("layer")
    features = F.col("fc.features")
    good = features.isNotNull()
    per_page = landed.groupBy("layer").agg(
        F.count("*").alias("pages"), F.count_distinct("page_no").alias("numbers"), F.max("page_no").alias("last_no"), F.count_if(~good).alias("bad_pages"),
        F.bool_or(good & ~F.coalesce("fc.exceededTransferLimit", F.lit(False))).alias("ended"),
        F.sum(F.when(good, F.size(features)).otherwise(0)).alias("features"))
    tables = [df.select(F.lit(layer).alias("layer"), F.trim("mstrrecnbr").alias("record_no"))
              for layer, df in zip(LANDED_LAYERS, st.regional_layers(spark, source_dir), strict=True)]
    rows = tables[0].unionByName(tables[1])
    records = landed.select("layer", F.explode("fc.features").alias("f")).select("layer", F.trim(F.col("f.properties")["MstrRecNbr"]).alias("record_no"))
    sides = (rows.withColumn("side", F.lit(1)).unionByName(records.withColumn("side", F.lit(2))).where("record_no != ''")
             .groupBy("layer", "record_no").agg(F.min("side").alias("low"), F.max("side").alias("high")))
    per_record = sides.groupBy("layer").agg(F.count_if(F.col("high") == 1).alias("missing_records"), F.count_if(F.col("low") == 2).alias("extra_records"))
    counts = rows.groupBy("layer").agg(F.count("*").alias("table_rows"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    every = layer_of.join(per_page, "layer", "left").join(counts, "layer", "left").join(per_record, "layer", "left")
    missing = F.coalesce(F.col("last_no") + 1 - F.col("numbers"), F.lit(0)).cast("long")
    return every.select("layer", none("pages"), missing.alias("missing_pages"), none("bad_pages"), (~F.coalesce("ended", F.lit(False))).alias("truncated"),
                        none("features"), none("table_rows"), none("missing_records"), none("extra_records"))


def conform_regional_silver(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the silver table as Parquet partitioned by crash_year (a rerun replaces the
    partitions it writes), add the per-layer drop report of this run beside it, and return the table."""
    path = out_path or fresh_dir(spark, source_tag(source_dir), "regional_silver")
    older, newer = st.regional_layers(spark, source_dir)
    files.write_partitioned(conform.conform_regional(older, newer), path, ["crash_year"])
    report = drop_report(spark, source_dir).withColumn("written_at", F.current_timestamp())
    report.write.mode("append").parquet(path.rstrip("/") + "_drops")
    written = spark.read.parquet(path)
    return written.select(*[F.col(n).cast(t).alias(n) for n, t in conform.SILVER_COLUMNS])


def drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer: raw rows, silver rows, rows dropped for missing coordinates, date or year,
    and the first and last crash year kept."""
    older, newer = st.regional_layers(spark, source_dir)
    tagged = conform.silver_with_drops(older, newer)
    per = tagged.groupBy("source_layer").agg(
        F.count("*").cast("long").alias("raw_rows"), F.count_if("usable").cast("long").alias("silver_rows"),
        F.min(F.when(F.col("usable"), F.col("crash_year"))).cast("int").alias("first_year"),
        F.max(F.when(F.col("usable"), F.col("crash_year"))).cast("int").alias("last_year"))
    return per.select("source_layer", "raw_rows", "silver_rows",
                      (F.col("raw_rows") - F.col("silver_rows")).alias("dropped"), "first_year", "last_year")


def reconcile_regional_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per regional layer, raw against silver, with the years kept."""
    return drop_report(spark, source_dir)


def union_drifting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both raw layers stacked by column name with a layer tag; missing columns are null."""
    older, newer = st.regional_layers(spark, source_dir)
    stacked = conform.union_drifting([older.withColumn("layer", F.lit(conform.OLDER_LAYER)),
                                      newer.withColumn("layer", F.lit(conform.NEWER_LAYER))])
    names = ["layer"] + older.columns + [c for c in newer.columns if c not in older.columns]
    return stacked.select(*names)


# ---------------------------------------------------------------------------- field and key audits

def _field_counts(spark: SparkSession, source_dir: str, fields: list[str]) -> DataFrame:
    """Long rows (field, rows_2010_2019, rows_2020): non-null silver values per layer."""
    silver = st.silver(spark, source_dir)
    aggs = []
    for f in fields:
        for layer in LAYERS:
            aggs.append(F.count(F.when(F.col("source_layer") == layer, F.col(f))).alias(f"{f}__{layer}"))
    one = silver.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__{LAYERS[0]}").cast("long").alias("rows_2010_2019"),
                 F.col(f"{f}__{LAYERS[1]}").cast("long").alias("rows_2020")) for f in fields])).alias("r"))
    return stacked.select("r.field", "r.rows_2010_2019", "r.rows_2020")


def field_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null count of every silver field per layer, flagged when both layers publish it."""
    counts = _field_counts(spark, source_dir, SILVER_FIELDS)
    return counts.withColumn("both_layers", (F.col("rows_2010_2019") > 0) & (F.col("rows_2020") > 0))


def shared_fields(spark: SparkSession, source_dir: str,
                  ignore: tuple[str, ...] = ("source_layer", "record_no")) -> DataFrame:
    """Presence matrix of silver fields per layer and a '*' row counting the shared fields."""
    fields = [n for n, _ in conform.SILVER_COLUMNS if n not in ignore]
    counts = _field_counts(spark, source_dir, fields)
    rows = counts.select("field", (F.col("rows_2010_2019") > 0).alias("present_2010_2019"),
                         (F.col("rows_2020") > 0).alias("present_2020"))
    rows = rows.withColumn("shared", F.col("present_2010_2019") & F.col("present_2020"))
    star = rows.agg(F.lit("*").alias("field"), F.lit(None).cast("boolean").alias("present_2010_2019"),
                    F.lit(None).cast("boolean").alias("present_2020"), F.lit(None).cast("boolean").alias("shared"),
                    F.count_if("shared").cast("long").alias("n_shared"))
    return rows.withColumn("n_shared", F.lit(None).cast("long")).unionByName(star)


def unflagged_share(spark: SparkSession, source_dir: str,
                    flags: tuple[str, ...] = ("fatal_c", "nonmotor_c", "truck_c")) -> DataFrame:
    """Older-layer rows carrying none of the advertised harm flags, and their share."""
    older, _ = st.regional_layers(spark, source_dir)
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | flag_set(f)
    one = older.agg(F.count("*").cast("long").alias("rows"), F.count_if(~any_flag).cast("long").alias("unflagged"))
    return one.select("rows", "unflagged", pct("unflagged", "rows").alias("pct_unflagged"))


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older-layer rows identical in every column to another row, with copies and surplus."""
    older, _ = st.regional_layers(spark, source_dir)
    return audit.duplicate_rows(older, ["fid", "mstrrecnbr"])


def cross_layer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record numbers (trimmed, non-blank) published in both layers, with rows and earliest
    date text per layer."""
    older, newer = st.regional_layers(spark, source_dir)
    key = F.trim(F.col("mstrrecnbr"))
    both = audit.keys_in_both(
        older.where(key != ""), newer.where(key != ""), key,
        {"rows_2010_2019": F.count("*").cast("long"), "date_2010_2019": F.min("collisiond")},
        {"rows_2020": F.count("*").cast("long"), "date_2020": F.min("collisiond")})
    return both.select(F.col("__k").alias("record_no"), "rows_2010_2019", "rows_2020", "date_2010_2019", "date_2020")


def colocated_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash year: groups of silver rows sharing a day and an exact point, their rows,
    and the groups whose record numbers all differ."""
    silver = st.silver(spark, source_dir)
    out = audit.colocated_groups(silver, ["collision_date", "latitude", "longitude"], "record_no", "crash_year")
    return out.select(F.col("crash_year").cast("int"), "groups", "rows_in_groups", "groups_distinct_ids")


def disjoint_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash years present in both layers, with the silver rows of each layer."""
    silver = st.silver(spark, source_dir)
    per = silver.groupBy("crash_year").agg(
        F.count_if(F.col("source_layer") == LAYERS[0]).cast("long").alias("rows_2010_2019"),
        F.count_if(F.col("source_layer") == LAYERS[1]).cast("long").alias("rows_2020"))
    return per.where((F.col("rows_2010_2019") > 0) & (F.col("rows_2020") > 0))


# ---------------------------------------------------------------------------- in-city reports

def contains_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver crashes per containing boundary feature and crash year."""
    box = st.boundary_box(spark, source_dir)
    rows = spatial.box_filter(st.silver(spark, source_dir), "longitude", "latitude", box)
    joined = spatial.contains_join(rows.select("longitude", "latitude", "crash_year"), st.boundary(spark, source_dir),
                                   "longitude", "latitude", out="objectid")
    return joined.groupBy("objectid", "crash_year").agg(F.count("*").cast("long").alias("crashes")).select(
        F.col("objectid").cast("long"), F.col("crash_year").cast("int"), "crashes")


def harm_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash year: in-city crashes and sums of fatalities, serious injuries,
    non-motorists and pedestrians (null when no row of the year publishes the field)."""
    rows = st.city_silver(spark, source_dir)
    return rows.groupBy("crash_year").agg(
        F.count("*").cast("long").alias("crashes"),
        *[F.sum(c).cast("long").alias(c) for c in ("fatalities", "serious_injuries", "non_motorists", "pedestrian")])


def top_k_share(spark: SparkSession, source_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` most frequent collision manners of in-city crashes, with shares of all
    crashes that have a manner (the denominator counts every manner before the cut)."""
    rows = st.city_silver(spark, source_dir).where(F.col("manner_of_collision").isNotNull())
    counts = rows.groupBy("manner_of_collision").agg(F.count("*").cast("long").alias("crashes"))
    shared = summaries.share_of_total(counts, "crashes", "pct", total=None)
    ranked = summaries.top_k(shared, k, [F.desc("crashes"), F.asc("manner_of_collision")])
    return ranked.select("rank", "manner_of_collision", "crashes", "pct")


#: Readable labels of collision manners; other manners keep their own text.
MANNER_LABELS = {
    "Not Collision with Motor Vehicle": "Not a collision with another vehicle",
    "Sideswipe - Same Direction": "Sideswipe, same direction",
    "Sideswipe - Opposite Direction": "Sideswipe, opposite direction",
    "Head On": "Head on",
}


def manner_figure(spark: SparkSession, source_dir: str, k: int = 7, hidden: tuple[str, ...] = ("Unknown",)) -> DataFrame:
    """The ``k`` most frequent collision manners of in-city crashes under readable labels.
    ``hidden`` manners take no rank but stay in the denominator of the shares."""
    rows = st.city_silver(spark, source_dir).where(F.col("manner_of_collision").isNotNull())
    counts = rows.groupBy("manner_of_collision").agg(F.count("*").alias("crashes"))
    shown = summaries.share_of_total(counts, "crashes", "pct", total=None).where(~F.col("manner_of_collision").isin(*hidden))
    ranked = summaries.top_k(shown, k, [F.desc("crashes"), F.asc("manner_of_collision")])
    return recode(ranked, "manner_of_collision", MANNER_LABELS).select(
        "rank", F.col("manner_of_collision").alias("label"), "crashes", "pct")


MEASURES = ("fatalities", "non_motorists", "truck_involved", "serious_injuries", "pedestrian", "bicycle")


def measure_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per harm measure of in-city crashes: total (null as 0) and rows above zero."""
    rows = st.city_silver(spark, source_dir)
    one = rows.agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"t_{m}") for m in MEASURES],
                   *[F.count_if(F.coalesce(F.col(m) > 0, F.lit(False))).alias(f"a_{m}") for m in MEASURES])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(f"t_{m}"), F.lit(0)).cast("long").alias("total"),
                 F.col(f"a_{m}").cast("long").alias("rows_above_0")) for m in MEASURES])).alias("r"))
    return stacked.select("r.measure", "r.total", "r.rows_above_0")


# ---------------------------------------------------------------------------- nearest centerline

def window_silver_points(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city silver rows of the comparison window, projected to state-plane feet."""
    rows = st.city_silver(spark, source_dir).where(
        F.col("crash_year").between(study.first_year, study.last_year))
    return spatial.project_points(rows, "longitude", "latitude")


def nearest_join(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """For each in-city silver crash of the window, the nearest centerline, no distance limit."""
    pts = window_silver_points(spark, source_dir, study).select("record_no", "crash_year", "x_ft", "y_ft")
    near = spatial.nearest_segment(pts, st.street_pieces(spark, source_dir, attrs=[]))
    return near.select("record_no", F.col("crash_year").cast("int"), F.col("objectid").cast("long"), "dist_ft")


def rank_city_streets(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """The streets that the city maintains, by crashes of the complete regional data, with
    harm and crashes per mile, to target local safety funding.

    Each crash belongs to the nearest segment of the whole street layer and counts if the
    city maintains that one. A street is all city-maintained segments of one name.
    """
    pieces = st.street_pieces(spark, source_dir, attrs=["name", "route_stat", "accepted"])
    by_city = jurisdiction_class("route_stat", "accepted") == "city"
    near = spatial.nearest_segment(window_silver_points(spark, source_dir, study), pieces, payload=["name", "route_stat", "accepted"]).where(by_city)
    harm = near.groupBy("name").agg(F.count("*").alias("crashes"), *[
        F.sum(c).cast("long").alias(c) for c in ("fatalities", "serious_injuries", "non_motorists")])
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    miles = pieces.where(by_city).groupBy(F.col("name").alias("n")).agg((F.sum(length) / FEET_PER_MILE).alias("miles"))
    streets = harm.join(miles, F.col("name").eqNullSafe(F.col("n")), "left")
    # One row for each street name, so a single ordered window is small.
    rank = F.row_number().over(Window.orderBy(F.desc("crashes"), F.asc_nulls_last("name")))
    return streets.select(rank.alias("rank"), F.col("name").alias("street"), "crashes", "fatalities", "serious_injuries", "non_motorists", "miles",
                          F.when(F.col("miles") > 0, F.col("crashes") / F.col("miles")).alias("crashes_per_mile"))


def class_split(classes: DataFrame, cls: str = "jclass") -> DataFrame:
    """Counts per jurisdiction class (all four listed, 0 when none) plus 'tdot' =
    interstate + state, with the total and half-up percentages, in one pass."""
    spark = classes.sparkSession
    labels = classes.select(F.explode(summaries.labels_with_combined(F.col(cls), TDOT_CLASSES)).alias(cls))
    counts = labels.groupBy(cls).agg(F.count("*").alias("n"))
    spine = spark.createDataFrame([(c,) for c in (*JURISDICTION_CLASSES, *TDOT_CLASSES)], f"{cls} string")
    full = summaries.zero_filled(spine, counts, cls, "n")
    return summaries.share_of_total(full, "n", "pct", "total", exclude=F.col(cls).isin(*TDOT_CLASSES)).select(
        cls, "n", "total", "pct")


def jurisdiction_split(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Share of in-city silver crashes of the window per class of the nearest centerline."""
    pts = window_silver_points(spark, source_dir, study).select("x_ft", "y_ft")
    near = spatial.nearest_segment(pts, st.street_pieces(spark, source_dir, attrs=["route_stat", "accepted"]),
                                   payload=["route_stat", "accepted"])
    classes = near.select(jurisdiction_class("route_stat", "accepted").alias("jclass"))
    return class_split(classes)
