"""Fitness assessments: how well the national dataset covers the regional benchmark.

* ``coverage_by_year``  per year and overall, the benchmark's in-city crashes the national
                        dataset holds (a ratio of counts, no record matching)
* ``rate_ratio``        how many times more in-city crashes per year the benchmark records
* ``share_bias``        jurisdiction shares of both sources under one nearest-centerline method
* ``map_layers``        the tables behind the comparison maps
* ``audit_duplicates``  key and row duplication of every source
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.functions.numbers import pct, ratio_half_up, round_half_up
from roadfit.functions.timecols import parse_wall_time
from roadfit.operators import audit, geometry, spatial, summaries
from roadfit.operators.classify import JURISDICTION_CLASSES, TDOT_CLASSES, jurisdiction_class
from roadfit.plans import sql_parts as sp
from roadfit.plans import study as st
from roadfit.sources.tables import read_table


def _yearly_counts(spark: SparkSession, source_dir: str, study: st.Study) -> tuple[DataFrame, DataFrame]:
    """(benchmark, candidate) in-city counts per year of the window, as (year, n)."""
    bench = (st.city_silver(spark, source_dir)
             .where(F.col("crash_year").between(study.first_year, study.last_year))
             .groupBy(F.col("crash_year").alias("year")).agg(F.count("*").alias("n")))
    cand = (st.city_events(spark, source_dir, study)
            .withColumn("year", F.year("start_ts"))
            .where(F.col("year").between(study.first_year, study.last_year))
            .groupBy("year").agg(F.count("*").alias("n")))
    return bench, cand


def coverage_by_year(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Per year of the window (every year listed) and overall (year null): benchmark_n,
    candidate_n, coverage_pct = 100 * candidate / benchmark half up (null when the
    benchmark is 0, never capped) and missing = benchmark - candidate."""
    bench, cand = _yearly_counts(spark, source_dir, study)
    years = st.year_spine(spark, study.first_year, study.last_year)
    yearly = (years.join(bench.withColumnRenamed("n", "benchmark_n"), "year", "left")
              .join(cand.withColumnRenamed("n", "candidate_n"), "year", "left")
              .select(F.col("year").cast("int").alias("year"),
                      F.coalesce("benchmark_n", F.lit(0)).cast("long").alias("benchmark_n"),
                      F.coalesce("candidate_n", F.lit(0)).cast("long").alias("candidate_n")))
    # The rollup adds the overall row (year null) to the yearly rows in the same pass.
    both = yearly.rollup("year").agg(F.sum("benchmark_n").cast("long").alias("benchmark_n"),
                                     F.sum("candidate_n").cast("long").alias("candidate_n"))
    return both.select("year", "benchmark_n", "candidate_n",
                       pct("candidate_n", "benchmark_n").alias("coverage_pct"),
                       (F.col("benchmark_n") - F.col("candidate_n")).alias("missing"))


def coverage_by_source(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Per year of the window and national data source with in-city events: the source's
    events, the benchmark's in-city crashes that year and the source's coverage of them
    (half up, null when the benchmark has none), showing which feed carries the coverage."""
    bench, _ = _yearly_counts(spark, source_dir, study)
    cand = (st.city_events(spark, source_dir, study)
            .withColumn("year", F.year("start_ts"))
            .where(F.col("year").between(study.first_year, study.last_year))
            .groupBy("year", "source").agg(F.count("*").alias("candidate_n")))
    joined = cand.join(bench.withColumnRenamed("n", "benchmark_n"), "year", "left")
    return joined.select(F.col("year").cast("int"), "source", F.col("candidate_n").cast("long"),
                         F.coalesce("benchmark_n", F.lit(0)).cast("long").alias("benchmark_n"),
                         pct("candidate_n", F.coalesce("benchmark_n", F.lit(0))).alias("coverage_pct"))


def duplicate_impact(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """How much the national feed's repeated rows move the headline figures: in-city
    events, coverage of the benchmark over the window and each agency's share, computed
    from the classified in-city rows as delivered and after dropping repeated rows.

    One row per figure: ``with_repeats`` and ``without_repeats`` (null when a figure has
    no value in one version, such as an agency whose rows were all repeats).
    """
    bench_n = (st.city_silver(spark, source_dir)
               .where(F.col("crash_year").between(study.first_year, study.last_year))
               .agg(F.count("*").alias("bench_n")))
    rows = st.in_city_classified(spark, source_dir, study)

    def figures(df: DataFrame, version: str) -> DataFrame:
        year = F.year(parse_wall_time("start_time"))
        one = df.agg(F.count("*").alias("events"),
                     F.count_if(year.between(study.first_year, study.last_year)).alias("window_n"))
        totals = one.unionByName(bench_n.select(F.lit(None).cast("long").alias("events"),
                                                F.lit(None).cast("long").alias("window_n"), "bench_n"),
                                 allowMissingColumns=True).agg(
            F.max("events").alias("events"), F.max("window_n").alias("window_n"), F.max("bench_n").alias("bench_n"))
        scalar = totals.select(F.explode(F.array(
            F.struct(F.lit("in_city_events").alias("figure"), F.col("events").cast("double").alias("value")),
            F.struct(F.lit("coverage_pct").alias("figure"),
                     pct("window_n", F.coalesce("bench_n", F.lit(0))).alias("value")))).alias("f")).select("f.*")
        shares = summaries.share_of_total(df.groupBy("agency").agg(F.count("*").alias("n")), "n", "value", None)
        per_agency = shares.select(F.concat(F.lit("agency_share_pct:"), F.col("agency")).alias("figure"), "value")
        return scalar.unionByName(per_agency).withColumn("version", F.lit(version))

    both = figures(rows, "with").unionByName(figures(rows.distinct(), "without"))
    return both.groupBy("figure").agg(
        F.max(F.when(F.col("version") == "with", F.col("value"))).alias("with_repeats"),
        F.max(F.when(F.col("version") == "without", F.col("value"))).alias("without_repeats"))


def rate_ratio(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """benchmark_mean and candidate_mean: mean yearly in-city counts over the years that
    have rows; ratio = benchmark_mean / greatest(candidate_mean, 1), half up to 1 decimal."""
    bench, cand = _yearly_counts(spark, source_dir, study)
    b = bench.agg(F.avg("n").alias("benchmark_mean"))
    c = cand.agg(F.avg("n").alias("candidate_mean"))
    both = b.crossJoin(c)
    ratio = F.col("benchmark_mean") / F.greatest(F.col("candidate_mean"), F.lit(1.0))
    return both.select(F.col("benchmark_mean").cast("double"), F.col("candidate_mean").cast("double"),
                       round_half_up(ratio, 1).alias("ratio"))


# ---------------------------------------------------------------------------- bias under one method

def _window_points(spark: SparkSession, source_dir: str, study: st.Study) -> DataFrame:
    """In-city points of both sources in the window, tagged, projected to state-plane feet."""
    cand = (st.city_events(spark, source_dir, study)
            .where(F.year("start_ts").between(study.first_year, study.last_year))
            .select(F.lit("candidate").alias("source"), F.col("start_lng").alias("lon"),
                    F.col("start_lat").alias("lat")))
    bench = (st.city_silver(spark, source_dir)
             .where(F.col("crash_year").between(study.first_year, study.last_year))
             .select(F.lit("benchmark").alias("source"), F.col("longitude").alias("lon"),
                     F.col("latitude").alias("lat")))
    return spatial.project_points(cand.unionByName(bench), "lon", "lat")


def classed_points(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Both sources' in-city points of the window with the jurisdiction class of the
    nearest centerline, from one nearest-neighbour join over their union."""
    pts = _window_points(spark, source_dir, study)
    near = spatial.nearest_segment(pts, st.street_pieces(spark, source_dir, attrs=["route_stat", "accepted"]),
                                   payload=["route_stat", "accepted"])
    return near.select("source", "lon", "lat", "objectid", "dist_ft",
                       jurisdiction_class("route_stat", "accepted").alias("jclass"))


def share_bias(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Jurisdiction shares of in-city crashes in the national dataset and the benchmark
    under one method, and the understatement factor benchmark share / candidate share."""
    classes = classed_points(spark, source_dir, study)
    labels = classes.select("source", F.explode(
        summaries.labels_with_combined(F.col("jclass"), TDOT_CLASSES)).alias("jclass"))
    counts = labels.groupBy("jclass").agg(
        F.count_if(F.col("source") == "candidate").cast("long").alias("candidate_n"),
        F.count_if(F.col("source") == "benchmark").cast("long").alias("benchmark_n"))
    spine = spark.createDataFrame([(c,) for c in (*JURISDICTION_CLASSES, *TDOT_CLASSES)], "jclass string")
    full = spine.join(counts, "jclass", "left").select(
        "jclass", F.coalesce("candidate_n", F.lit(0)).cast("long").alias("candidate_n"),
        F.coalesce("benchmark_n", F.lit(0)).cast("long").alias("benchmark_n"))
    plain = Window.partitionBy()
    base = ~F.col("jclass").isin(*TDOT_CLASSES)
    rows = full.select("*", F.coalesce(F.sum(F.when(base, F.col("candidate_n"))).over(plain), F.lit(0)).alias("ct"),
                       F.coalesce(F.sum(F.when(base, F.col("benchmark_n"))).over(plain), F.lit(0)).alias("bt"))
    dec = "decimal(38,0)"
    num = F.col("benchmark_n").cast(dec) * F.col("ct").cast(dec)
    den = F.col("bt").cast(dec) * F.col("candidate_n").cast(dec)
    return rows.select(
        "jclass", "candidate_n", "benchmark_n", pct("candidate_n", "ct").alias("candidate_pct"),
        pct("benchmark_n", "bt").alias("benchmark_pct"),
        ratio_half_up(num, den, scale=1, digits=2).alias("ratio"))


def coverage_by_road_class(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """In-city crashes of both sources per functional class of the nearest centerline, and the
    national dataset's coverage of each class. Every class of the street layer is listed."""
    pieces = st.street_pieces(spark, source_dir, attrs=["class"])
    near = spatial.nearest_segment(_window_points(spark, source_dir, study), pieces, payload=["class"])
    counts = near.groupBy("class").agg(F.count_if(F.col("source") == "benchmark").alias("b"),
                                       F.count_if(F.col("source") == "candidate").alias("c"))
    classes = st.streets(spark, source_dir).where(F.col("coordinates").isNotNull()).select("class").distinct()
    full = classes.join(counts, classes["class"].eqNullSafe(counts["class"]), "left").select(
        classes["class"].alias("road_class"), F.coalesce("b", F.lit(0)).alias("benchmark_n"),
        F.coalesce("c", F.lit(0)).alias("candidate_n"))
    return full.select("*", pct("candidate_n", "benchmark_n").alias("coverage_pct"))


def release_crash_grid(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT, digits: int = 2) -> DataFrame:
    """Crashes of both sources per year and coarse cell, so that the crash map can be
    published without exact positions.

    The boundary is tested with the exact coordinates; then each is rounded half away from
    zero to ``digits`` decimals of its written value, and nothing finer is put out.
    """
    # The double's shortest text, read as a decimal, has no binary remainder to round wrongly.
    cell = lambda name: F.round(F.col(name).cast("string").cast("decimal(38,18)"), digits).cast(f"decimal({3 + digits},{digits})")
    national = st.city_events(spark, source_dir, study).select(F.lit("national").alias("source"), F.year("start_ts").alias("year"),
                                                               cell("start_lng").alias("cell_lon"), cell("start_lat").alias("cell_lat"))
    regional = st.city_silver(spark, source_dir).select(F.lit("regional").alias("source"), F.col("crash_year").cast("int").alias("year"),
                                                        cell("longitude").alias("cell_lon"), cell("latitude").alias("cell_lat"))
    return national.unionByName(regional).groupBy("source", "year", "cell_lon", "cell_lat").agg(F.count("*").alias("crashes"))


def map_layers(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """The tables behind the comparison maps, stacked with a ``layer`` tag:

    * ``points``            each source's in-city points with their jurisdiction class
    * ``class_counts``      points per source and class
    * ``interstate_lines``  vertices of the interstate centerlines
    * ``boundary_rings``    vertices of the boundary rings
    """
    classes = classed_points(spark, source_dir, study).checkpoint()
    pts = classes.select(F.lit("points").alias("layer"), "source", "jclass", F.lit(None).cast("long").alias("n"),
                         "objectid", F.lit(None).cast("int").alias("part"), F.lit(None).cast("int").alias("ring"),
                         F.lit(None).cast("int").alias("seq"), "lon", "lat")
    counts = classes.groupBy("source", "jclass").agg(F.count("*").cast("long").alias("n")).select(
        F.lit("class_counts").alias("layer"), "source", "jclass", "n", F.lit(None).cast("long").alias("objectid"),
        F.lit(None).cast("int").alias("part"), F.lit(None).cast("int").alias("ring"),
        F.lit(None).cast("int").alias("seq"), F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("double").alias("lat"))
    inter = st.streets(spark, source_dir).where((F.col("route_stat") == "INTERSTATE") & F.col("coordinates").isNotNull())
    lines = geometry.line_vertices(inter).select(
        F.lit("interstate_lines").alias("layer"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("jclass"), F.lit(None).cast("long").alias("n"),
        F.col("objectid").cast("long"), F.col("part").cast("int"), F.lit(None).cast("int").alias("ring"),
        F.col("seq").cast("int"), "lon", "lat")
    rings = geometry.polygon_vertices(st.boundary(spark, source_dir)).select(
        F.lit("boundary_rings").alias("layer"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("jclass"), F.lit(None).cast("long").alias("n"),
        F.col("objectid").cast("long"), F.col("part").cast("int"), F.col("ring").cast("int"),
        F.col("seq").cast("int"), "lon", "lat")
    return pts.unionByName(counts).unionByName(lines).unionByName(rings)


# ---------------------------------------------------------------------------- audits and verification

def audit_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and row duplication of every source, one ``(source, check, value)`` row per metric."""
    older, newer = st.regional_layers(spark, source_dir)
    census = read_table(spark, source_dir, "fatal_accidents")
    parts = [audit.key_profile(st.national(spark, source_dir), ["event_id"], "national"),
             audit.key_profile(older, ["mstrrecnbr"], "regional_2010_2019"),
             audit.key_profile(newer, ["mstrrecnbr"], "regional_2020"),
             audit.key_profile(census, ["st_case", "year"], "census")]
    key = F.trim(F.col("mstrrecnbr"))
    both = audit.keys_in_both(older.where(key != ""), newer.where(key != ""), key,
                              {"a": F.count("*")}, {"b": F.count("*")})
    parts.append(audit.metric_rows(both.agg(F.count("*").alias("n")), "regional",
                                   [("cross_layer_keys", F.col("n"))]))
    reused = census.groupBy("st_case").agg(F.count_distinct("year").alias("years")).where(F.col("years") > 1)
    parts.append(audit.metric_rows(reused.agg(F.count("*").alias("n")), "census",
                                   [("reused_case_ids", F.col("n"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------- check SQL

_IN_CITY_COUNTS = ",\n".join([
    sp.SILVER, sp.BOUNDARY_EDGES, sp.STATE_EVENTS,
    "silver_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM silver)",
    sp.inside_points("silver_pts", "silver_in"),
    sp.inside_points("state_events", "events_in"),
    """bench AS (SELECT s.crash_year AS year, count(*) AS n FROM silver_pts s
                 JOIN silver_in i ON s.lon = i.lon AND s.lat = i.lat
                 WHERE s.crash_year BETWEEN 2016 AND 2020 GROUP BY 1)""",
    """cand AS (SELECT year(e.start_ts) AS year, count(*) AS n FROM state_events e
                JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat
                WHERE year(e.start_ts) BETWEEN 2016 AND 2020 GROUP BY 1)""",
])

_CELL = "round({}::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(5, 2)"

RELEASE_CRASH_GRID_SQL = "WITH " + _IN_CITY_COUNTS + f""",
points AS (
  SELECT 'national' AS source, year(start_ts)::INTEGER AS year, e.lon, e.lat FROM state_events e JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat
  UNION ALL
  SELECT 'regional', crash_year, s.lon, s.lat FROM silver_pts s JOIN silver_in i ON s.lon = i.lon AND s.lat = i.lat
)
SELECT source, year, {_CELL.format('lon')} AS cell_lon, {_CELL.format('lat')} AS cell_lat, count(*) AS crashes FROM points GROUP BY ALL"""

COVERAGE_BY_SOURCE_SQL = "WITH " + _IN_CITY_COUNTS + """,
cs AS (SELECT year(e.start_ts) AS year, e.source, count(*) AS n FROM state_events e
       JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat
       WHERE year(e.start_ts) BETWEEN 2016 AND 2020 GROUP BY 1, 2)
SELECT cs.year::INTEGER AS year, cs.source, cs.n::BIGINT AS candidate_n, COALESCE(b.n, 0)::BIGINT AS benchmark_n,
       """ + sp.half_up_pct("cs.n", "COALESCE(b.n, 0)") + """ AS coverage_pct
FROM cs LEFT JOIN bench b ON b.year = cs.year"""

COVERAGE_BY_YEAR_SQL = "WITH " + _IN_CITY_COUNTS + """,
yearly AS (
  SELECT y.year::INTEGER AS year, COALESCE(b.n, 0)::BIGINT AS benchmark_n, COALESCE(c.n, 0)::BIGINT AS candidate_n
  FROM (SELECT unnest(range(2016, 2021)) AS year) y
  LEFT JOIN bench b ON b.year = y.year LEFT JOIN cand c ON c.year = y.year
),
both_rows AS (
  SELECT * FROM yearly
  UNION ALL
  SELECT NULL::INTEGER, sum(benchmark_n)::BIGINT, sum(candidate_n)::BIGINT FROM yearly
)
SELECT year, benchmark_n, candidate_n, """ + sp.half_up_pct("candidate_n", "benchmark_n") + """ AS coverage_pct,
       benchmark_n - candidate_n AS missing
FROM both_rows"""

RATE_RATIO_SQL = "WITH " + _IN_CITY_COUNTS + """,
m AS (SELECT (SELECT avg(n) FROM bench) AS benchmark_mean, (SELECT avg(n) FROM cand) AS candidate_mean)
SELECT benchmark_mean::DOUBLE AS benchmark_mean, candidate_mean::DOUBLE AS candidate_mean,
       """ + sp.round_half_up_sql("benchmark_mean / greatest(candidate_mean, 1.0)") + """ AS ratio
FROM m"""

AUDIT_DUPLICATES_SQL = """
WITH n AS (SELECT count(*) AS r, count(DISTINCT {'k': event_id}) AS k, count(DISTINCT crash_events) AS d
           FROM crash_events),
     a AS (SELECT count(*) AS r, count(DISTINCT {'k': mstrrecnbr}) AS k, count(DISTINCT regional_crash_2010s) AS d
           FROM regional_crash_2010s),
     b AS (SELECT count(*) AS r, count(DISTINCT {'k': mstrrecnbr}) AS k, count(DISTINCT regional_crash_2020) AS d
           FROM regional_crash_2020),
     c AS (SELECT count(*) AS r, count(DISTINCT {'k': st_case, 'y': year}) AS k, count(DISTINCT fatal_accidents) AS d
           FROM fatal_accidents),
     x AS (SELECT count(*) AS v FROM (SELECT DISTINCT trim(mstrrecnbr) AS k FROM regional_crash_2010s
                                      WHERE trim(mstrrecnbr) <> '') p
           JOIN (SELECT DISTINCT trim(mstrrecnbr) AS k FROM regional_crash_2020 WHERE trim(mstrrecnbr) <> '') q
           ON p.k = q.k),
     u AS (SELECT count(*) AS v FROM (SELECT st_case FROM fatal_accidents GROUP BY st_case
                                      HAVING count(DISTINCT year) > 1))
SELECT src AS source, chk AS "check", v::BIGINT AS value FROM (
  SELECT 'national' AS src, 'rows' AS chk, r AS v FROM n UNION ALL
  SELECT 'national', 'distinct_keys', k FROM n UNION ALL SELECT 'national', 'surplus_keys', r - k FROM n UNION ALL
  SELECT 'national', 'surplus_rows', r - d FROM n UNION ALL
  SELECT 'regional_2010_2019', 'rows', r FROM a UNION ALL SELECT 'regional_2010_2019', 'distinct_keys', k FROM a
  UNION ALL SELECT 'regional_2010_2019', 'surplus_keys', r - k FROM a
  UNION ALL SELECT 'regional_2010_2019', 'surplus_rows', r - d FROM a UNION ALL
  SELECT 'regional_2020', 'rows', r FROM b UNION ALL SELECT 'regional_2020', 'distinct_keys', k FROM b
  UNION ALL SELECT 'regional_2020', 'surplus_keys', r - k FROM b
  UNION ALL SELECT 'regional_2020', 'surplus_rows', r - d FROM b UNION ALL
  SELECT 'census', 'rows', r FROM c UNION ALL SELECT 'census', 'distinct_keys', k FROM c
  UNION ALL SELECT 'census', 'surplus_keys', r - k FROM c UNION ALL SELECT 'census', 'surplus_rows', r - d FROM c
  UNION ALL SELECT 'regional', 'cross_layer_keys', v FROM x UNION ALL SELECT 'census', 'reused_case_ids', v FROM u
)"""


def _share_bias_sql() -> str:
    from roadfit.plans.national_sql import CITY_EVENTS
    from roadfit.plans.regional_sql import CITY_SILVER, JCLASS
    px, py = sp.project_sql("p.lon", "p.lat")
    parts = CITY_SILVER + CITY_EVENTS[1:] + [sp.LCC_CONSTANTS, sp.street_pieces_sql(), """pts_all AS (
  SELECT 'candidate' AS source, lon, lat FROM city_events WHERE year(start_ts) BETWEEN 2016 AND 2020
  UNION ALL SELECT 'benchmark', lon, lat FROM city_silver WHERE crash_year BETWEEN 2016 AND 2020
)""", "pts AS (SELECT DISTINCT lon, lat FROM pts_all)", f"""d AS (
  SELECT p.lon, p.lat, s.objectid, min({sp.piece_distance_sql(px, py)}) AS dist_ft
  FROM pts p CROSS JOIN lcc k CROSS JOIN s_pieces s GROUP BY p.lon, p.lat, s.objectid
)""", """best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY round(dist_ft, 6), objectid) AS rn FROM d)
  WHERE rn = 1
)""", f"""cl AS (
  SELECT a.source, {JCLASS} AS jclass
  FROM pts_all a JOIN best b ON a.lon = b.lon AND a.lat = b.lat JOIN street_segments g ON g.objectid = b.objectid
)""", """c AS (
  SELECT j.jclass, count(*) FILTER (WHERE cl.source = 'candidate')::BIGINT AS candidate_n,
         count(*) FILTER (WHERE cl.source = 'benchmark')::BIGINT AS benchmark_n
  FROM (SELECT unnest(['interstate', 'state', 'city', 'other']) AS jclass) j
  LEFT JOIN cl ON cl.jclass = j.jclass GROUP BY j.jclass
)""", """r AS (
  SELECT * FROM c UNION ALL
  SELECT 'tdot', sum(candidate_n)::BIGINT, sum(benchmark_n)::BIGINT FROM c WHERE jclass IN ('interstate', 'state')
)""", "t AS (SELECT sum(candidate_n) AS ct, sum(benchmark_n) AS bt FROM c)"]
    return sp.with_ctes(*parts) + f"""
SELECT jclass, candidate_n, benchmark_n, {sp.half_up_pct('candidate_n', 'ct')} AS candidate_pct,
       {sp.half_up_pct('benchmark_n', 'bt')} AS benchmark_pct,
       {sp.half_up_pct('benchmark_n * ct', 'bt * candidate_n', 2, 1)} AS ratio
FROM r, t"""


SHARE_BIAS_SQL = _share_bias_sql()
