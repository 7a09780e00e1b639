"""Every figure that the study's report quotes, and its check against stated values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.operators import audit, geometry, spatial
from roadfit.operators.classify import CITY, TDOT_COMBINED, TDOT_INTERSTATE, TDOT_STATE_ROUTE
from roadfit.plans import census, fitness, national, regional
from roadfit.plans import study as st
from roadfit.sources.tables import read_table


def _figures(df: DataFrame, year: Column | None = None, **figures: str | Column) -> DataFrame:
    """One row ``(figure, year, value)`` for each named figure of each row of ``df``."""
    value = lambda v: (F.col(v) if isinstance(v, str) else v).cast("double").alias("value")
    year = (F.lit(None) if year is None else year).cast("int").alias("year")
    rows = F.array(*[F.struct(F.lit(name).alias("figure"), year, value(v)) for name, v in figures.items()])
    return df.select(F.explode(rows).alias("f")).select("f.*")


def _counts(df: DataFrame, **conditions: Column) -> DataFrame:
    return _figures(df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conditions.items()]), **{name: name for name in conditions})


def headline_figures(spark: SparkSession, source_dir: str, study: st.Study = st.DEFAULT) -> DataFrame:
    """Every quoted figure, recomputed from the sources: ``(figure, year, value)``.

    ``year`` is null for figures over all years, and yes and no are 1 and 0. The spatial
    joins behind the figures run once each, because all reports share their inputs.
    """
    with st.reused_inputs():
        streets, boundary = st.streets(spark, source_dir), st.boundary(spark, source_dir)
        events = st.in_city_classified(spark, source_dir, study)
        silver, city = st.silver(spark, source_dir), st.city_silver(spark, source_dir)
        box = geometry.collect_extent(geometry.layer_extent(geometry.polygon_vertices(boundary)))
        pad = study.regional_pad
        envelope = spatial.box_filter(silver, "longitude", "latitude", box and (box[0] - pad, box[1] - pad, box[2] + pad, box[3] + pad))
        agency, serious = F.col("agency"), F.col("severity") >= study.serious_severity
        state = agency.isin(TDOT_INTERSTATE, TDOT_STATE_ROUTE)
        agreement = census.source_agreement(spark, source_dir, study).where(F.col("year") > study.first_year)
        shares = fitness.share_bias(spark, source_dir, study)
        share = lambda name, column: F.max(F.when(F.col("jclass") == name, F.col(column)))
        burden = national.agency_burden(spark, source_dir, study).where(agency == TDOT_COMBINED)
        parts = [
            _counts(read_table(spark, source_dir, "city_boundary"), boundary_features=F.lit(True)),
            _counts(streets, street_segments=F.lit(True), accepted_yes=F.col("accepted") == "YES", interstate_segments=F.col("route_stat") == "INTERSTATE"),
            _figures(national.filter_error(spark, source_dir, study), **{c: c for c in ("name_n", "polygon_n", "wrong_n", "missed_n", "error_pct")}),
            _counts(events, interstate_n=agency == TDOT_INTERSTATE, state_route_n=agency == TDOT_STATE_ROUTE, city_n=agency == CITY, tdot_n=state,
                    serious_interstate=(agency == TDOT_INTERSTATE) & serious, serious_city=(agency == CITY) & serious,
                    freeway_n=F.col("seg_class") == "FREEWAY_EXPRESSWAY", arterial_n=F.col("seg_class") == "ARTERIAL"),
            _figures(burden, tdot_pct="pct"),
            _counts(envelope, envelope_n=F.lit(True)),
            _figures(city.agg(F.count("*").alias("n"), F.count_distinct("record_no").alias("records"), F.count("manner_of_collision").alias("manner")),
                     regional_n="n", regional_repeats=F.col("n") - F.col("records"), manner_n="manner"),
            _figures(fitness.coverage_by_year(spark, source_dir, study).where("year is null"),
                     **{c: c for c in ("benchmark_n", "candidate_n", "coverage_pct", "missing")}),
            _figures(census.event_recall(spark, source_dir, study), census_n="benchmark_n", municipal_n="municipal_n", matched_n="matched_n",
                     pct_missing="pct_missing"),
            _figures(st.city_census(spark, source_dir, study).agg(F.sum("fatalities").alias("n")), deaths="n"),
            _figures(agreement, F.col("year"), regional_fatal="regional_n", census_fatal="census_n"),
            _figures(agreement.agg(F.bool_and("equal").alias("equal")), fatal_agree=F.col("equal").cast("int")),
            _figures(regional.unflagged_share(spark, source_dir), pct_unflagged="pct_unflagged"),
            _figures(regional.shared_fields(spark, source_dir).where("field = '*'"), n_shared="n_shared"),
            _figures(shares.agg(share("tdot", "candidate_pct").alias("a"), share("city", "candidate_pct").alias("b"), share("tdot", "benchmark_pct").alias("c"),
                                share("city", "benchmark_pct").alias("d"), share("city", "ratio").alias("e")),
                     candidate_tdot_pct="a", candidate_city_pct="b", benchmark_tdot_pct="c", benchmark_city_pct="d", city_ratio="e"),
        ]
    return reduce(DataFrame.unionByName, parts)


def verify_published_figures(spark: SparkSession, source_dir: str, published: DataFrame, study: st.Study = st.DEFAULT) -> DataFrame:
    """Recompute the headline figures and compare them with what a report states.

    ``published`` has ``figure``, ``year``, ``expected`` and ``tol``. A row ``(check, actual,
    expected, tol, passed)`` for each stated figure, and a last one with the verdict. A figure
    that the report states and the data cannot give fails.
    """
    name = F.concat_ws(" ", "figure", F.col("year").cast("string")).alias("check")
    actual = headline_figures(spark, source_dir, study).select(name, F.col("value").alias("actual"))
    return audit.check_expectations(actual, published.select(name, F.col("expected").cast("double"), F.col("tol").cast("double")))
