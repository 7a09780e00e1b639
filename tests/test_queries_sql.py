"""Each job against its check SQL, run by DuckDB over the same Parquet tables.

The SQL states what a job returns with brute-force joins (every point against every
edge or piece), so it checks the band and grid indexes independently. The jobs run on
the odd tables (nulls, repeated rows and repeated keys) and on the smallest scale.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from roadfit.plans import census, census_sql, fitness, layers, layers_sql, national, national_sql, regional, regional_sql

TABLES = ["crash_events", "regional_crash_2010s", "regional_crash_2020", "fatal_accidents", "street_segments",
          "city_boundary", "feature_pages"]

PAIRS = [
    ("agency_burden", national.agency_burden, national_sql.AGENCY_BURDEN_SQL),
    ("agency_road_ranking", national.agency_road_ranking, national_sql.AGENCY_ROAD_RANKING_SQL),
    ("audit_duplicates", fitness.audit_duplicates, fitness.AUDIT_DUPLICATES_SQL),
    ("audit_landing", regional.audit_landing, regional_sql.AUDIT_LANDING_SQL),
    ("corroborate_fatal_crashes", census.corroborate_fatal_crashes, census_sql.CORROBORATE_FATAL_CRASHES_SQL),
    ("nationwide_recall", census.nationwide_recall, census_sql.NATIONWIDE_RECALL_SQL),
    ("rank_city_streets", regional.rank_city_streets, regional_sql.RANK_CITY_STREETS_SQL),
    ("release_crash_grid", fitness.release_crash_grid, fitness.RELEASE_CRASH_GRID_SQL),
    ("benchmark_profile", census.benchmark_profile, census_sql.BENCHMARK_PROFILE_SQL),
    ("class_share", national.class_share, national_sql.CLASS_SHARE_SQL),
    ("classify_agency", layers.classify_agency, layers_sql.CLASSIFY_AGENCY_SQL),
    ("classify_jurisdiction", layers.classify_jurisdiction, layers_sql.CLASSIFY_JURISDICTION_SQL),
    ("classify_study_events", national.classify_study_events, national_sql.CLASSIFY_STUDY_EVENTS_SQL),
    ("colocated_events", regional.colocated_events, regional_sql.COLOCATED_EVENTS_SQL),
    ("conform_regional_silver", regional.conform_regional_silver, regional_sql.CONFORM_REGIONAL_SILVER_SQL),
    ("contains_join", regional.contains_join, regional_sql.CONTAINS_JOIN_SQL),
    ("coverage_by_source", fitness.coverage_by_source, fitness.COVERAGE_BY_SOURCE_SQL),
    ("coverage_by_year", fitness.coverage_by_year, fitness.COVERAGE_BY_YEAR_SQL),
    ("cross_layer_keys", regional.cross_layer_keys, regional_sql.CROSS_LAYER_KEYS_SQL),
    ("curate_national_events", national.curate_national_events, national_sql.CURATE_NATIONAL_EVENTS_SQL),
    ("disjoint_periods", regional.disjoint_periods, regional_sql.DISJOINT_PERIODS_SQL),
    ("distance_join", national.distance_join, national_sql.DISTANCE_JOIN_SQL),
    ("distinct_count", national.distinct_count, national_sql.DISTINCT_COUNT_SQL),
    ("drilldown_funnel", national.drilldown_funnel, national_sql.DRILLDOWN_FUNNEL_SQL),
    ("duplicate_impact", fitness.duplicate_impact, national_sql.DUPLICATE_IMPACT_SQL),
    ("duplicate_keys", national.duplicate_keys, national_sql.DUPLICATE_KEYS_SQL),
    ("duplicate_rows", regional.duplicate_rows, regional_sql.DUPLICATE_ROWS_SQL),
    ("envelope_totals", census.envelope_totals, census_sql.ENVELOPE_TOTALS_SQL),
    ("event_density", national.event_density, national_sql.EVENT_DENSITY_SQL),
    ("event_recall", census.event_recall, census_sql.EVENT_RECALL_SQL),
    ("extract_fatal_census", census.extract_fatal_census, census_sql.EXTRACT_FATAL_CENSUS_SQL),
    ("field_availability", regional.field_availability, regional_sql.FIELD_AVAILABILITY_SQL),
    ("filter_error", national.filter_error, national_sql.FILTER_ERROR_SQL),
    ("filter_error_breakdown", national.filter_error_breakdown, national_sql.FILTER_ERROR_BREAKDOWN_SQL),
    ("flag_counts", national.flag_counts, national_sql.FLAG_COUNTS_SQL),
    ("geometry_length", layers.geometry_length, layers_sql.GEOMETRY_LENGTH_SQL),
    ("granularity_profile", national.granularity_profile, national_sql.GRANULARITY_PROFILE_SQL),
    ("growth_ratio", national.growth_ratio, national_sql.GROWTH_RATIO_SQL),
    ("harm_totals", regional.harm_totals, regional_sql.HARM_TOTALS_SQL),
    ("hourly_profile", national.hourly_profile, national_sql.HOURLY_PROFILE_SQL),
    ("join_fanout", national.join_fanout, national_sql.JOIN_FANOUT_SQL),
    ("jurisdiction_split", regional.jurisdiction_split, regional_sql.JURISDICTION_SPLIT_SQL),
    ("land_regional_pages", regional.land_regional_pages, regional_sql.LAND_REGIONAL_PAGES_SQL),
    ("layer_bounds", layers.layer_bounds, layers_sql.LAYER_BOUNDS_SQL),
    ("layer_profile", layers.layer_profile, layers_sql.LAYER_PROFILE_SQL),
    ("match_events", census.match_events, census_sql.MATCH_EVENTS_SQL),
    ("measure_incidence", regional.measure_incidence, regional_sql.MEASURE_INCIDENCE_SQL),
    ("nearest_join", regional.nearest_join, regional_sql.NEAREST_JOIN_SQL),
    ("peak_shares", national.peak_shares, national_sql.PEAK_SHARES_SQL),
    ("polygon_area", layers.polygon_area, layers_sql.POLYGON_AREA_SQL),
    ("project_to_state_plane", layers.project_to_state_plane, layers_sql.PROJECT_TO_STATE_PLANE_SQL),
    ("rate_ratio", fitness.rate_ratio, fitness.RATE_RATIO_SQL),
    ("read_geojson", layers.read_geojson, layers_sql.READ_GEOJSON_SQL),
    ("recall_by_route", census.recall_by_route, census_sql.RECALL_BY_ROUTE_SQL),
    ("recall_thresholds", census.recall_thresholds, census_sql.RECALL_THRESHOLDS_SQL),
    ("recall_by_year", census.recall_by_year, census_sql.RECALL_BY_YEAR_SQL),
    ("read_wkt_boundaries", layers.read_wkt_boundaries, layers_sql.READ_WKT_BOUNDARIES_SQL),
    ("reconcile_regional_counts", regional.reconcile_regional_counts, regional_sql.RECONCILE_REGIONAL_COUNTS_SQL),
    ("severity_summary", national.severity_summary, national_sql.SEVERITY_SUMMARY_SQL),
    ("share_bias", fitness.share_bias, fitness.SHARE_BIAS_SQL),
    ("shared_fields", regional.shared_fields, regional_sql.SHARED_FIELDS_SQL),
    ("snap_distance_summary", national.snap_distance_summary, national_sql.SNAP_DISTANCE_SUMMARY_SQL),
    ("snap_sensitivity", national.snap_sensitivity, national_sql.SNAP_SENSITIVITY_SQL),
    ("snap_reassignment", national.snap_reassignment, national_sql.SNAP_REASSIGNMENT_SQL),
    ("source_agreement", census.source_agreement, census_sql.SOURCE_AGREEMENT_SQL),
    ("span_by", national.span_by, national_sql.SPAN_BY_SQL),
    ("street_key", national.street_key, national_sql.STREET_KEY_SQL),
    ("tag_within", national.tag_within, national_sql.TAG_WITHIN_SQL),
    ("threshold_margin", census.threshold_margin, census_sql.THRESHOLD_MARGIN_SQL),
    ("top_counties_curated", national.top_counties_curated, national_sql.TOP_COUNTIES_CURATED_SQL),
    ("top_k_by_count", national.top_k_by_count, national_sql.TOP_K_BY_COUNT_SQL),
    ("top_k_share", regional.top_k_share, regional_sql.TOP_K_SHARE_SQL),
    ("unflagged_share", regional.unflagged_share, regional_sql.UNFLAGGED_SHARE_SQL),
    ("union_drifting", regional.union_drifting, regional_sql.UNION_DRIFTING_SQL),
    ("value_profile", layers.value_profile, layers_sql.VALUE_PROFILE_SQL),
]

# A few jobs that cover every module also run at the smallest scale.
SMALL_SCALE = {"classify_study_events", "coverage_by_year", "share_bias", "event_recall", "audit_duplicates",
               "conform_regional_silver", "land_regional_pages", "curate_national_events"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    g = sorted((_norm(tuple(r)) for r in got), key=repr)
    w = sorted((_norm(tuple(r)) for r in want), key=repr)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for x, y in zip(g, w):
        assert _close(x, y), f"{x} != {y}"


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), _duck(odd_dir).execute(sql).fetchall())


@pytest.mark.parametrize("name,job,sql", [p for p in PAIRS if p[0] in SMALL_SCALE],
                         ids=[p[0] for p in PAIRS if p[0] in SMALL_SCALE])
def test_job_matches_sql_at_small_scale(spark, small_dir, name, job, sql):
    assert os.path.isdir(small_dir)
    assert_same_rows(job(spark, small_dir).collect(), _duck(small_dir).execute(sql).fetchall())
