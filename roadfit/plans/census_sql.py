"""DuckDB statements of the census jobs, used to check them."""

from __future__ import annotations

from roadfit.plans import sql_parts as sp
from roadfit.plans.regional_sql import CITY_SILVER


def _q(parts: list[str], select: str) -> str:
    return sp.with_ctes(*parts) + "\n" + select


CITY_CENSUS = [sp.CENSUS, sp.BOUNDARY_EDGES,
               "census_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM census)",
               sp.inside_points("census_pts", "census_in"),
               """city_census AS (SELECT c.* FROM census_pts c JOIN census_in i ON c.lon = i.lon AND c.lat = i.lat)"""]

_MATCHES = CITY_CENSUS + [sp.BOUNDARY_BOX, sp.STATE_EVENTS, sp.ENVELOPE_EVENTS, """cands AS (
  SELECT start_ts::DATE AS cand_date, start_lng AS cand_lon, start_lat AS cand_lat
  FROM envelope_events WHERE start_ts IS NOT NULL
)""", """matches AS (
  SELECT c.case_id, c.year, c.crash_date, c.route_type,
         min(sqrt((111320.0 * cos(radians(c.latitude)) * (d.cand_lon - c.longitude))
                  * (111320.0 * cos(radians(c.latitude)) * (d.cand_lon - c.longitude))
                  + (111320.0 * (d.cand_lat - c.latitude)) * (111320.0 * (d.cand_lat - c.latitude)))) AS nearest_m
  FROM city_census c LEFT JOIN cands d ON d.cand_date = c.crash_date
  GROUP BY c.case_id, c.year, c.crash_date, c.route_type
)"""]

EXTRACT_FATAL_CENSUS_SQL = _q([sp.CENSUS], "SELECT * FROM census")

MATCH_EVENTS_SQL = _q(_MATCHES, """
SELECT case_id, year, crash_date, nearest_m, COALESCE(nearest_m <= 250.0, false) AS matched FROM matches""")

EVENT_RECALL_SQL = _q(_MATCHES + ["""c AS (
  SELECT count(*) AS b, count(*) FILTER (WHERE route_type = 'Local Street - Municipality') AS m,
         count(*) FILTER (WHERE nearest_m <= 250.0) AS k FROM matches
)"""], f"""
SELECT b::BIGINT AS benchmark_n, m::BIGINT AS municipal_n, k::BIGINT AS matched_n, (b - k)::BIGINT AS unmatched_n,
       {sp.half_up_pct('b - k', 'b')} AS pct_missing
FROM c""")

RECALL_BY_YEAR_SQL = _q(_MATCHES, f"""
SELECT year::INTEGER AS year, count(*)::BIGINT AS benchmark_n,
       count(*) FILTER (WHERE nearest_m <= 250.0)::BIGINT AS matched_n,
       (count(*) - count(*) FILTER (WHERE nearest_m <= 250.0))::BIGINT AS unmatched_n,
       {sp.half_up_pct('count(*) - count(*) FILTER (WHERE nearest_m <= 250.0)', 'count(*)')} AS pct_missing
FROM matches GROUP BY year""")

RECALL_BY_ROUTE_SQL = _q(_MATCHES, f"""
SELECT route_type, count(*)::BIGINT AS benchmark_n,
       count(*) FILTER (WHERE nearest_m <= 250.0)::BIGINT AS matched_n,
       (count(*) - count(*) FILTER (WHERE nearest_m <= 250.0))::BIGINT AS unmatched_n,
       {sp.half_up_pct('count(*) - count(*) FILTER (WHERE nearest_m <= 250.0)', 'count(*)')} AS pct_missing
FROM matches GROUP BY route_type""")

RECALL_THRESHOLDS_SQL = _q(_MATCHES + ["t AS (SELECT unnest([100.0, 250.0, 500.0]) AS threshold_m)"], f"""
SELECT t.threshold_m::DOUBLE AS threshold_m, (SELECT count(*) FROM matches)::BIGINT AS benchmark_n,
       count(m.case_id)::BIGINT AS matched_n,
       ((SELECT count(*) FROM matches) - count(m.case_id))::BIGINT AS unmatched_n,
       {sp.half_up_pct('(SELECT count(*) FROM matches) - count(m.case_id)', '(SELECT count(*) FROM matches)')} AS pct_missing
FROM t LEFT JOIN matches m ON m.nearest_m <= t.threshold_m GROUP BY t.threshold_m""")

THRESHOLD_MARGIN_SQL = _q(_MATCHES, """
SELECT max(nearest_m) FILTER (WHERE nearest_m <= 250.0) AS max_matched_m,
       min(nearest_m) FILTER (WHERE nearest_m > 250.0) AS min_missed_m, count(nearest_m)::BIGINT AS n_with_candidate
FROM matches""")

BENCHMARK_PROFILE_SQL = _q(CITY_CENSUS, """
SELECT 'city' AS scope, year, route_type, count(*)::BIGINT AS crashes, sum(fatalities)::BIGINT AS deaths
FROM city_census GROUP BY year, route_type
UNION ALL
SELECT 'county', year, route_type, count(*)::BIGINT, sum(fatalities)::BIGINT
FROM census WHERE county IN (SELECT county_id FROM city_boundary WHERE coordinates IS NOT NULL)
GROUP BY year, route_type""")

ENVELOPE_TOTALS_SQL = _q([sp.BOUNDARY_EDGES, sp.BOUNDARY_BOX], """
SELECT f.year, count(*)::BIGINT AS fatal_crashes, sum(f.fatals)::BIGINT AS fatalities
FROM fatal_accidents f, b_box b
WHERE f.longitud BETWEEN b.min_lon AND b.max_lon AND f.latitude BETWEEN b.min_lat AND b.max_lat
GROUP BY f.year""")

SOURCE_AGREEMENT_SQL = sp.with_ctes(*(CITY_SILVER + CITY_CENSUS[:1] + [
    "census_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM census)",
    sp.inside_points("census_pts", "census_in"),
    "city_census AS (SELECT c.* FROM census_pts c JOIN census_in i ON c.lon = i.lon AND c.lat = i.lat)",
    """y AS (
  SELECT yr.year::INTEGER AS year,
         (SELECT count(*) FROM city_silver WHERE fatalities > 0 AND crash_year = yr.year)::BIGINT AS regional_n,
         (SELECT count(*) FROM city_census WHERE year = yr.year)::BIGINT AS census_n
  FROM (SELECT unnest(range(2016, 2021)) AS year) yr
)"""])) + """
SELECT year, regional_n, census_n, regional_n = census_n AS equal FROM y
UNION ALL
SELECT NULL, sum(regional_n)::BIGINT, sum(census_n)::BIGINT, bool_and(regional_n = census_n) FROM y"""


def _metres(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Metres between two points, with the cosine of the first latitude."""
    return f"sqrt((111320.0 * cos(radians({lat})) * ({other_lon} - {lon})) ** 2 + (111320.0 * ({other_lat} - {lat})) ** 2)"


NATIONWIDE_RECALL_SQL = _q([sp.CENSUS.replace("census AS", "all_census AS").replace("SELECT st_case", "SELECT row_number() OVER () AS n, state, st_case")
                            .replace(" WHERE state = 47", ""), sp.STATE_EVENTS.replace(" WHERE state = 'TN'", ""),
                            f"""hits AS (
  SELECT DISTINCT c.n FROM all_census c JOIN state_events e ON e.start_ts::DATE = c.crash_date
  WHERE {_metres('c.latitude', 'c.longitude', 'e.lat', 'e.lon')} <= 250.0
)""", """per AS (
  SELECT state, county, count(*) AS crashes, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_n,
         count(h.n) AS matched_n
  FROM all_census c LEFT JOIN hits h ON h.n = c.n GROUP BY state, county
)"""], f"SELECT *, {sp.half_up_pct('located_n - matched_n', 'located_n')} AS pct_missing FROM per")

_CENSUS_PLACES = ["census_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM census)", sp.inside_points("census_pts", "census_in")]

CORROBORATE_FATAL_CRASHES_SQL = sp.with_ctes(*CITY_SILVER, sp.CENSUS, *_CENSUS_PLACES, """c AS (
  SELECT p.*, i.lon IS NOT NULL AS in_city FROM census_pts p LEFT JOIN census_in i ON i.lon = p.lon AND i.lat = p.lat
)""", """r AS (
  SELECT s.*, i.lon IS NOT NULL AS in_city FROM silver_pts s LEFT JOIN silver_in i ON i.lon = s.lon AND i.lat = s.lat WHERE s.fatalities > 0
)""") + f"""
SELECT 'regional' AS source, record_no AS crash_id, crash_year AS year, collision_date AS crash_date, fatalities AS deaths,
       (SELECT min({_metres('c.lat', 'c.lon', 'r.lat', 'r.lon')}) FROM c WHERE c.crash_date = r.collision_date) AS nearest_m
FROM r WHERE in_city AND crash_year BETWEEN 2016 AND 2020
UNION ALL
SELECT 'census', case_id::VARCHAR, year, crash_date, fatalities,
       (SELECT min({_metres('c.lat', 'c.lon', 'r.lat', 'r.lon')}) FROM r WHERE c.crash_date = r.collision_date)
FROM c WHERE in_city AND year BETWEEN 2016 AND 2020"""
