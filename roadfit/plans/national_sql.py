"""DuckDB statements of the national-feed jobs, used to check them.

Each constant is one SELECT over views named like the input tables. Spatial steps are
brute force over every boundary edge and street piece (see ``sql_parts``).
"""

from __future__ import annotations

from roadfit.plans import sql_parts as sp

_AGENCY = """CASE WHEN {a} IS NULL THEN 'Unmatched'
     WHEN trim({r}) = 'INTERSTATE' THEN 'TDOT interstate'
     WHEN trim({r}) IN ('STATE_HIGHWAY', 'US_HIGHWAY') THEN 'TDOT state route'
     WHEN upper({a}) = 'YES' THEN 'City' ELSE 'Other / not accepted' END"""


def agency_sql(route_stat: str, accepted: str) -> str:
    return _AGENCY.format(r=route_stat, a=accepted)


_PX, _PY = sp.project_sql("p.lon", "p.lat")

# Study-state events strictly inside the boundary, with the parsed time.
CITY_EVENTS = [sp.BOUNDARY_EDGES, sp.STATE_EVENTS, sp.inside_points("state_events", "events_in"),
               """city_events AS (SELECT e.* FROM state_events e JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat)"""]

# The classified study events: envelope scope, in_city, name-aware snap within 100 ft, agency.
CLASSIFIED = [sp.BOUNDARY_EDGES, sp.BOUNDARY_BOX, sp.STATE_EVENTS, sp.ENVELOPE_EVENTS, sp.LCC_CONSTANTS,
              sp.street_pieces_sql(),
              sp.inside_points("envelope_events", "scoped_in"),
              f"""snap_pts AS (
  SELECT DISTINCT lon, lat, {sp.street_key_sql('street')} AS pkey FROM envelope_events
)""",
              f"""snap_cand AS (
  SELECT p.lon, p.lat, p.pkey, s.objectid, min({sp.piece_distance_sql(_PX, _PY)}) AS dist
  FROM snap_pts p CROSS JOIN lcc k CROSS JOIN s_pieces s
  GROUP BY p.lon, p.lat, p.pkey, s.objectid
)""",
              """snap_best AS (
  SELECT c.lon, c.lat, c.pkey, c.objectid, c.dist,
         COALESCE(c.pkey <> '' AND a.seg_key = c.pkey, false) AS name_match,
         row_number() OVER (PARTITION BY c.lon, c.lat, c.pkey
                            ORDER BY CASE WHEN c.pkey <> '' AND a.seg_key = c.pkey THEN 0 ELSE 1 END,
                                     round(c.dist, 6), c.objectid) AS rn
  FROM snap_cand c JOIN (SELECT DISTINCT objectid, seg_key FROM s_pieces) a ON a.objectid = c.objectid
  WHERE c.dist <= 100.0
)""",
              f"""classified AS (
  SELECT e.event_id, e.severity, e.start_time, e.start_lat, e.start_lng, e.street, e.city, e.county, e.zipcode,
         e.sunrise_sunset, e.weather_condition, e.junction, e.crossing, e.traffic_signal, e.stop,
         (i.lon IS NOT NULL) AS in_city,
         {agency_sql('g.route_stat', 'g.accepted')} AS agency,
         g.name AS seg_name, g.class AS seg_class, g.route_no, g.route_stat, g.accepted, g.spdlimit, g.lanes,
         b.dist AS dist_ft, b.name_match, e.start_ts
  FROM envelope_events e
  LEFT JOIN scoped_in i ON e.lon = i.lon AND e.lat = i.lat
  LEFT JOIN snap_best b ON b.rn = 1 AND e.lon = b.lon AND e.lat = b.lat
       AND {sp.street_key_sql('e.street')} IS NOT DISTINCT FROM b.pkey
  LEFT JOIN (SELECT DISTINCT objectid, name, class, route_no, route_stat, accepted, spdlimit, lanes FROM street_segments) g
       ON g.objectid = b.objectid
)""",
              "in_city AS (SELECT * FROM classified WHERE in_city)"]


def _q(parts: list[str], select: str) -> str:
    return sp.with_ctes(*parts) + "\n" + select


CLASSIFY_STUDY_EVENTS_SQL = _q(CLASSIFIED, """SELECT * EXCLUDE (start_ts) FROM classified""")

TAG_WITHIN_SQL = _q([sp.BOUNDARY_EDGES, sp.STATE_EVENTS, sp.inside_points("state_events", "events_in")], """
SELECT e.event_id, e.start_lng, e.start_lat,
       CASE WHEN e.lon IS NULL OR e.lat IS NULL THEN NULL ELSE i.lon IS NOT NULL END AS in_city
FROM state_events e LEFT JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat""")

DISTANCE_JOIN_SQL = _q([sp.BOUNDARY_EDGES, sp.BOUNDARY_BOX, sp.STATE_EVENTS, sp.ENVELOPE_EVENTS, sp.LCC_CONSTANTS,
                        sp.street_pieces_sql(),
                        "pts AS (SELECT DISTINCT lon, lat FROM envelope_events)",
                        f"""pairs AS (
  SELECT p.lon, p.lat, s.objectid, min({sp.piece_distance_sql(_PX, _PY)}) AS dist_ft
  FROM pts p CROSS JOIN lcc k CROSS JOIN s_pieces s GROUP BY p.lon, p.lat, s.objectid
)"""], """
SELECT e.event_id, p.objectid, p.dist_ft
FROM envelope_events e JOIN pairs p ON e.lon = p.lon AND e.lat = p.lat
WHERE p.dist_ft <= 100.0""")

SNAP_REASSIGNMENT_SQL = _q(CITY_EVENTS + [sp.LCC_CONSTANTS, sp.street_pieces_sql(),
                                          f"pts AS (SELECT DISTINCT lon, lat, {sp.street_key_sql('street')} AS pkey "
                                          "FROM city_events)",
                                          f"""cand AS (
  SELECT p.lon, p.lat, p.pkey, s.objectid, min({sp.piece_distance_sql(_PX, _PY)}) AS dist,
         any_value(s.seg_key) AS seg_key, any_value(s.route_stat) AS route_stat
  FROM pts p CROSS JOIN lcc k CROSS JOIN s_pieces s GROUP BY p.lon, p.lat, p.pkey, s.objectid
  HAVING min({sp.piece_distance_sql(_PX, _PY)}) <= 100.0
)""",
                                          """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lon, lat, pkey ORDER BY round(dist, 6), objectid) AS r_before,
            row_number() OVER (PARTITION BY lon, lat, pkey ORDER BY
              CASE WHEN pkey <> '' AND seg_key = pkey THEN 0 ELSE 1 END, round(dist, 6), objectid) AS r_after
  FROM cand
)""",
                                          """moved AS (
  SELECT b.lon, b.lat, b.pkey, b.objectid AS before_objectid, a.objectid AS after_objectid,
         a.route_stat AS after_route_stat
  FROM ranked b JOIN ranked a ON a.lon = b.lon AND a.lat = b.lat AND a.pkey IS NOT DISTINCT FROM b.pkey
  WHERE b.r_before = 1 AND a.r_after = 1 AND b.route_stat = 'INTERSTATE'
    AND NOT COALESCE(a.route_stat = 'INTERSTATE', false)
)"""], f"""
SELECT e.event_id, m.before_objectid, m.after_objectid, m.after_route_stat
FROM city_events e JOIN moved m ON e.lon = m.lon AND e.lat = m.lat
  AND {sp.street_key_sql('e.street')} IS NOT DISTINCT FROM m.pkey""")

SNAP_SENSITIVITY_SQL = _q(CLASSIFIED[:9] + ["radii AS (SELECT unnest([50.0, 100.0, 200.0]) AS r)", """ranked AS (
  SELECT q.r, c.lon, c.lat, c.pkey, c.objectid,
         row_number() OVER (PARTITION BY q.r, c.lon, c.lat, c.pkey
                            ORDER BY CASE WHEN c.pkey <> '' AND a.seg_key = c.pkey THEN 0 ELSE 1 END,
                                     round(c.dist, 6), c.objectid) AS rn
  FROM snap_cand c JOIN (SELECT DISTINCT objectid, seg_key FROM s_pieces) a ON a.objectid = c.objectid
  JOIN radii q ON c.dist <= q.r
)""", "best AS (SELECT r, lon, lat, pkey, objectid FROM ranked WHERE rn = 1)",
    f"ev AS (SELECT lon, lat, {sp.street_key_sql('street')} AS pkey FROM envelope_events)", """per AS (
  SELECT q.r, b.objectid AS pick, z.objectid AS base_pick
  FROM ev e CROSS JOIN radii q
  LEFT JOIN best b ON b.r = q.r AND b.lon = e.lon AND b.lat = e.lat AND b.pkey IS NOT DISTINCT FROM e.pkey
  LEFT JOIN best z ON z.r = 100.0 AND z.lon = e.lon AND z.lat = e.lat AND z.pkey IS NOT DISTINCT FROM e.pkey
)"""], f"""
SELECT r::DOUBLE AS radius_ft, count(*)::BIGINT AS events_n, count(pick)::BIGINT AS snapped_n,
       (count(*) FILTER (WHERE pick IS DISTINCT FROM base_pick))::BIGINT AS changed_n,
       {sp.half_up_pct('count(*) FILTER (WHERE pick IS DISTINCT FROM base_pick)', 'count(*)')} AS changed_pct
FROM per GROUP BY r""")

DUPLICATE_IMPACT_SQL = _q(CLASSIFIED + [sp.SILVER, "silver_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM silver)",
                                        sp.inside_points("silver_pts", "silver_in"), """bench AS (
  SELECT count(*) AS bench_n FROM silver_pts s JOIN silver_in i ON s.lon = i.lon AND s.lat = i.lat
  WHERE s.crash_year BETWEEN 2016 AND 2020
)""", "c_with AS (SELECT * FROM classified WHERE in_city)",
    "c_without AS (SELECT DISTINCT * FROM c_with)", f"""figs AS (
  SELECT 'with' AS version, 'in_city_events' AS figure, count(*)::DOUBLE AS value FROM c_with
  UNION ALL SELECT 'without', 'in_city_events', count(*)::DOUBLE FROM c_without
  UNION ALL SELECT 'with', 'coverage_pct', {sp.half_up_pct("(SELECT count(*) FROM c_with WHERE year(start_ts) BETWEEN 2016 AND 2020)", "(SELECT bench_n FROM bench)")}
  UNION ALL SELECT 'without', 'coverage_pct', {sp.half_up_pct("(SELECT count(*) FROM c_without WHERE year(start_ts) BETWEEN 2016 AND 2020)", "(SELECT bench_n FROM bench)")}
  UNION ALL SELECT 'with', 'agency_share_pct:' || agency, {sp.half_up_pct("count(*)", "(SELECT count(*) FROM c_with)")} FROM c_with GROUP BY agency
  UNION ALL SELECT 'without', 'agency_share_pct:' || agency, {sp.half_up_pct("count(*)", "(SELECT count(*) FROM c_without)")} FROM c_without GROUP BY agency
)"""], """
SELECT figure, max(value) FILTER (WHERE version = 'with') AS with_repeats,
       max(value) FILTER (WHERE version = 'without') AS without_repeats
FROM figs GROUP BY figure""")

JOIN_FANOUT_SQL = _q(CLASSIFIED, """
SELECT (SELECT count(*) FROM envelope_events) AS input_rows, (SELECT count(*) FROM classified) AS output_rows,
       (SELECT count(DISTINCT event_id) FROM envelope_events) AS distinct_ids,
       (SELECT count(*) FROM envelope_events) = (SELECT count(*) FROM classified) AS one_per_event""")

STREET_KEY_SQL = f"""
SELECT street, {sp.street_key_sql('street')} AS street_key, count(*) AS rows
FROM crash_events WHERE state = 'TN' AND street IS NOT NULL GROUP BY street"""

AGENCY_BURDEN_SQL = _q(CLASSIFIED + ["""counts AS (SELECT agency, count(*) AS n FROM in_city GROUP BY agency)""",
                                     """rows_ AS (
  SELECT agency, n FROM counts
  UNION ALL SELECT 'TDOT combined', COALESCE(sum(n), 0) FROM counts
            WHERE agency IN ('TDOT interstate', 'TDOT state route')
)"""], f"""
SELECT agency, n::BIGINT AS n, (SELECT COALESCE(sum(n), 0) FROM counts)::BIGINT AS total,
       {sp.half_up_pct('n', '(SELECT COALESCE(sum(n), 0) FROM counts)')} AS pct
FROM rows_""")

SEVERITY_SUMMARY_SQL = _q(CLASSIFIED + ["""per AS (
  SELECT agency, count(*) AS crashes, count(*) FILTER (WHERE severity >= 3) AS serious,
         sum(severity) AS sev_sum, count(severity) AS sev_n
  FROM in_city GROUP BY agency
)"""], f"""
SELECT agency, crashes, serious, {sp.half_up_pct('sev_sum', 'sev_n', 2, 1)} AS mean_severity,
       {sp.half_up_pct('crashes', '(SELECT sum(crashes) FROM per)')} AS share_pct,
       {sp.half_up_pct('serious', 'crashes')} AS serious_rate_pct
FROM per""")

HOURLY_PROFILE_SQL = _q(CITY_EVENTS, """
SELECT h.hour::INTEGER AS hour, COALESCE(c.n, 0)::BIGINT AS crashes
FROM (SELECT unnest(range(0, 24)) AS hour) h
LEFT JOIN (SELECT hour(start_ts) AS hour, count(*) AS n FROM city_events WHERE start_ts IS NOT NULL GROUP BY 1) c
  ON c.hour = h.hour""")

PEAK_SHARES_SQL = _q(CLASSIFIED + ["""tdot AS (SELECT * FROM in_city WHERE agency IN ('TDOT interstate', 'TDOT state route'))""",
                                   """w AS (
  SELECT 'am' AS "window", count(*) FILTER (WHERE hour(start_ts) BETWEEN 6 AND 9) AS n, count(*) AS total FROM tdot
  UNION ALL
  SELECT 'pm', count(*) FILTER (WHERE hour(start_ts) BETWEEN 15 AND 18), count(*) FROM tdot
)"""], f"""
SELECT "window", n::BIGINT AS n, total::BIGINT AS total, {sp.half_up_pct('n', 'total')} AS pct FROM w""")

GROWTH_RATIO_SQL = _q(CITY_EVENTS, f"""
SELECT n_2016, n_2022, {sp.half_up_pct('n_2022', 'greatest(n_2016, 1)', 1, 1)} AS ratio
FROM (SELECT count(*) FILTER (WHERE year(start_ts) = 2016)::BIGINT AS n_2016,
             count(*) FILTER (WHERE year(start_ts) = 2022)::BIGINT AS n_2022 FROM city_events)""")

SPAN_BY_SQL = r"""
WITH t AS (
  SELECT source, CASE WHEN regexp_full_match(trim(start_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                      THEN TRY_CAST(trim(start_time) AS TIMESTAMP) END AS ts
  FROM crash_events
)
SELECT source, count(*)::BIGINT AS rows, min(year(ts))::INTEGER AS first_year, max(year(ts))::INTEGER AS last_year
FROM t GROUP BY source"""

DRILLDOWN_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) AS a, count(*) FILTER (WHERE state = 'TN') AS b,
         count(*) FILTER (WHERE state = 'TN' AND county = 'Tallow') AS c,
         count(*) FILTER (WHERE state = 'TN' AND county = 'Tallow' AND city = 'Kessridge') AS d
  FROM crash_events
)
SELECT 1 AS step, 'all' AS label, a::BIGINT AS rows FROM c UNION ALL
SELECT 2, 'state', b::BIGINT FROM c UNION ALL
SELECT 3, 'county', c::BIGINT FROM c UNION ALL
SELECT 4, 'city', d::BIGINT FROM c"""

TOP_K_BY_COUNT_SQL = _q(CITY_EVENTS, """
SELECT row_number() OVER (ORDER BY crashes DESC, weather_condition ASC NULLS LAST)::INTEGER AS rank,
       weather_condition, crashes
FROM (SELECT weather_condition, count(*)::BIGINT AS crashes FROM city_events GROUP BY weather_condition)
ORDER BY crashes DESC, weather_condition ASC NULLS LAST LIMIT 8""")

DISTINCT_COUNT_SQL = _q(CLASSIFIED, """
SELECT count(*)::BIGINT AS rows, count(DISTINCT event_id)::BIGINT AS distinct_events,
       count(DISTINCT seg_name)::BIGINT AS distinct_street_names,
       count(DISTINCT (start_lng, start_lat))::BIGINT AS distinct_points
FROM in_city""")

FLAG_COUNTS_SQL = _q(CLASSIFIED + ["""f AS (
  SELECT count(*) FILTER (WHERE lower(junction) = 'true') AS junction,
         count(*) FILTER (WHERE lower(crossing) = 'true') AS crossing,
         count(*) FILTER (WHERE lower(traffic_signal) = 'true') AS traffic_signal,
         count(*) FILTER (WHERE lower(stop) = 'true') AS stop,
         count(*) FILTER (WHERE seg_class = 'FREEWAY_EXPRESSWAY') AS freeway,
         count(*) FILTER (WHERE seg_class = 'ARTERIAL') AS arterial,
         count(*) FILTER (WHERE name_match) AS name_match,
         count(*) FILTER (WHERE dist_ft IS NULL) AS unsnapped
  FROM in_city
)"""], """
SELECT flag, n::BIGINT AS n FROM f UNPIVOT (n FOR flag IN (junction, crossing, traffic_signal, stop, freeway,
                                                         arterial, name_match, unsnapped))""")

CLASS_SHARE_SQL = _q(CLASSIFIED + ["counts AS (SELECT seg_class, count(*) AS n FROM in_city GROUP BY seg_class)"], f"""
SELECT seg_class, n::BIGINT AS n, {sp.half_up_pct('n', '(SELECT sum(n) FROM counts)')} AS pct FROM counts""")

AGENCY_ROAD_RANKING_SQL = _q(CLASSIFIED + ["""k AS (
  SELECT CASE WHEN agency IN ('TDOT interstate', 'TDOT state route') THEN 'tdot'
              WHEN agency = 'City' THEN 'city' END AS kind, seg_name, severity
  FROM in_city
)""", """g AS (
  SELECT kind, seg_name, count(*)::BIGINT AS crashes, count(*) FILTER (WHERE severity >= 3)::BIGINT AS serious
  FROM k WHERE kind IS NOT NULL GROUP BY kind, seg_name
)""", """r AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY crashes DESC, seg_name ASC NULLS LAST)::INTEGER AS rank
  FROM g
)"""], """
SELECT kind, rank, seg_name, crashes, serious FROM r
WHERE (kind = 'tdot' AND rank <= 12) OR (kind = 'city' AND rank <= 10)""")

SNAP_DISTANCE_SUMMARY_SQL = _q(CLASSIFIED, """
SELECT count(dist_ft)::BIGINT AS n, median(dist_ft) AS median_ft, avg(dist_ft) AS mean_ft, max(dist_ft) AS max_ft
FROM classified""")

_FLAGS = CITY_EVENTS[:3] + ["""flags AS (
  SELECT e.street, e.county, e.city,
         COALESCE(upper(trim(e.county)) = 'TALLOW' AND upper(trim(e.city)) = 'KESSRIDGE', false) AS by_name,
         (i.lon IS NOT NULL) AS by_polygon
  FROM state_events e LEFT JOIN events_in i ON e.lon = i.lon AND e.lat = i.lat
)"""]

FILTER_ERROR_SQL = _q(_FLAGS + ["""c AS (
  SELECT count(*) FILTER (WHERE by_name) AS name_n, count(*) FILTER (WHERE by_polygon) AS polygon_n,
         count(*) FILTER (WHERE by_name AND by_polygon) AS agree_n,
         count(*) FILTER (WHERE by_name AND NOT by_polygon) AS wrong_n,
         count(*) FILTER (WHERE NOT by_name AND by_polygon) AS missed_n
  FROM flags
)"""], f"""
SELECT name_n::BIGINT AS name_n, polygon_n::BIGINT AS polygon_n, agree_n::BIGINT AS agree_n,
       wrong_n::BIGINT AS wrong_n, missed_n::BIGINT AS missed_n,
       {sp.half_up_pct('wrong_n', 'name_n')} AS wrong_pct, {sp.half_up_pct('wrong_n + missed_n', 'name_n')} AS error_pct
FROM c""")

FILTER_ERROR_BREAKDOWN_SQL = _q(_FLAGS + ["""g AS (
  SELECT 'wrong' AS kind, street AS label, count(*)::BIGINT AS n FROM flags WHERE by_name AND NOT by_polygon
  GROUP BY street
  UNION ALL
  SELECT 'missed', COALESCE(county, '(null)') || ' / ' || COALESCE(city, '(null)'), count(*)::BIGINT
  FROM flags WHERE NOT by_name AND by_polygon GROUP BY 2
)""", """r AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, label ASC NULLS LAST)::INTEGER AS rank FROM g
)"""], """SELECT kind, rank, label, n FROM r WHERE rank <= 8""")

EVENT_DENSITY_SQL = _q(CITY_EVENTS + [sp.LCC_CONSTANTS, f"""rings AS (
  SELECT objectid, poly, unnest(range(1, len(poly) + 1)) AS r FROM b_parts
)""", """ring_pts AS (SELECT objectid, poly, r, poly[r] AS ring FROM rings)""",
                                      f"""ring_area AS (
  SELECT objectid, poly, r,
         abs(sum({sp.project_sql('ring[i][1]', 'ring[i][2]')[0]} * {sp.project_sql('ring[i + 1][1]', 'ring[i + 1][2]')[1]}
                 - {sp.project_sql('ring[i + 1][1]', 'ring[i + 1][2]')[0]} * {sp.project_sql('ring[i][1]', 'ring[i][2]')[1]})
             / 2.0) AS a
  FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM ring_pts), lcc k
  GROUP BY objectid, poly, r
)"""], """
SELECT events, years, area_sq_mi,
       CASE WHEN years > 0 THEN events / years END AS per_year,
       CASE WHEN years > 0 THEN events / years / area_sq_mi END AS per_sq_mi_year
FROM (SELECT count(*)::BIGINT AS events, count(DISTINCT year(start_ts))::INTEGER AS years FROM city_events),
     (SELECT sum(CASE WHEN r = 1 THEN a ELSE -a END) / 27878400.0 AS area_sq_mi FROM ring_area)""")

DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*)::BIGINT AS rows, count(DISTINCT c)::BIGINT AS distinct_rows, count(DISTINCT c) = 1 AS identical
FROM (SELECT event_id, crash_events AS c FROM crash_events) GROUP BY event_id HAVING count(*) > 1"""

TOP_COUNTIES_CURATED_SQL = """
SELECT row_number() OVER (ORDER BY crashes DESC, county ASC NULLS LAST)::INTEGER AS rank, county, crashes
FROM (SELECT county, count(*)::BIGINT AS crashes FROM crash_events WHERE state = 'TN' GROUP BY county)
ORDER BY crashes DESC, county ASC NULLS LAST LIMIT 15"""

CURATE_NATIONAL_EVENTS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                 THEN TRY_CAST(trim(start_time) AS TIMESTAMP) END AS ts
  FROM crash_events
)
SELECT event_id, severity, ts AS start_time, start_lat, start_lng, street, city, county, state, zipcode,
       sunrise_sunset, weather_condition,
       COALESCE(lower(junction) = 'true', false) AS junction, COALESCE(lower(crossing) = 'true', false) AS crossing,
       COALESCE(lower(traffic_signal) = 'true', false) AS traffic_signal, COALESCE(lower(stop) = 'true', false) AS stop,
       year(ts)::INTEGER AS event_year
FROM t"""

GRANULARITY_PROFILE_SQL = _q([sp.SILVER, sp.STATE_EVENTS, """src AS (
  SELECT 'national' AS source, start_ts AS ts, start_lng AS x, start_lat AS y FROM state_events
  UNION ALL SELECT source_layer, collision_date::TIMESTAMP, longitude, latitude FROM silver
)"""], """
SELECT source, count(*)::BIGINT AS rows, count(DISTINCT strftime(ts, '%H:%M:%S.%f'))::BIGINT AS distinct_times,
       count(DISTINCT (x, y))::BIGINT AS distinct_points,
       count(DISTINCT strftime(ts, '%H:%M:%S.%f')) <= 1 AS date_only, count(DISTINCT (x, y)) < count(*) AS snapped
FROM src WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY source""")
