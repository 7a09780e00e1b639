"""DuckDB statements of the regional-benchmark jobs, used to check them."""

from __future__ import annotations

from roadfit.plans import sql_parts as sp

_PX, _PY = sp.project_sql("p.lon", "p.lat")

SILVER_COLUMNS = ("record_no, source_layer, collision_date, latitude, longitude, fatalities, non_motorists, "
                  "crash_year, truck_involved, serious_injuries, pedestrian, bicycle, crash_type, "
                  "manner_of_collision, lighting, weather, first_harmful_event")

# Conformed rows strictly inside the boundary.
CITY_SILVER = [sp.SILVER, sp.BOUNDARY_EDGES,
               "silver_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM silver)",
               sp.inside_points("silver_pts", "silver_in"),
               """city_silver AS (SELECT s.* FROM silver_pts s JOIN silver_in i ON s.lon = i.lon AND s.lat = i.lat)"""]


def _q(parts: list[str], select: str) -> str:
    return sp.with_ctes(*parts) + "\n" + select


CONFORM_REGIONAL_SILVER_SQL = _q([sp.SILVER], f"SELECT {SILVER_COLUMNS} FROM silver")

RECONCILE_REGIONAL_COUNTS_SQL = _q([sp.SILVER], """
SELECT source_layer, count(*)::BIGINT AS raw_rows, count(*) FILTER (WHERE usable)::BIGINT AS silver_rows,
       (count(*) - count(*) FILTER (WHERE usable))::BIGINT AS dropped,
       min(crash_year) FILTER (WHERE usable)::INTEGER AS first_year,
       max(crash_year) FILTER (WHERE usable)::INTEGER AS last_year
FROM silver_all GROUP BY source_layer""")

UNION_DRIFTING_SQL = """
SELECT '2010_2019' AS layer, * FROM regional_crash_2010s
UNION ALL BY NAME
SELECT '2020' AS layer, * FROM regional_crash_2020"""

_FIELDS = ["record_no", "collision_date", "latitude", "longitude", "fatalities", "non_motorists", "crash_year",
           "truck_involved", "serious_injuries", "pedestrian", "bicycle", "crash_type", "manner_of_collision",
           "lighting", "weather", "first_harmful_event"]

_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, count({f}) FILTER (WHERE source_layer = '2010_2019')::BIGINT AS rows_2010_2019, "
    f"count({f}) FILTER (WHERE source_layer = '2020')::BIGINT AS rows_2020 FROM silver" for f in _FIELDS)

FIELD_AVAILABILITY_SQL = _q([sp.SILVER, f"fc AS ({_FIELD_ROWS})"], """
SELECT field, rows_2010_2019, rows_2020, rows_2010_2019 > 0 AND rows_2020 > 0 AS both_layers FROM fc""")

SHARED_FIELDS_SQL = _q([sp.SILVER, f"fc AS ({_FIELD_ROWS})", """p AS (
  SELECT field, rows_2010_2019 > 0 AS present_2010_2019, rows_2020 > 0 AS present_2020,
         rows_2010_2019 > 0 AND rows_2020 > 0 AS shared
  FROM fc WHERE field <> 'record_no'
)"""], """
SELECT field, present_2010_2019, present_2020, shared, NULL::BIGINT AS n_shared FROM p
UNION ALL
SELECT '*', NULL, NULL, NULL, count(*) FILTER (WHERE shared)::BIGINT FROM p""")

UNFLAGGED_SHARE_SQL = f"""
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE NOT (COALESCE(trim(fatal_c) IN ('1.0', '1'), false)
                                     OR COALESCE(trim(nonmotor_c) IN ('1.0', '1'), false)
                                     OR COALESCE(trim(truck_c) IN ('1.0', '1'), false))) AS unflagged
  FROM regional_crash_2010s
)
SELECT rows::BIGINT AS rows, unflagged::BIGINT AS unflagged, {sp.half_up_pct('unflagged', 'rows')} AS pct_unflagged FROM c"""

DUPLICATE_ROWS_SQL = """
SELECT fid, mstrrecnbr, count(*)::BIGINT AS copies, (count(*) - 1)::BIGINT AS surplus
FROM regional_crash_2010s GROUP BY ALL HAVING count(*) > 1"""

CROSS_LAYER_KEYS_SQL = """
WITH a AS (SELECT trim(mstrrecnbr) AS k, count(*) AS n, min(collisiond) AS d FROM regional_crash_2010s
           WHERE trim(mstrrecnbr) <> '' GROUP BY 1),
     b AS (SELECT trim(mstrrecnbr) AS k, count(*) AS n, min(collisiond) AS d FROM regional_crash_2020
           WHERE trim(mstrrecnbr) <> '' GROUP BY 1)
SELECT a.k AS record_no, a.n::BIGINT AS rows_2010_2019, b.n::BIGINT AS rows_2020, a.d AS date_2010_2019,
       b.d AS date_2020
FROM a JOIN b ON a.k = b.k"""

COLOCATED_EVENTS_SQL = _q([sp.SILVER, """g AS (
  SELECT collision_date, latitude, longitude, count(*) AS n, count(DISTINCT record_no) AS ids,
         count(record_no) AS ids_n, min(crash_year) AS crash_year
  FROM silver GROUP BY collision_date, latitude, longitude HAVING count(*) > 1
)"""], """
SELECT crash_year::INTEGER AS crash_year, count(*)::BIGINT AS groups, sum(n)::BIGINT AS rows_in_groups,
       count(*) FILTER (WHERE ids = n AND ids_n = n)::BIGINT AS groups_distinct_ids
FROM g GROUP BY crash_year""")

DISJOINT_PERIODS_SQL = _q([sp.SILVER], """
SELECT crash_year, count(*) FILTER (WHERE source_layer = '2010_2019')::BIGINT AS rows_2010_2019,
       count(*) FILTER (WHERE source_layer = '2020')::BIGINT AS rows_2020
FROM silver GROUP BY crash_year
HAVING count(*) FILTER (WHERE source_layer = '2010_2019') > 0 AND count(*) FILTER (WHERE source_layer = '2020') > 0""")

CONTAINS_JOIN_SQL = _q([sp.SILVER, sp.BOUNDARY_EDGES,
                        "silver_pts AS (SELECT *, longitude AS lon, latitude AS lat FROM silver)",
                        sp.containment("silver_pts", "by_feature")], """
SELECT f.objectid, s.crash_year, count(*)::BIGINT AS crashes
FROM silver_pts s JOIN by_feature f ON s.lon = f.lon AND s.lat = f.lat GROUP BY f.objectid, s.crash_year""")

HARM_TOTALS_SQL = _q(CITY_SILVER, """
SELECT crash_year, count(*)::BIGINT AS crashes, sum(fatalities)::BIGINT AS fatalities,
       sum(serious_injuries)::BIGINT AS serious_injuries, sum(non_motorists)::BIGINT AS non_motorists,
       sum(pedestrian)::BIGINT AS pedestrian
FROM city_silver GROUP BY crash_year""")

TOP_K_SHARE_SQL = _q(CITY_SILVER + ["""m AS (
  SELECT manner_of_collision, count(*)::BIGINT AS crashes FROM city_silver
  WHERE manner_of_collision IS NOT NULL GROUP BY 1
)"""], f"""
SELECT row_number() OVER (ORDER BY crashes DESC, manner_of_collision)::INTEGER AS rank, manner_of_collision, crashes,
       {sp.half_up_pct('crashes', '(SELECT sum(crashes) FROM m)')} AS pct
FROM m ORDER BY crashes DESC, manner_of_collision LIMIT 12""")

_MEASURES = ["fatalities", "non_motorists", "truck_involved", "serious_injuries", "pedestrian", "bicycle"]

MEASURE_INCIDENCE_SQL = _q(CITY_SILVER, " UNION ALL ".join(
    f"SELECT '{m}' AS measure, COALESCE(sum(COALESCE({m}, 0)), 0)::BIGINT AS total, "
    f"count(*) FILTER (WHERE {m} > 0)::BIGINT AS rows_above_0 FROM city_silver" for m in _MEASURES))

_NEAREST = CITY_SILVER + [sp.LCC_CONSTANTS, sp.street_pieces_sql(),
                          "win AS (SELECT * FROM city_silver WHERE crash_year BETWEEN 2016 AND 2020)",
                          "pts AS (SELECT DISTINCT lon, lat FROM win)",
                          f"""d AS (
  SELECT p.lon, p.lat, s.objectid, min({sp.piece_distance_sql(_PX, _PY)}) AS dist_ft
  FROM pts p CROSS JOIN lcc k CROSS JOIN s_pieces s GROUP BY p.lon, p.lat, s.objectid
)""",
                          """best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY round(dist_ft, 6), objectid) AS rn FROM d)
  WHERE rn = 1
)""",
                          """near AS (
  SELECT w.record_no, w.crash_year, b.objectid, b.dist_ft, g.route_stat, g.accepted
  FROM win w JOIN best b ON w.lon = b.lon AND w.lat = b.lat
  JOIN street_segments g ON g.objectid = b.objectid
)"""]

NEAREST_JOIN_SQL = _q(_NEAREST, "SELECT record_no, crash_year, objectid, dist_ft FROM near")

JCLASS = """CASE WHEN route_stat = 'INTERSTATE' THEN 'interstate'
     WHEN route_stat IN ('STATE_HIGHWAY', 'US_HIGHWAY') THEN 'state'
     WHEN accepted = 'YES' THEN 'city' ELSE 'other' END"""

JURISDICTION_SPLIT_SQL = _q(_NEAREST + [f"""c AS (
  SELECT j.jclass, COALESCE(n, 0)::BIGINT AS n
  FROM (SELECT unnest(['interstate', 'state', 'city', 'other']) AS jclass) j
  LEFT JOIN (SELECT {JCLASS} AS jclass, count(*) AS n FROM near GROUP BY 1) x ON x.jclass = j.jclass
)""", """rows_ AS (SELECT * FROM c UNION ALL SELECT 'tdot', sum(n)::BIGINT FROM c WHERE jclass IN ('interstate', 'state'))"""],
                            f"""
SELECT jclass, n, (SELECT sum(n) FROM c)::BIGINT AS total, {sp.half_up_pct('n', '(SELECT sum(n) FROM c)')} AS pct
FROM rows_""")

LAND_REGIONAL_PAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM feature_pages),
f AS (SELECT layer, unnest(json_extract(body::JSON, '$.features[*]')) AS feat FROM p)
SELECT layer, (feat->>'id')::BIGINT AS feature_id, feat->'properties'->>'MstrRecNbr' AS record_no,
       TRY_CAST(feat->'properties'->>'CollisionD' AS BIGINT) AS collision_ms,
       COALESCE(feat->'properties'->>'Year', feat->'properties'->>'year') AS year,
       feat->'properties'->>'NbrFatalit' AS fatalities_text, feat->'properties'->>'LatDecimal' AS lat_text,
       feat->'properties'->>'LongDecima' AS lon_text,
       CASE WHEN (feat->'geometry'->>'type') = 'Point' THEN (feat->'geometry'->'coordinates'->>0)::DOUBLE END AS point_lon,
       CASE WHEN (feat->'geometry'->>'type') = 'Point' THEN (feat->'geometry'->'coordinates'->>1)::DOUBLE END AS point_lat
FROM f"""

RANK_CITY_STREETS_SQL = _q(_NEAREST[:-1] + [f"""near AS (
  SELECT w.*, g.name FROM win w JOIN best b ON w.lon = b.lon AND w.lat = b.lat JOIN street_segments g ON g.objectid = b.objectid
  WHERE {JCLASS} = 'city'
)""", f"""lengths AS (
  SELECT name, sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) / 5280.0 AS miles FROM s_pieces WHERE {JCLASS} = 'city' GROUP BY name
)""", """per AS (
  SELECT name, count(*) AS crashes, sum(fatalities)::BIGINT AS fatalities, sum(serious_injuries)::BIGINT AS serious_injuries,
         sum(non_motorists)::BIGINT AS non_motorists FROM near GROUP BY name
)"""], """
SELECT row_number() OVER (ORDER BY crashes DESC, p.name ASC NULLS LAST)::INTEGER AS rank, p.name AS street, crashes, fatalities, serious_injuries,
       non_motorists, miles, CASE WHEN miles > 0 THEN crashes / miles END AS crashes_per_mile
FROM per p LEFT JOIN lengths l ON l.name IS NOT DISTINCT FROM p.name""")

AUDIT_LANDING_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) layer, page_no, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM feature_pages),
q AS (SELECT *, json_type(body, '$.features') IS NOT DISTINCT FROM 'ARRAY' AS good FROM p),
f AS (SELECT layer, trim(unnest(json_extract_string(body, '$.features[*].properties.MstrRecNbr'))) AS record_no FROM q WHERE good),
t AS (SELECT 'crashes_2010_2019' AS layer, trim(mstrrecnbr) AS record_no FROM regional_crash_2010s
      UNION ALL SELECT 'crashes_2020', trim(mstrrecnbr) FROM regional_crash_2020),
a AS (SELECT DISTINCT * FROM t WHERE record_no <> ''), b AS (SELECT DISTINCT * FROM f WHERE record_no <> '')
SELECT l.layer, (SELECT count(*) FROM q WHERE q.layer = l.layer) AS pages,
       (SELECT COALESCE(max(page_no) + 1 - count(DISTINCT page_no), 0) FROM q WHERE q.layer = l.layer)::BIGINT AS missing_pages,
       (SELECT count(*) FROM q WHERE q.layer = l.layer AND NOT good) AS bad_pages,
       NOT EXISTS (SELECT 1 FROM q WHERE q.layer = l.layer AND good
                   AND COALESCE(json_extract_string(body, '$.exceededTransferLimit'), 'false') = 'false') AS truncated,
       (SELECT COALESCE(sum(json_array_length(body, '$.features')), 0) FROM q WHERE q.layer = l.layer AND good)::BIGINT AS features,
       (SELECT count(*) FROM t WHERE t.layer = l.layer) AS table_rows,
       (SELECT count(*) FROM a WHERE a.layer = l.layer AND NOT EXISTS (SELECT 1 FROM b WHERE b = a)) AS missing_records,
       (SELECT count(*) FROM b WHERE b.layer = l.layer AND NOT EXISTS (SELECT 1 FROM a WHERE a = b)) AS extra_records
FROM (SELECT unnest(['crashes_2010_2019', 'crashes_2020']) AS layer) l"""
