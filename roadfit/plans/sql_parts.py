"""DuckDB restatements of the shared study inputs, used to check the Spark jobs.

Each check query in ``roadfit.plans`` is one DuckDB SELECT over views named like the
input tables. These common-table-expression fragments restate the shared inputs by
brute force (cross joins against every edge, no bands or grids), so a check exercises
the Spark index logic independently. Spatial predicates are evaluated once per distinct
coordinate pair and joined back on the coordinates.
"""

from __future__ import annotations

# Conformed regional rows of both layers (the silver table), repeats kept.
SILVER = r"""
silver_raw AS (
  SELECT mstrrecnbr AS record_no, '2010_2019' AS source_layer,
         CASE WHEN regexp_full_match(trim(collisiond), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(trim(collisiond) AS DATE) END AS collision_date,
         latdecimal AS lat_text, longdecima AS lon_text, collisiond AS date_text,
         TRY_CAST(latdecimal AS DOUBLE) AS latitude, TRY_CAST(longdecima AS DOUBLE) AS longitude,
         CASE WHEN trim(nbrfatalit) = '' THEN 0
              WHEN TRY_CAST(nbrfatalit AS DOUBLE) = floor(TRY_CAST(nbrfatalit AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(nbrfatalit AS DOUBLE) AS INTEGER) END AS fatalities,
         CASE WHEN trim(nbrnonmoto) = '' THEN 0
              WHEN TRY_CAST(nbrnonmoto AS DOUBLE) = floor(TRY_CAST(nbrnonmoto AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(nbrnonmoto AS DOUBLE) AS INTEGER) END AS non_motorists,
         CASE WHEN TRY_CAST(year AS DOUBLE) = floor(TRY_CAST(year AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(year AS DOUBLE) AS INTEGER) END AS year_text_int,
         CASE WHEN trim(truck_c) IN ('1.0', '1') THEN 1 WHEN trim(truck_c) IN ('0.0', '0', '') THEN 0 END
           AS truck_involved,
         CAST(NULL AS INTEGER) AS serious_injuries, CAST(NULL AS INTEGER) AS pedestrian,
         CAST(NULL AS INTEGER) AS bicycle, CAST(NULL AS VARCHAR) AS crash_type,
         CAST(NULL AS VARCHAR) AS manner_of_collision, CAST(NULL AS VARCHAR) AS lighting,
         CAST(NULL AS VARCHAR) AS weather, CAST(NULL AS VARCHAR) AS first_harmful_event
  FROM regional_crash_2010s
  UNION ALL
  SELECT mstrrecnbr, '2020',
         CASE WHEN regexp_full_match(trim(collisiond), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(trim(collisiond) AS DATE) END,
         latdecimal, longdecima, collisiond,
         TRY_CAST(latdecimal AS DOUBLE), TRY_CAST(longdecima AS DOUBLE),
         CASE WHEN trim(nbrfatalit) = '' THEN 0
              WHEN TRY_CAST(nbrfatalit AS DOUBLE) = floor(TRY_CAST(nbrfatalit AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(nbrfatalit AS DOUBLE) AS INTEGER) END,
         CASE WHEN trim(nbrnonmoto) = '' THEN 0
              WHEN TRY_CAST(nbrnonmoto AS DOUBLE) = floor(TRY_CAST(nbrnonmoto AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(nbrnonmoto AS DOUBLE) AS INTEGER) END,
         CAST(NULL AS INTEGER),
         CAST(NULL AS INTEGER),
         CASE WHEN trim(si_c) IN ('1.0', '1') THEN 1 WHEN trim(si_c) IN ('0.0', '0', '') THEN 0 END,
         CASE WHEN trim(ped) IN ('1.0', '1') THEN 1 WHEN trim(ped) IN ('0.0', '0', '') THEN 0 END,
         CASE WHEN trim(bike) IN ('1.0', '1') THEN 1 WHEN trim(bike) IN ('0.0', '0', '') THEN 0 END,
         CASE WHEN trim(crash_type) = '' THEN NULL ELSE crash_type END, CASE WHEN trim(manner_of) = '' THEN NULL ELSE manner_of END,
         CASE WHEN trim(lighting_c) = '' THEN NULL ELSE lighting_c END,
         CASE WHEN trim(weather) = '' THEN NULL ELSE weather END,
         CASE WHEN trim(first_harm) = '' THEN NULL ELSE first_harm END
  FROM regional_crash_2020
),
silver_all AS (
  SELECT record_no, source_layer, collision_date, latitude, longitude, fatalities, non_motorists,
         CAST(COALESCE(year_text_int, year(collision_date)) AS INTEGER) AS crash_year,
         truck_involved, serious_injuries, pedestrian, bicycle, crash_type, manner_of_collision,
         lighting, weather, first_harmful_event,
         (trim(lat_text) <> '' AND trim(lon_text) <> '' AND trim(date_text) <> ''
          AND collision_date IS NOT NULL AND COALESCE(year_text_int, year(collision_date)) IS NOT NULL)
           AS usable
  FROM silver_raw
),
silver AS (
  SELECT * EXCLUDE (usable) FROM silver_all WHERE usable
)"""

# Boundary edges in degrees, one row per ring edge of every polygon part.
BOUNDARY_EDGES = r"""
b_parts AS (SELECT objectid, unnest(coordinates) AS poly FROM city_boundary WHERE coordinates IS NOT NULL),
b_rings AS (SELECT objectid, unnest(poly) AS ring FROM b_parts),
b_idx AS (SELECT objectid, ring, unnest(range(1, len(ring))) AS i FROM b_rings),
b_edges AS (
  SELECT objectid, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM b_idx
)"""


def containment(points_cte: str, name: str) -> str:
    """CTE ``name`` (lon, lat, objectid): distinct points of ``points_cte`` (columns lon, lat)
    strictly inside boundary feature ``objectid``, by brute-force ray crossing."""
    return f"""
{name}_pairs AS (
  SELECT p.lon, p.lat, e.objectid,
         sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                   AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END)
           AS crossings,
         bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                 AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM (SELECT DISTINCT lon, lat FROM {points_cte} WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  CROSS JOIN b_edges e
  GROUP BY ALL
),
{name} AS (SELECT lon, lat, objectid FROM {name}_pairs WHERE crossings % 2 = 1 AND NOT on_edge)"""


def inside_points(points_cte: str, name: str) -> str:
    """CTE ``name`` (lon, lat): distinct points strictly inside any boundary feature."""
    return containment(points_cte, f"{name}_by_feature") + f""",
{name} AS (SELECT DISTINCT lon, lat FROM {name}_by_feature)"""


# Study-state national rows with the parsed wall time.
STATE_EVENTS = r"""
state_events AS (
  SELECT *, start_lng AS lon, start_lat AS lat,
         CASE WHEN regexp_full_match(trim(start_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
              THEN TRY_CAST(trim(start_time) AS TIMESTAMP) END AS start_ts
  FROM crash_events WHERE state = 'TN'
)"""

# Boundary extent in degrees.
BOUNDARY_BOX = r"""
b_verts AS (SELECT unnest(ring) AS v FROM b_rings),
b_box AS (SELECT min(v[1]) AS min_lon, min(v[2]) AS min_lat, max(v[1]) AS max_lon, max(v[2]) AS max_lat
          FROM b_verts)"""

# EPSG:2274 projection constants computed from the zone's defining parameters.
LCC_CONSTANTS = r"""
lcc_p AS (
  SELECT 6378137.0::DOUBLE AS a, 1.0 / 298.257222101 AS f, radians(35.25) AS p1,
         radians(36.0 + 25.0 / 60.0) AS p2, radians(34.0 + 20.0 / 60.0) AS p0, radians(-86.0) AS l0
),
lcc_e AS (SELECT *, sqrt(2 * f - f * f) AS e FROM lcc_p),
lcc_mt AS (
  SELECT *,
    cos(p1) / sqrt(1 - (e * sin(p1)) ** 2) AS m1, cos(p2) / sqrt(1 - (e * sin(p2)) ** 2) AS m2,
    tan(pi() / 4 - p1 / 2) / ((1 - e * sin(p1)) / (1 + e * sin(p1))) ** (e / 2) AS t1,
    tan(pi() / 4 - p2 / 2) / ((1 - e * sin(p2)) / (1 + e * sin(p2))) ** (e / 2) AS t2,
    tan(pi() / 4 - p0 / 2) / ((1 - e * sin(p0)) / (1 + e * sin(p0))) ** (e / 2) AS t0
  FROM lcc_e
),
lcc_n AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM lcc_mt),
lcc AS (SELECT e, n, l0, a * (m1 / (n * t1 ** n)) AS af, a * (m1 / (n * t1 ** n)) * t0 ** n AS rho0,
               1200.0 / 3937.0 AS unit FROM lcc_n)"""


def project_sql(lon: str, lat: str) -> tuple[str, str]:
    """SQL expressions (x_ft, y_ft) for lon/lat columns; needs ``lcc`` joined in as ``k``."""
    t = (f"(tan(pi() / 4 - radians({lat}) / 2) / ((1.0 - sin(radians({lat})) * k.e) / "
         f"(1.0 + sin(radians({lat})) * k.e)) ** (k.e / 2))")
    rho = f"((({t}) ** k.n) * k.af)"
    theta = f"((radians({lon}) - k.l0) * k.n)"
    x = f"((sin({theta}) * {rho} + 600000.0) / k.unit)"
    y = f"((k.rho0 - cos({theta}) * {rho} + 0.0) / k.unit)"
    return x, y


def half_up_pct(num: str, den: str, digits: int = 1, scale: int = 100) -> str:
    """Exact half-up ``scale * num / den`` for counts; null when den is 0."""
    k = 2 * scale * 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(((CAST({num} AS HUGEINT) * {k} + ({den})) // (2 * CAST({den} AS HUGEINT))) AS DOUBLE)"
            f" / {float(10 ** digits)} END)")


def round_half_up_sql(x: str, digits: int = 1) -> str:
    f = float(10 ** digits)
    return f"(CAST(floor(({x}) * {f} + 0.5) AS DOUBLE) / {f})"


# Cleaned census rows of the study state.
CENSUS = r"""
census AS (
  SELECT st_case AS case_id, year, month, day, hour, minute, county, countyname AS county_name, city,
         cityname AS city_name,
         CASE WHEN latitude IN (77.7777, 88.8888, 99.9999) THEN NULL ELSE latitude END AS latitude,
         -abs(CASE WHEN longitud IN (777.7777, 888.8888, 999.9999) THEN NULL ELSE longitud END) AS longitude,
         fatals AS fatalities, routename AS route_type, tway_id AS roadway, func_sysname AS functional_system,
         harm_evname AS first_harmful_event, lgt_condname AS lighting, weathername AS weather,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS crash_date
  FROM fatal_accidents WHERE state = 47
)"""

# Street-key stopwords, as in roadfit.functions.text.STREET_STOPWORDS.
_STOP = ("['N', 'S', 'E', 'W', 'NORTH', 'SOUTH', 'EAST', 'WEST', 'RD', 'DR', 'LN', 'ST', 'AVE', 'BLVD', "
         "'CIR', 'CT', 'PIKE', 'WAY', 'PL', 'TRL', 'PKWY', 'HWY', 'THE']")


def street_key_sql(expr: str) -> str:
    return (f"array_to_string(list_filter(string_split(trim(regexp_replace(upper({expr}), '[^A-Z0-9]+', ' ', 'g')), ' '), "
            f"lambda w: w <> '' AND NOT list_contains({_STOP}, w)), ' ')")


def street_pieces_sql() -> str:
    """CTE ``s_pieces``: street pieces in state-plane feet with key and attributes (needs ``lcc``)."""
    x1, y1 = project_sql("lon1", "lat1")
    x2, y2 = project_sql("lon2", "lat2")
    return f"""
s_parts AS (
  SELECT objectid, name, class, route_no, route_stat, accepted, spdlimit, lanes, unnest(coordinates) AS part
  FROM street_segments WHERE coordinates IS NOT NULL
),
s_idx AS (
  SELECT *, unnest(CASE WHEN len(part) >= 2 THEN range(1, len(part)) ELSE [1] END) AS i FROM s_parts
),
s_deg AS (
  SELECT objectid, name, class, route_no, route_stat, accepted, spdlimit, lanes,
         part[i][1] AS lon1, part[i][2] AS lat1,
         part[CASE WHEN len(part) >= 2 THEN i + 1 ELSE i END][1] AS lon2,
         part[CASE WHEN len(part) >= 2 THEN i + 1 ELSE i END][2] AS lat2
  FROM s_idx
),
s_pieces AS (
  SELECT objectid, name, class, route_no, route_stat, accepted, spdlimit, lanes,
         {street_key_sql('name')} AS seg_key,
         {x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2
  FROM s_deg, lcc k
)"""


def piece_distance_sql(px: str, py: str) -> str:
    """Distance from (px, py) to the piece (x1, y1, x2, y2) of ``s_pieces`` aliased ``s``."""
    dx, dy = "(s.x2 - s.x1)", "(s.y2 - s.y1)"
    l2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"(CASE WHEN {l2} = 0 THEN 0.0 ELSE least(greatest((({px} - s.x1) * {dx} + ({py} - s.y1) * {dy}) / {l2}, "
         f"0.0), 1.0) END)")
    cx, cy = f"(s.x1 + {t} * {dx})", f"(s.y1 + {t} * {dy})"
    return f"sqrt(({px} - {cx}) * ({px} - {cx}) + ({py} - {cy}) * ({py} - {cy}))"


# Study-state events inside the boundary box padded by 0.02 degrees (needs b_box).
ENVELOPE_EVENTS = r"""
envelope_events AS (
  SELECT e.* FROM state_events e, b_box b
  WHERE e.lon BETWEEN b.min_lon - 0.02 AND b.max_lon + 0.02 AND e.lat BETWEEN b.min_lat - 0.02 AND b.max_lat + 0.02
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)
