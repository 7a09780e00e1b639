"""DuckDB statements of the spatial-layer jobs, used to check them."""

from __future__ import annotations

from roadfit.plans import sql_parts as sp
from roadfit.plans.national_sql import agency_sql
from roadfit.plans.regional_sql import JCLASS


def _q(parts: list[str], select: str) -> str:
    return sp.with_ctes(*parts) + "\n" + select


CLASSIFY_AGENCY_SQL = f"SELECT objectid, {agency_sql('route_stat', 'accepted')} AS agency FROM street_segments"

CLASSIFY_JURISDICTION_SQL = f"SELECT objectid, {JCLASS} AS jclass FROM street_segments"

VALUE_PROFILE_SQL = """
WITH v AS (
  SELECT 'route_stat' AS column_name, route_stat AS value FROM street_segments
  UNION ALL SELECT 'accepted', accepted FROM street_segments
  UNION ALL SELECT 'class', class FROM street_segments
)
SELECT column_name, CASE WHEN value IS NULL THEN '<null>' WHEN trim(value) = '' THEN '<blank>' ELSE value END AS value,
       count(*)::BIGINT AS n
FROM v GROUP BY ALL"""

_X, _Y = sp.project_sql("v[1]", "v[2]")

PROJECT_TO_STATE_PLANE_SQL = _q([sp.LCC_CONSTANTS, """parts AS (
  SELECT objectid, unnest(coordinates) AS pv, generate_subscripts(coordinates, 1) - 1 AS part
  FROM street_segments WHERE coordinates IS NOT NULL
)""", """verts AS (SELECT objectid, part, unnest(pv) AS v, generate_subscripts(pv, 1) - 1 AS seq FROM parts)"""], f"""
SELECT objectid, part::INTEGER AS part, seq::INTEGER AS seq, v[1] AS lon, v[2] AS lat, {_X} AS x_ft, {_Y} AS y_ft
FROM verts, lcc k""")

# Boundary rings with their part and ring numbers (0-based).
_RINGS = ["""bp AS (
  SELECT objectid, unnest(coordinates) AS poly, generate_subscripts(coordinates, 1) - 1 AS part
  FROM city_boundary WHERE coordinates IS NOT NULL
)""", """br AS (SELECT objectid, part, unnest(poly) AS ring, generate_subscripts(poly, 1) - 1 AS ring_no FROM bp)"""]

_XA, _YA = sp.project_sql("ring[i][1]", "ring[i][2]")
_XB, _YB = sp.project_sql("ring[i + 1][1]", "ring[i + 1][2]")

_RING_MEASURES = _RINGS + [sp.LCC_CONSTANTS, f"""rm AS (
  SELECT objectid, part, ring_no,
         abs(sum({_XA} * {_YB} - {_XB} * {_YA}) / 2.0) AS area_ft,
         sum(sqrt(({_XB} - {_XA}) * ({_XB} - {_XA}) + ({_YB} - {_YA}) * ({_YB} - {_YA}))) AS len_ft
  FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM br), lcc k
  GROUP BY objectid, part, ring_no
)""", """pa AS (
  SELECT objectid, part, sum(CASE WHEN ring_no = 0 THEN area_ft ELSE -area_ft END) / 27878400.0 AS area_sq_mi
  FROM rm GROUP BY objectid, part
)"""]

POLYGON_AREA_SQL = _q(_RING_MEASURES, """
SELECT objectid, part::INTEGER AS part, area_sq_mi FROM pa
UNION ALL SELECT objectid, NULL, sum(area_sq_mi) FROM pa GROUP BY objectid
UNION ALL SELECT NULL, NULL, sum(area_sq_mi) FROM pa""")

_SX, _SY = sp.project_sql("p.part[i][1]", "p.part[i][2]")
_SX2, _SY2 = sp.project_sql("p.part[i + 1][1]", "p.part[i + 1][2]")

GEOMETRY_LENGTH_SQL = _q(_RING_MEASURES + ["""sp_ AS (
  SELECT unnest(coordinates) AS part FROM street_segments WHERE coordinates IS NOT NULL
)"""], f"""
SELECT 'boundary' AS layer, objectid, sum(len_ft) / 5280.0 AS miles FROM rm GROUP BY objectid
UNION ALL
SELECT 'streets', NULL, COALESCE(sum(sqrt(({_SX2} - {_SX}) * ({_SX2} - {_SX}) + ({_SY2} - {_SY}) * ({_SY2} - {_SY}))), 0)
                        / 5280.0
FROM (SELECT part, unnest(range(1, len(part))) AS i FROM sp_) p, lcc k""")

LAYER_PROFILE_SQL = """
SELECT 'boundary' AS layer, CASE WHEN coordinates IS NOT NULL THEN geometry_type END AS geometry_type,
       count(*)::BIGINT AS features, COALESCE(sum(len(coordinates)), 0)::BIGINT AS parts,
       COALESCE(sum(list_sum(list_transform(coordinates, lambda p: len(p) - 1))), 0)::BIGINT AS holes,
       COALESCE(sum(list_sum(list_transform(coordinates, lambda p: list_sum(list_transform(p, lambda r: len(r)))))), 0)::BIGINT
         AS vertices
FROM city_boundary GROUP BY 2
UNION ALL
SELECT 'streets', CASE WHEN coordinates IS NOT NULL THEN geometry_type END, count(*)::BIGINT,
       COALESCE(sum(len(coordinates)), 0)::BIGINT, 0::BIGINT,
       COALESCE(sum(list_sum(list_transform(coordinates, lambda p: len(p)))), 0)::BIGINT
FROM street_segments GROUP BY 2"""

LAYER_BOUNDS_SQL = _q([sp.BOUNDARY_EDGES, sp.BOUNDARY_BOX, """s_box AS (
  SELECT min(v[1]) AS min_lon, min(v[2]) AS min_lat, max(v[1]) AS max_lon, max(v[2]) AS max_lat
  FROM (SELECT unnest(pv) AS v FROM (SELECT unnest(coordinates) AS pv FROM street_segments
                                     WHERE coordinates IS NOT NULL))
)"""], """
SELECT 'boundary' AS layer, * FROM b_box
UNION ALL SELECT 'streets', * FROM s_box
UNION ALL SELECT 'boundary_pad_0.02', min_lon - 0.02, min_lat - 0.02, max_lon + 0.02, max_lat + 0.02 FROM b_box
UNION ALL SELECT 'boundary_pad_0.01', min_lon - 0.01, min_lat - 0.01, max_lon + 0.01, max_lat + 0.01 FROM b_box""")

READ_WKT_BOUNDARIES_SQL = _q(_RINGS, """
SELECT objectid, part::INTEGER AS part, ring_no::INTEGER AS ring, (generate_subscripts(ring, 1) - 1)::INTEGER AS seq,
       unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM br""")

READ_GEOJSON_SQL = """
SELECT objectid, name, class, route_stat, accepted,
       CASE WHEN coordinates IS NULL THEN NULL
            WHEN geometry_type = 'LineString' AND len(coordinates) = 1 THEN 'LineString'
            WHEN geometry_type IS NULL AND len(coordinates) = 1 THEN 'LineString'
            ELSE 'MultiLineString' END AS geometry_type, coordinates
FROM street_segments"""
