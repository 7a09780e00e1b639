"""Coordinate expressions: state-plane projection and planar and equirectangular distances.

Measurement happens in EPSG:2274 (Tennessee State Plane, US survey feet), a Lambert
conformal conic projection with two standard parallels on the GRS80 ellipsoid. The
projection constants are computed once here (Snyder, *Map Projections: A Working
Manual*, USGS PP 1395, chapter 15) and the per-row formula is an ordinary column
expression, so projection runs inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0
FEET_PER_MILE = 5280.0
SQ_FEET_PER_SQ_MILE = 27878400.0
METRES_PER_DEGREE = 111320.0


@dataclass(frozen=True)
class LambertConic:
    """A two-parallel Lambert conformal conic projection on an ellipsoid."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        a_f = self.a * big_f
        return n, a_f, a_f * t0 ** n

    def project(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Column expressions (x, y) in the projection's unit for lon/lat in degrees."""
        n, a_f, rho0 = self.constants
        e = self.e
        phi = F.radians(lat)
        s = F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - s * e) / (F.lit(1.0) + s * e), e / 2)
        rho = F.pow(t, n) * a_f
        theta = (F.radians(lon) - F.lit(math.radians(self.lon0))) * n
        x = (F.sin(theta) * rho + F.lit(self.false_easting_m)) / F.lit(self.unit_m)
        y = (F.lit(rho0) - F.cos(theta) * rho + F.lit(self.false_northing_m)) / F.lit(self.unit_m)
        return x, y


# EPSG:2274, NAD83 / Tennessee (ftUS): GRS80, standard parallels 35°15' and 36°25',
# origin 34°20' N 86° W, false easting 600,000 m, false northing 0, US survey feet.
TENNESSEE_FT = LambertConic(
    a=6378137.0, inv_f=298.257222101,
    lat1=35.25, lat2=36.0 + 25.0 / 60.0, lat0=34.0 + 20.0 / 60.0, lon0=-86.0,
    false_easting_m=600000.0, false_northing_m=0.0, unit_m=US_SURVEY_FOOT_M,
)


def to_state_plane(lon: Column | str, lat: Column | str, crs: LambertConic = TENNESSEE_FT) -> tuple[Column, Column]:
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return crs.project(lon_c, lat_c)


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance from a point to a segment (a zero-length segment is its vertex)."""
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t_raw = ((px - x1) * dx + (py - y1) * dy) / len2
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(F.least(F.greatest(t_raw, F.lit(0.0)), F.lit(1.0)))
    cx = x1 + t * dx
    cy = y1 + t * dy
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))


def equirect_distance_m(lon: Column, lat: Column, ref_lon: Column, ref_lat: Column) -> Column:
    """Equirectangular metres, 111,320 m per degree, scaled by the cosine of ``ref_lat``."""
    dx = F.lit(METRES_PER_DEGREE) * F.cos(F.radians(ref_lat)) * (lon - ref_lon)
    dy = F.lit(METRES_PER_DEGREE) * (lat - ref_lat)
    return F.sqrt(dx * dx + dy * dy)
