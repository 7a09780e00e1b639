"""Rule-list labels for street segments: maintaining agency and jurisdiction class.

Both are ordered ``when`` chains built from a rule list (first rule wins), so they stay
native expressions and can be applied to a segment table or to a snapped event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Agency labels of the snap classification, in rule order.
UNMATCHED = "Unmatched"
TDOT_INTERSTATE = "TDOT interstate"
TDOT_STATE_ROUTE = "TDOT state route"
CITY = "City"
OTHER = "Other / not accepted"
TDOT_COMBINED = "TDOT combined"

# Jurisdiction classes of the nearest-centerline comparison, in rule order.
JURISDICTION_CLASSES = ("interstate", "state", "city", "other")

# The combined class of state-maintained roads and its members.
TDOT_CLASSES = {"tdot": ("interstate", "state")}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def agency_label(route_stat: Column | str = "route_stat", accepted: Column | str = "accepted") -> Column:
    """Agency by the snap rules: null ``accepted`` is Unmatched; trimmed route status
    INTERSTATE, then STATE_HIGHWAY or US_HIGHWAY; upper-cased ``accepted`` YES is City."""
    route = F.trim(_c(route_stat))
    acc = _c(accepted)
    return (F.when(acc.isNull(), F.lit(UNMATCHED))
            .when(route == "INTERSTATE", F.lit(TDOT_INTERSTATE))
            .when(route.isin("STATE_HIGHWAY", "US_HIGHWAY"), F.lit(TDOT_STATE_ROUTE))
            .when(F.upper(acc) == "YES", F.lit(CITY))
            .otherwise(F.lit(OTHER)))


def jurisdiction_class(route_stat: Column | str = "route_stat", accepted: Column | str = "accepted") -> Column:
    """Class by exact comparisons, no trimming or case folding: interstate, state, city, other."""
    route = _c(route_stat)
    acc = _c(accepted)
    return (F.when(route == "INTERSTATE", F.lit("interstate"))
            .when(route.isin("STATE_HIGHWAY", "US_HIGHWAY"), F.lit("state"))
            .when(acc == "YES", F.lit("city"))
            .otherwise(F.lit("other")))


def recode(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Relabel the known values of ``col`` and pass every other value (and null) through."""
    return df.replace(mapping, subset=[col])
