"""Key sets and row selections: intersections, differences, id filters, duplicate members.

All of these are joins or aggregates that Spark partitions on the key, so a key holding
a large share of the rows is combined map-side (``distinct``, grouped counts) or split by
adaptive skew handling (semi and anti joins); no key's rows are gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def intersect_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values present in both frames."""
    return a.select(*keys).intersect(b.select(*keys))


def except_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values of ``a`` that ``b`` lacks."""
    return a.select(*keys).subtract(b.select(*keys))


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (points, years, ids)."""
    return df.select(*cols).distinct()


def filter_by_ids(df: DataFrame, ids: DataFrame, keys: list[str], keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is (``keep``) or is not in ``ids``: a semi or anti join.

    Note that an anti join keeps rows with a null key, which a semi join drops.
    """
    return df.join(ids.select(*keys), keys, "left_semi" if keep else "left_anti")


def duplicate_members(df: DataFrame, keys: list[str], out: str = "group_rows") -> DataFrame:
    """Every row of each key group larger than one, with the group's size in ``out``.

    The group sizes come from a partially aggregated count and are joined back, so a
    key shared by a third of the rows costs one combined row per task, not one task
    holding the whole group as a window over the key would. Null keys form one group.
    """
    renamed = [F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]
    sizes = (df.groupBy(*keys).agg(F.count("*").alias(out)).where(F.col(out) > 1)
             .select(*renamed, F.col(out)))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = c if cond is None else cond & c
    return df.join(sizes, cond, "inner").select(*df.columns, out)


def sort_rows(df: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` pairs with nulls last in either direction."""
    cols: list[Column] = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in order]
    return df.orderBy(*cols)
