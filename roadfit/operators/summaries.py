"""Aggregations and rankings over event tables.

All of these are ordinary grouped aggregates (partially aggregated before the shuffle),
so a hot group costs no more than a cold one. Rankings are applied to aggregated rows
only, and the exact median never sorts or collects the whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfit.functions.numbers import pct


def count_by(df: DataFrame, keys: list[str], out: str = "n") -> DataFrame:
    """Rows per key combination; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count("*").alias(out))


def share_of_total(counts: DataFrame, n: str = "n", out: str = "pct", total: str | None = "total",
                   exclude: Column | None = None) -> DataFrame:
    """Add the count's half-up percentage of the sum of all counts (and the total).

    ``counts`` are aggregated rows of a bounded label set (classes, agencies, years), so
    the total is a window over those few rows: the plan stays linear and the input is
    read once. Rows matching ``exclude`` (combined labels) are left out of the total.
    """
    part = F.col(n) if exclude is None else F.when(~exclude, F.col(n))
    tot = F.coalesce(F.sum(part).over(Window.partitionBy()), F.lit(0)).cast("long")
    with_tot = counts.withColumn("__total", tot)
    cols = list(counts.columns) + ([F.col("__total").alias(total)] if total else [])
    return with_tot.select(*cols, pct(F.col(n), F.col("__total")).alias(out))


def labels_with_combined(key: Column, combined: dict[str, tuple[str, ...]]) -> Column:
    """The row's own label followed by every combined label whose members include it.

    Exploding this before a grouped count yields the combined rows (for example the two
    state agencies together) in the same pass as the plain ones.
    """
    extra = [F.when(key.isin(*members), F.lit(name)) for name, members in combined.items()]
    return F.concat(F.array(key), F.filter(F.array(*extra), lambda v: v.isNotNull()))


def top_k(counts: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` aggregated rows by ``order`` with a 1-based ``rank``."""
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per(counts: DataFrame, part: str, limits: dict[str, int], order: list[Column],
              rank: str = "rank") -> DataFrame:
    """Per value of ``part``, the first ``limits[value]`` rows by ``order``, ranked from 1."""
    ranked = counts.withColumn(rank, F.row_number().over(Window.partitionBy(part).orderBy(*order)).cast("int"))
    cond = None
    for value, k in limits.items():
        c = (F.col(part) == value) & (F.col(rank) <= k)
        cond = c if cond is None else cond | c
    return ranked.where(cond)


def zero_filled(spine: DataFrame, counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Every key of ``spine`` with its count, 0 when absent."""
    return spine.join(counts, key, "left").select(
        *[c for c in spine.columns], F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n))


def exact_quantile(values: DataFrame, col: str, q: float, accuracy: int = 10000,
                   max_ranked: int = 1_000_000) -> float | None:
    """The exact ``q`` quantile (the value of 1-based rank ceil(q*n), or for q = 0.5 with
    even n the mean of the two middle values), computed without sorting the column.

    An approximate quantile sketch brackets the target ranks. While the bracket holds
    more than ``max_ranked`` values, a sketch of the bracket alone narrows it further, so
    only a bounded number of values is ever ranked exactly, in one small final step.
    """
    vals = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if not n:
        return None
    if q == 0.5:
        ranks = sorted({(n + 1) // 2, n // 2 + 1})
    else:
        ranks = [max(1, -(-int(round(q * n * 1e9)) // int(1e9)))]
    below, band, band_n = 0, vals, n
    eps = 1.0 / accuracy
    while band_n > max_ranked:
        # Ranks of the targets inside the current bracket, as fractions of it.
        lo_q = max(0.0, (ranks[0] - below) / band_n - 2 * eps)
        hi_q = min(1.0, (ranks[-1] - below) / band_n + 2 * eps)
        lo, hi = band.agg(F.percentile_approx("v", [lo_q, hi_q], accuracy).alias("b")).first()["b"]
        counts = band.agg(F.count_if(F.col("v") < lo).alias("under"),
                          F.count_if((F.col("v") >= lo) & (F.col("v") <= hi)).alias("inside")).first()
        if not all(below + counts["under"] < r <= below + counts["under"] + counts["inside"] for r in ranks) \
                or counts["inside"] >= band_n:
            if eps >= 0.25:
                break
            eps *= 4
            continue
        if lo == hi:
            return float(lo)   # every target rank falls on one repeated value
        below += counts["under"]
        band = band.where((F.col("v") >= lo) & (F.col("v") <= hi))
        band_n = counts["inside"]
    picked = (band.withColumn("r", F.row_number().over(Window.orderBy("v")) + F.lit(below))
              .where(F.col("r").isin(ranks)).agg(F.avg("v").alias("m")).first())
    return picked["m"]
