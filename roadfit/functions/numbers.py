"""Numeric column expressions: lenient casts, flags and exact half-up rounding.

Percentages in reports are rounded half up. Rounding a double is not exact (1.005 is
stored below 1.005), so ratios of counts are rounded in integer arithmetic instead:
``round_half_up(100 * n / d, 1) == (2000 * n + d) div (2 * d) / 10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative whole numbers, computed in decimal(38,0)."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 100, digits: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``digits`` decimals, exactly; null if den is 0.

    Both arguments are non-negative whole numbers (counts or products of counts).
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    k = F.lit(2 * scale * 10 ** digits).cast("decimal(38,0)")
    units = int_div(n * k + d, d * F.lit(2).cast("decimal(38,0)"))
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        units.cast("double") / F.lit(float(10 ** digits)))


def pct(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """Percentage ``100 * num / den`` of two counts, half up, null when den is 0."""
    return ratio_half_up(num, den, 100, digits)


def round_half_up(x: Column | str, digits: int = 1) -> Column:
    """Half-up rounding of a double: ``floor(x * 10^d + 0.5) / 10^d``."""
    f = float(10 ** digits)
    return F.floor(_c(x) * F.lit(f) + F.lit(0.5)).cast("double") / F.lit(f)


def to_double(col: Column | str) -> Column:
    """Lenient double cast: junk and NaN give null."""
    d = _c(col).try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def to_int(col: Column | str) -> Column:
    """Lenient integer cast through double: '1.0' gives 1; junk, NaN and fractions give null."""
    d = to_double(col)
    return F.when(d == F.floor(d), d.try_cast("int")).otherwise(F.lit(None).cast("int"))


def count_or_zero(col: Column | str) -> Column:
    """A published count: blank is 0, junk is null, else the integer value."""
    c = _c(col)
    return F.when(F.trim(c) == F.lit(""), F.lit(0)).otherwise(to_int(c))


def flag_01(col: Column | str) -> Column:
    """A published 0/1 flag: '1.0' or '1' is 1, '0.0' or '0' or blank is 0, else null."""
    t = F.trim(_c(col))
    return (F.when(t.isin("1.0", "1"), F.lit(1))
            .when(t.isin("0.0", "0", ""), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def flag_set(col: Column | str) -> Column:
    """True when the trimmed text is '1.0' or '1'; blank, null or other text is false."""
    return F.coalesce(F.trim(_c(col)).isin("1.0", "1"), F.lit(False))


def true_text(col: Column | str) -> Column:
    """True exactly when the text is 'true' in any case; null is false."""
    return F.coalesce(F.lower(_c(col)) == F.lit("true"), F.lit(False))
