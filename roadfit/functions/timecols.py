"""Time column expressions: parse feed text, build dates from parts, epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text with a space or 'T' between date and time and an optional fraction
# of up to nine digits, e.g. '2019-04-22 17:50:03', '2019-04-22T17:50:03',
# '2017-06-18 23:05:39.000000000'.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wall_time(col: Column | str) -> Column:
    """Local wall time as ``timestamp_ntz``; text of any other shape gives null."""
    c = F.trim(_c(col))
    return F.when(c.rlike(WALL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(col: Column | str) -> Column:
    """'yyyy-MM-dd' text as a date; anything else gives null."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A date from its parts, null when they make no valid date (day 99, month 13)."""
    ts = F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def from_epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_millis(_c(col).cast("long")).cast("timestamp_ntz")


def date_parts(ts: Column | str) -> list[Column]:
    """Year, hour, full weekday name (``Wednesday``), calendar date and time of day of a
    timestamp, as columns named ``year``, ``hour``, ``weekday``, ``date`` and ``time_of_day``."""
    c = _c(ts)
    return [F.year(c).alias("year"), F.hour(c).alias("hour"), F.date_format(c, "EEEE").alias("weekday"),
            F.to_date(c).alias("date"), F.date_format(c, "HH:mm:ss").alias("time_of_day")]


def year_or_derived(year: Column | str, ts: Column | str) -> Column:
    """The published year when it is a number, else the year of the timestamp."""
    return F.coalesce(_c(year).try_cast("int"), F.year(_c(ts)))
