"""Text column expressions: street keys, cleaning and column-name styles."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction, street-suffix and article words dropped from a street key, so that
# 'N Maple Rd' and 'MAPLE' snap to the same centerline name.
STREET_STOPWORDS = (
    "N", "S", "E", "W", "NORTH", "SOUTH", "EAST", "WEST",
    "RD", "DR", "LN", "ST", "AVE", "BLVD", "CIR", "CT", "PIKE", "WAY", "PL", "TRL", "PKWY", "HWY",
    "THE",
)


def street_key(col: Column | str, stopwords: tuple[str, ...] = STREET_STOPWORDS) -> Column:
    """Upper-case, turn runs outside A-Z0-9 into spaces, drop stopwords, rejoin in order.

    Repeated words stay (so this is not ``array_except``); a text of only stopwords
    gives ''; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(F.upper(c), "[^A-Z0-9]+", " ")
    words = F.split(F.trim(spaced), " ")
    stop = F.array(*[F.lit(w) for w in stopwords])
    kept = F.filter(words, lambda w: (w != F.lit("")) & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def strip_text(col: Column | str) -> Column:
    """Strip leading and trailing whitespace of every kind (``trim`` leaves tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold(col: Column | str) -> Column:
    """Stripped and upper-cased, for place-name comparisons."""
    return F.upper(strip_text(col))


def blank_to_null(col: Column | str) -> Column:
    """Empty-after-trim text becomes null; other values pass through unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def snake_name(name: str) -> str:
    """Column name in snake style: non-alphanumeric runs to '_', stripped, lower-case."""
    return re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_").lower()


def distinct_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """``names`` with the first free suffix ``_2``, ``_3`` and so on where one, regardless of
    case, is in ``taken`` or came before."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        free = next(n for n in (name if k == 1 else f"{name}_{k}" for k in itertools.count(1)) if n.lower() not in used)
        used.add(free.lower())
        out.append(free)
    return out


def upper_name(name: str) -> str:
    """Column name in upper style: byte-order mark dropped, trimmed, upper-case."""
    return name.replace("﻿", "").strip().upper()


def place_is(col: Column | str, value: str) -> Column:
    """A reported place label equal to ``value`` once stripped and case-folded; null is false."""
    return F.coalesce(fold(col) == F.lit(value.strip().upper()), F.lit(False))


def contains_text(col: Column | str, text: str, prefix: bool = False) -> Column:
    """Case-insensitive substring (or, with ``prefix``, leading) match; null is false."""
    up = F.upper(F.col(col) if isinstance(col, str) else col)
    hit = up.startswith(text.upper()) if prefix else up.contains(text.upper())
    return F.coalesce(hit, F.lit(False))
