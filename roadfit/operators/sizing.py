"""Size checks before broadcasting, and small driver-side facts remembered per session.

A side is broadcast only when a bounded count proves it small: ``limit(n + 1).count()``
stops every task after ``n + 1`` rows, so the check costs little even when the side
turns out large. Beyond the bound the plain DataFrame is returned and Spark plans a
shuffle join (with adaptive skew splitting) instead.

Jobs over the same layers ask the same small questions again and again (the extent of
the boundary, the row count of a street-cell index). ``remember`` keeps such answers
for the session, keyed by the semantic identity of the plan that produced them, so a
second job over the same input reuses the answer instead of running another Spark
job. The key includes the names, sizes and times of the files read, so a replaced layer is
asked again. Only bounded values (numbers, tuples, flags) are kept, never rows of data.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")

# Facts about more files than this are not remembered: listing them would cost more.
MAX_FILES = 64

# Default row bounds for the broadcast sides used by the spatial joins. Rows of the
# band and cell indexes hold arrays of edges, so their bound is lower.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_INDEX_ROWS = 200_000

_REMEMBERED: dict[tuple, list[tuple[DataFrame, object]]] = {}


def file_state(df: DataFrame, max_files: int | None = None) -> tuple | None:
    """Name, size and time of change of every file that ``df`` reads; None beyond ``max_files``."""
    names = sorted(df.inputFiles())
    if max_files is not None and len(names) > max_files:
        return None
    sc = df.sparkSession.sparkContext
    state = []
    for name in names:
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        state.append((name, status.getLen(), status.getModificationTime()))
    return tuple(state)


def remember(df: DataFrame, label: str, compute: Callable[[DataFrame], T]) -> T:
    """``compute(df)``, computed once per session for plans with the same meaning.

    Meant for small facts about small layers. A layer whose files have changed is computed again.
    """
    state = file_state(df, MAX_FILES)
    if state is None:
        return compute(df)
    key = (df.semanticHash(), label, state)
    for seen, value in _REMEMBERED.get(key, []):
        if seen.sparkSession is df.sparkSession and seen.sameSemantics(df):
            return value
    value = compute(df)
    _REMEMBERED.setdefault(key, []).append((df, value))
    return value


def forget() -> None:
    """Drop every remembered fact."""
    _REMEMBERED.clear()


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counting at most ``max_rows + 1``)."""
    return remember(df, f"at_most:{max_rows}", lambda d: d.limit(max_rows + 1).count() <= max_rows)


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven to have at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if at_most(df, max_rows) else df
