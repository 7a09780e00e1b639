"""Audits of keys, rows and granularity, and the expectation check.

Duplicate checks are grouped aggregates, partially aggregated map-side, so a key holding
a third of the table costs one combined row per task rather than one task holding the
group. Nulls in keys count as one value. Full rows are compared by a SHA-256 digest, so a
shuffle moves keys and digests and never whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(cols: list[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in cols])


def row_digest(df: DataFrame) -> Column:
    """A digest that is equal for rows that are equal in every column, nulls included.

    Adding 0.0 makes the two zeros of a float column equal, as grouping does.
    """
    cols = [(F.col(f"`{c}`") + F.lit(0.0) if t in ("double", "float") else F.col(f"`{c}`")).alias(c) for c, t in df.dtypes]
    text = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(text, 256))


def key_profile(df: DataFrame, keys: list[str], source: str) -> DataFrame:
    """Long rows ``(source, check, value)``: rows, distinct_keys, surplus_keys, surplus_rows.

    Nulls in keys count as one value; full rows compare nulls as equal.
    """
    versions = df.select(_key(keys).alias("k"), row_digest(df).alias("d")).groupBy("k", "d").agg(F.count("*").alias("n"))
    per_key = versions.groupBy("k").agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
    one = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("distinct_keys"),
                      F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"))
    checks = [("rows", F.col("rows")), ("distinct_keys", F.col("distinct_keys")),
              ("surplus_keys", F.col("rows") - F.col("distinct_keys")),
              ("surplus_rows", F.col("rows") - F.col("distinct_rows"))]
    return _long(one, source, checks)


def _long(one: DataFrame, source: str, checks: list[tuple[str, Column]]) -> DataFrame:
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(name).alias("check"), value.cast("long").alias("value"))
        for name, value in checks])).alias("c"))
    return stacked.select("c.source", "c.check", "c.value")


def metric_rows(one: DataFrame, source: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into long ``(source, check, value)`` rows."""
    return _long(one, source, checks)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once: rows, distinct full rows, and whether all copies are identical."""
    versions = df.select(key, row_digest(df).alias("__d")).groupBy(key, "__d").agg(F.count("*").alias("n"))
    per = versions.groupBy(key).agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    return per.where(F.col("rows") > 1).select(
        key, F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("distinct_rows") == 1).alias("identical"))


def duplicate_rows(df: DataFrame, show: list[str]) -> DataFrame:
    """Distinct full rows occurring more than once, with ``show`` columns, copies and surplus."""
    per = df.select(*show, row_digest(df).alias("__d")).groupBy(*show, "__d").agg(F.count("*").alias("copies"))
    return per.where(F.col("copies") > 1).select(
        *show, F.col("copies").cast("long"), (F.col("copies") - 1).cast("long").alias("surplus"))


def keys_in_both(a: DataFrame, b: DataFrame, key: Column, extra_a: dict[str, Column],
                 extra_b: dict[str, Column]) -> DataFrame:
    """Keys present in both frames, with per-frame aggregates (a join of two aggregates)."""
    left = a.groupBy(key.alias("__k")).agg(*[v.alias(k) for k, v in extra_a.items()])
    right = b.groupBy(key.alias("__k")).agg(*[v.alias(k) for k, v in extra_b.items()])
    return left.join(right, "__k", "inner")


def colocated_groups(df: DataFrame, keys: list[str], id_col: str, period: str) -> DataFrame:
    """Groups of more than one row sharing ``keys`` exactly, summarised per ``period``:
    groups, rows in groups, and groups whose rows all carry different ids."""
    groups = df.groupBy(*keys).agg(F.count("*").alias("n"), F.count_distinct(id_col).alias("ids"),
                                   F.count(id_col).alias("ids_n"), F.min(period).alias(period))
    multi = groups.where(F.col("n") > 1)
    return multi.groupBy(period).agg(
        F.count("*").cast("long").alias("groups"), F.sum("n").cast("long").alias("rows_in_groups"),
        F.count_if((F.col("ids") == F.col("n")) & (F.col("ids_n") == F.col("n"))).cast("long")
        .alias("groups_distinct_ids"))


def granularity(df: DataFrame, source: str, ts: Column, x: str, y: str) -> DataFrame:
    """One row: rows, distinct times of day, distinct points, date_only and snapped flags."""
    rows = df.select(ts.alias("__ts"), F.col(x).alias("__x"), F.col(y).alias("__y")).where(
        F.col("__ts").isNotNull() & F.col("__x").isNotNull() & F.col("__y").isNotNull())
    tod = F.date_format("__ts", "HH:mm:ss.SSSSSS")
    one = rows.agg(F.count("*").cast("long").alias("rows"), F.count_distinct(tod).cast("long").alias("distinct_times"),
                   F.count_distinct("__x", "__y").cast("long").alias("distinct_points"))
    return one.select(F.lit(source).alias("source"), "rows", "distinct_times", "distinct_points",
                      (F.col("distinct_times") <= 1).alias("date_only"),
                      (F.col("distinct_points") < F.col("rows")).alias("snapped"))


def check_expectations(metrics: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare metrics ``(check, actual)`` with expectations ``(check, expected, tol)``.

    Numbers pass when ``abs(actual - expected) <= tol``; a missing metric fails. A final
    row ``check = 'verdict'`` holds the number of passes and whether all passed.
    """
    joined = expected.join(metrics, "check", "left")
    passed = F.coalesce(F.abs(F.col("actual") - F.col("expected")) <= F.col("tol"), F.lit(False))
    rows = joined.select("check", F.col("actual").cast("double"), F.col("expected").cast("double"),
                         F.col("tol").cast("double"), passed.alias("passed"))
    verdict = rows.agg(F.lit("verdict").alias("check"), F.count_if("passed").cast("double").alias("actual"),
                       F.count("*").cast("double").alias("expected"), F.lit(0.0).alias("tol"),
                       F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"))
    return rows.unionByName(verdict)
