"""Merging the small files that appends leave in a table partitioned by ``event_year``.

Years with more files than their size needs are written anew, below a folder of their own.
The table itself is never changed: its readers move to the merged years once the rows are
compared, so a job that stops midway loses nothing. Within a year, files hold ranges of
state and county, so the statistics of most files rule them out for a query on one state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
CLUSTER = ["state", "county"]


def year_files(table: DataFrame) -> DataFrame:
    """``(event_year, rows, files, bytes)``; files without rows don't count. Only footers are read."""
    each = table.groupBy("event_year", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).count()
    return each.groupBy("event_year").agg(F.sum("count").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _in_years(years: list[int | None]) -> Column:
    year = F.col("event_year")
    return F.coalesce(year.isin([y for y in years if y is not None]), F.lit(None in years))


def _content(rows: DataFrame) -> list:
    """Per year, the number of rows and two sums of row hashes, which don't depend on their order."""
    columns = sorted(rows.columns)
    sums = [F.sum(h.cast("decimal(20,0)")) for h in (F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))]
    return sorted(map(tuple, rows.groupBy("event_year").agg(F.count("*"), *sums).collect()), key=str)


def merge_years(spark: SparkSession, table: str, merged: str, target_bytes: int = TARGET_BYTES) -> list[int | None]:
    """Write the years of ``table`` that have too many files to the new folder ``merged``, and
    return them. Years that already have as few files as they can are left alone; where all
    do, nothing is written."""
    source = spark.read.parquet(table)
    wanted = {r["event_year"]: -(-r["bytes"] // target_bytes) for r in year_files(source).collect()
              if r["files"] > -(-r["bytes"] // target_bytes)}
    if not wanted:
        return []
    first, total = {}, 0
    for year, n in wanted.items():
        first[year], total = total, total + n
    plan = spark.createDataFrame([(y, first[y], n) for y, n in wanted.items()], "event_year int, first_file int, n_files int")
    rows = source.where(_in_years(list(wanted)))

    # Places in the year's order of state and county decide the file. A county that spans several
    # files is dealt over them by row hash, so no file depends on how Spark splits the input.
    keys = ["event_year", *CLUSTER]
    in_order = Window.partitionBy("event_year").orderBy(*CLUSTER)
    year = Window.partitionBy("event_year")
    groups = (rows.groupBy(*keys).count()
              .withColumn("before", F.sum("count").over(in_order) - F.col("count")).withColumn("rows", F.sum("count").over(year))
              .join(plan.withColumnRenamed("event_year", "y"), F.col("event_year").eqNullSafe(F.col("y"))))
    nth = [F.floor(place * F.col("n_files") / F.col("rows")) for place in (F.col("before"), F.col("before") + F.col("count") - 1)]
    groups = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("first_file") + nth[0]).alias("_from"),
                           (nth[1] - nth[0] + 1).alias("_span"))
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    file = F.col("_from") + F.pmod(F.xxhash64(*source.columns), F.col("_span"))
    (rows.join(groups, match).withColumn("_file", file.cast("int")).repartitionById(total, F.col("_file"))
     .select(*source.columns).sortWithinPartitions(*keys)
     .write.option("compression", "snappy").partitionBy("event_year").parquet(merged))
    if _content(rows) != _content(spark.read.schema(source.schema).parquet(merged)):
        raise RuntimeError(f"the merged rows in {merged} differ from those of {table}; keep reading {table}")
    return list(wanted)


def read_merged(spark: SparkSession, table: str, merged: str, years: list[int | None]) -> DataFrame:
    """The whole table: ``years`` from ``merged``, the others from ``table``."""
    source = spark.read.parquet(table)
    if not years:
        return source
    return source.where(~_in_years(years)).unionByName(spark.read.schema(source.schema).parquet(merged))


def merge_report(spark: SparkSession, table: str, merged: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge, and return per year its rows and its numbers of files before and after."""
    years = merge_years(spark, table, merged, target_bytes)
    source = spark.read.parquet(table)
    before = year_files(source).select("event_year", F.col("files").alias("files_before"), "rows")
    if not years:
        return before.select("event_year", "rows", "files_before", F.col("files_before").alias("files_after"))
    after = year_files(spark.read.schema(source.schema).parquet(merged)).select(
        F.col("event_year").alias("y"), F.col("rows").alias("merged_rows"), F.col("files").alias("merged_files"))
    return before.join(after, F.col("event_year").eqNullSafe(F.col("y")), "left").select(
        "event_year", F.coalesce("merged_rows", "rows").alias("rows"), "files_before",
        F.coalesce("merged_files", "files_before").alias("files_after"))
