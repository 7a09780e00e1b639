"""Keeping the curated event table up to date with a feed whose files are added and corrected.

A feed file is a folder of Parquet files below the landing folder. The curated rows of one
load lie in a folder of their own, partitioned by ``event_year``, and a log says what each
load changed. A load counts once its log entry is there: an entry is a single file, so it is
complete or absent, and a load that stops midway leaves the table as it was. The next run
repeats it in a new folder.

The table is read through the log, which names the folder that holds each file's rows of each
year. A corrected file therefore replaces its own rows in the years that differ; rows of
other files and years are neither read nor written. One process loads at a time.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.operators import conform
from roadfit.sources import files

LOG_SCHEMA = ("delivery int, feed_file string, version string, folder string, "
              "years array<struct<event_year: int, added: bigint, removed: bigint>>")
CURATED_SCHEMA = ("event_id string, severity int, start_time timestamp_ntz, start_lat double, start_lng double, street string, "
                  "city string, county string, state string, zipcode string, sunrise_sunset string, weather_condition string, "
                  "junction boolean, crossing boolean, traffic_signal boolean, stop boolean, event_year int")
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


class Current(NamedTuple):
    """Where the rows of one feed file and year lie, and how many there are."""
    folder: str
    rows: int


def landed_files(spark: SparkSession, landing: str) -> dict[str, str]:
    """Name and version of every feed file, by name. The version changes with the names, sizes
    or times of the Parquet files; their contents are not read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(landing).select("path", "modificationTime", "length"))
    part = F.struct("path", "modificationTime", "length")
    rows = (found.groupBy(F.element_at(F.split("path", "/"), -2).alias("name"))
            .agg(F.sha1(F.to_json(F.sort_array(F.collect_list(part)))).alias("version")).collect())
    return dict(sorted((r["name"], r["version"]) for r in rows))


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """One row per finished load."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{table}/log/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _current(log: list) -> dict[tuple[str, int | None], Current]:
    state: dict[tuple[str, int | None], Current] = {}
    for load in sorted(log, key=lambda r: r["delivery"]):
        for change in load["years"]:
            key = load["feed_file"], change["event_year"]
            before = state.pop(key).rows if key in state else 0
            rows = before + change["added"] - change["removed"]
            if rows:
                state[key] = Current(load["folder"], rows)
    return state


def _read(spark: SparkSession, table: str, places: list[tuple[str, int | None]]) -> DataFrame:
    """The curated rows in the given folders and years."""
    if not places:
        return spark.createDataFrame([], CURATED_SCHEMA)
    paths = [f"{table}/rows/{folder}/event_year={NO_YEAR if year is None else year}" for folder, year in places]
    return (spark.read.schema(CURATED_SCHEMA).option("basePath", f"{table}/rows").parquet(*paths)
            .select(*conform.CURATED_COLUMNS))


def current_events(spark: SparkSession, table: str) -> DataFrame:
    """The curated rows of all feed files in their latest version."""
    return _read(spark, table, [(now.folder, year) for (_, year), now in _current(load_log(spark, table).collect()).items()])


def changed_years(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows that each year gains and loses from ``old`` to ``new``, for the years that differ.

    Equal rows cancel out one for one, so only their numbers matter, not their order.
    """
    signed = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1)))
    net = signed.groupBy(*new.columns).agg(F.sum("n").alias("n")).where("n != 0")
    return net.groupBy("event_year").agg(F.sum(F.greatest("n", F.lit(0))).alias("added"),
                                         F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"))


def load_changed_files(spark: SparkSession, landing: str, table: str) -> list[str]:
    """Bring the new and changed feed files below ``landing`` into ``table``, in the order of
    their names, and return those names. Files whose version is loaded already are not read."""
    log = load_log(spark, table).collect()
    known = {r["feed_file"]: r["version"] for r in sorted(log, key=lambda r: r["delivery"])}
    delivery = max((r["delivery"] for r in log), default=0)
    state = _current(log)
    loaded = []
    for name, version in landed_files(spark, landing).items():
        if known.get(name) == version:
            continue
        delivery += 1
        folder = f"load={delivery}-{uuid.uuid4().hex}"
        target = f"{table}/rows/{folder}"
        new = conform.curate_national(spark.read.parquet(f"{landing}/{name}"))
        held = [(now.folder, year) for (feed_file, year), now in state.items() if feed_file == name]
        if held:
            changes = changed_years(new, _read(spark, table, held)).collect()
            years = [r["event_year"] for r in changes]
            new = new.where(F.col("event_year").isin([y for y in years if y is not None])
                            | (F.col("event_year").isNull() & F.lit(None in years)))
        if not held or changes:
            files.write_partitioned(new, target, ["event_year"], sort_within=["state", "county"])
        if not held:
            written = spark.read.schema(CURATED_SCHEMA).parquet(target)
            changes = written.groupBy("event_year").agg(F.count("*").alias("added"), F.lit(0).alias("removed")).collect()
        entry = delivery, name, version, folder, [tuple(r) for r in changes]
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.json(f"{table}/log/{folder}")
        loaded.append(name)
    return loaded


def load_changes(spark: SparkSession, table: str) -> DataFrame:
    """Per load and year that it changed: rows gained and lost, and the year's rows afterwards."""
    change = load_log(spark, table).select("delivery", F.explode("years").alias("y")).select("delivery", "y.*")
    so_far = Window.partitionBy("event_year").orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    return (change.groupBy("delivery", "event_year").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
            .withColumn("rows_after", F.sum(F.col("added") - F.col("removed")).over(so_far)))
