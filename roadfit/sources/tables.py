"""Named input tables below a source folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet`` as a DataFrame (columns are pruned by the plan)."""
    return spark.read.parquet(table_path(source_dir, name))


STUDY_TABLES = ("crash_events", "regional_crash_2010s", "regional_crash_2020", "fatal_accidents", "street_segments",
                "city_boundary", "feature_pages")


def register_tables(spark: SparkSession, source_dir: str, names: tuple[str, ...] = STUDY_TABLES) -> list[str]:
    """Register each table below ``source_dir`` as a temporary view of the same name, so
    the study's SQL can be run with ``spark.sql``; views are replaced on a rerun."""
    for name in names:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    return list(names)
