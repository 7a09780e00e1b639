"""Reading the corpus and cutting lineage through written tables."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.session import output_dir

#: Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_KEY = "__row"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def growing(df: DataFrame) -> DataFrame:
    """``df`` as a join side that grows with the corpus: sorted and merged, never broadcast.

    The plan is then the same for a small and a large corpus, and no list of documents
    passes through the driver.
    """
    return df.hint("merge")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared working folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it, and
    Spark knows its real size when it plans joins. Each call writes a folder of its own.
    Nothing reads the shuffle files of the query again, so they go when the table is
    complete; otherwise a job with many steps holds those of all steps at once.
    """
    spark = df.sparkSession
    path = output_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _is_folder_as_read(docs: DataFrame) -> bool:
    """Whether ``docs`` are the rows of one folder of Parquet files and nothing else."""
    folders = {unquote(name).rsplit("/", 1)[0] for name in docs.inputFiles()}
    # Spark also compares how a path is written, and local ones mostly have no scheme.
    names = folders | {re.sub("^file:/+", "/", folder) for folder in folders}
    return len(folders) == 1 and any(docs.sameSemantics(docs.sparkSession.read.parquet(name)) for name in names)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, in the column ``ROW_KEY``.

    Ids may be null or shared by different texts, and a row may be delivered twice; a step
    that keeps or drops rows decides by this key. A task that runs again must find the same
    keys. In a folder of Parquet files, a row's file and its place there are its key; other
    rows are written with their keys first.
    """
    if not _is_folder_as_read(docs):
        return written(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")
    files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct()
    files = written(files.withColumn("__nth", F.row_number().over(Window.orderBy("__file")).cast("long")), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    key = F.shiftleft("__nth", 40) + F.col("__place")
    return placed.join(F.broadcast(files), "__file").withColumn(ROW_KEY, key).drop("__file", "__nth", "__place")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not in ``dropped``, without the key."""
    return keyed.join(growing(written(dropped.select(ROW_KEY), "dropped")), ROW_KEY, "left_anti").drop(ROW_KEY)
