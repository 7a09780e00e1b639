"""Incremental landing of API pages with Structured Streaming.

Pages of the regional layers arrive over time as files in a landing folder (one row per
page: page_id, layer, page_no, fetched_at, body). ``land_pages_stream`` picks up the
files that arrived since the last run, drops a page saved again after a retry (same
``page_id``) and writes one raw row per feature, partitioned by layer. The checkpoint
folder records which files and page ids were processed, so a rerun or a restart after a
lost executor writes every feature exactly once.

Page ids are remembered for good, not for a time window. A page that arrives days late is
landed and a copy saved days later is dropped. The state is one id for each page of up to
500 features, which is small beside the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadfit.sources.pages import feature_rows, flatten_feature_pages

PAGE_FILE_SCHEMA = "page_id long, layer string, page_no int, fetched_at timestamp, body string"


def landed_page_stream(spark: SparkSession, landing_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of feature rows from the Parquet page files in ``landing_dir``."""
    reader = spark.readStream.schema(PAGE_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    page_rows = reader.parquet(landing_dir)
    once = page_rows.dropDuplicates(["page_id"])
    return feature_rows(flatten_feature_pages(once, keep=["layer"], dedupe_on=None))


def land_pages_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the landing stream: Parquet feature rows below ``out_dir``, partitioned by layer.

    With ``available_now`` the query processes every file present at start and stops
    (a scheduled incremental run); otherwise it keeps running and picks up new files.
    """
    rows = landed_page_stream(spark, landing_dir)
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("layer")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
