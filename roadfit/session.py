"""Spark session settings and the shared working folder.

Jobs that write tables (silver, curated, extracts) or cut lineage with ``checkpoint()``
put their output below the folder the cluster names in ``spark.checkpoint.dir``. A
session without that setting only gets a private folder when it runs in local mode
(tests, a laptop); on a cluster the setting is required, because a machine-local
folder is not visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadfit job relies on: adaptive execution (runtime coalescing, skew-join
# splitting and rebalanced writes aimed at 256 MB partitions), UTC session time and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """An initial shuffle partition count for an input of ``input_bytes``: one partition
    per ``target_bytes`` of input. Adaptive execution then merges partitions that turn out
    small and splits skewed ones, so the initial number only has to be large enough;
    100 TB at 256 MB gives about 400,000."""
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "roadfit",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible working folder: ``spark.checkpoint.dir`` of this session.

    When the session has none and runs in local mode, a private folder is created and
    registered as the checkpoint folder. On a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="roadfit-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder, for tables a job writes.

    Spark keeps checkpoints of an application in its own subfolder of the configured
    folder; written tables go beside it, below ``roadfit/<application id>``, so every
    application writes fresh folders and replaces only what it made itself.
    """
    base = shared_dir(spark)
    root = base.rstrip("/")
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return "/".join([parent, "roadfit", spark.sparkContext.applicationId, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder that no earlier call has returned, so the
    results of earlier calls stay readable."""
    return output_dir(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex}")


def write_mode(own_folder: bool) -> str:
    """Replace a folder this application made; never replace a caller's existing path."""
    return "overwrite" if own_folder else "errorifexists"


def source_tag(source_dir: str) -> str:
    """A short name for an input folder, used to keep outputs of different inputs apart:
    the folder's name and a hash of its full path, so equally named folders never share."""
    norm = os.path.normpath(source_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(norm) or 'data'}-{digest}"
