"""Session settings the jobs rely on, and the shared folder that holds job state."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

# Every business time in the feeds is UTC; parsing and calendar parts follow the session zone.
UTC = "UTC"

# The fixed as-of time of the gold features: recency is counted in calendar days up to it.
DEFAULT_AS_OF = dt.datetime(2026, 1, 21, 0, 0, 0)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so text dates and calendar parts are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def small_files_session(spark: SparkSession) -> SparkSession:
    """A session for jobs over thousands of small files, which cost time per file rather than per byte.

    It writes and lists them on all cores: batches of a few kilobytes are not merged into one task, and a
    listing job gets one task per core instead of one per path. Tables are those of ``spark``.
    """
    session = use_utc(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return session


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job state (tables, checkpoints, stored schemas).

    It is the folder named by ``spark.checkpoint.dir``. Where a local session has none, one is made
    under the system temporary folder and set as the checkpoint dir. On a cluster, executors could
    not share such a folder, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="churnyard-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/churnyard/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
