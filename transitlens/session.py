"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real
# sizes and splits skewed partitions (one feed or one stop can be very busy),
# and timestamps are read and shown in UTC.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # checkpoint files of results reused within a job are removed once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "transitlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh scratch folder is
    created and registered as the checkpoint folder.  On a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="transitlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def reusable(df):
    """Materialises ``df`` once in the shared checkpoint folder and cuts its lineage.

    For results that a plan uses more than once (for example segments that
    are both joined to counts and searched for their first row): they are
    computed once, and a lost executor re-reads them instead of recomputing.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def spread(df, *keys: str):
    """Rows with equal ``keys`` in one partition, of which there are as many as the session sets.

    Spark would join partitions until they have a given size as they travel.  Compressed rows
    say little about the memory that sorting takes, and so a task would grow with the tables.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    base = shared_dir(spark)
    folder = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.replace("file:", ""), exist_ok=True)
    return folder
