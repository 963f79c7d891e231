"""Streaming feed deliveries: keep the current version of every feed file as rows arrive.

Deliveries are read as a stream.  Each micro-batch is folded into a state
table keyed by ``(feed_id, member, content hash)`` holding the number of rows
and the newest ``(received_at, delivery_id)`` seen; the fold is associative
and idempotent, so the state does not depend on how the stream is cut into
batches.  Every batch writes a new state version named after its batch id:
a batch replayed after a stop rewrites the same version from the same
inputs, and Spark's checkpoint records which batches are done, so nothing is
counted twice.  The newest version of each file is also landed as typed
tables, and a late row (logged after a newer version of its file) never
replaces what is held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.landing import land_deliveries

STATE_KEYS = ["feed_id", "member", "content_hash"]
RESULT_COLUMNS = ["feed_id", "member", "current_delivery_id", "current_received_at", "deliveries",
                  "distinct_contents"]


def batch_state(rows: DataFrame) -> DataFrame:
    """One batch of deliveries reduced to the state layout."""
    newest = F.max(F.when(F.col("content").isNotNull(), F.struct("received_at", "delivery_id")))
    return (rows.withColumn("content_hash", F.sha2(F.col("content"), 256))
            .groupBy(*STATE_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), newest.alias("newest")))


def fold(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the state: row counts add up, the newest version wins."""
    merged = batch if state is None else state.unionByName(batch)
    return merged.groupBy(*STATE_KEYS).agg(F.sum("rows").alias("rows"), F.max("newest").alias("newest"))


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    done = [v for v in _versions(spark, state_dir) if before is None or v < before]
    if not done:
        return None
    return spark.read.parquet(f"{state_dir}/batch={done[-1]}")


def drop_superseded(spark: SparkSession, state_dir: str, written: list[int]) -> None:
    """Deletes state versions this run wrote that a newer version of this run replaces.

    Called after the query ended without error, when every batch is committed
    to the checkpoint, so no replay can need them.  Versions from earlier runs
    are left alone.
    """
    if len(written) < 2:
        return
    jvm = spark.sparkContext._jvm
    newest = max(written)
    for batch_id in sorted(set(written)):
        if batch_id == newest:
            continue
        path = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/batch={batch_id}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def process_batch(rows: DataFrame, batch_id: int, work_dir: str) -> None:
    """Fold one micro-batch into a new state version and land newer file versions."""
    spark = rows.sparkSession
    state_dir = f"{work_dir}/state"
    previous = latest_state(spark, state_dir, before=batch_id)
    fold(previous, batch_state(rows)).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")
    land_deliveries(rows, f"{work_dir}/landed")


def current_files(state: DataFrame) -> DataFrame:
    """The final result: current version, deliveries and distinct contents per feed and member."""
    return (state.groupBy("feed_id", "member")
            .agg(F.max("newest").alias("current"), F.sum("rows").alias("deliveries"),
                 F.count("content_hash").alias("distinct_contents"))
            .filter(F.col("current").isNotNull())
            .select("feed_id", "member", F.col("current.delivery_id").alias("current_delivery_id"),
                    F.col("current.received_at").alias("current_received_at"),
                    F.col("deliveries").cast("bigint").alias("deliveries"),
                    F.col("distinct_contents").cast("bigint").alias("distinct_contents")))


def run_delivery_stream(spark: SparkSession, source_dir: str, work_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Processes every delivery file present in ``source_dir`` and returns the current state.

    Progress lives in ``{work_dir}/_checkpoint``; running again resumes after
    the last finished batch.
    """
    schema = spark.read.parquet(source_dir).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    written: list[int] = []

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        process_batch(rows, batch_id, work_dir)
        written.append(batch_id)

    query = (stream.writeStream
             .foreachBatch(each_batch)
             .option("checkpointLocation", f"{work_dir}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    drop_superseded(spark, f"{work_dir}/state", written)
    state = latest_state(spark, f"{work_dir}/state")
    if state is None:
        return spark.createDataFrame([], "feed_id string, member string, current_delivery_id bigint, "
                                     "current_received_at timestamp, deliveries bigint, "
                                     "distinct_contents bigint")
    return current_files(state)

