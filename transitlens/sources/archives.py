"""Ingesting zipped timetable archives dropped in folders.

Archives are listed with Spark's ``binaryFile`` source reading paths and
modification times only.  A first pass lists the CSV members of every archive;
members not yet in the delivery table are then dealt out over the cluster and read in
blocks that end at line breaks, so neither a large archive nor a large member has to fit
in one task.  Files are opened through ``pyarrow.fs``, which resolves local and remote file
systems from the path.
The result has the layout of the delivery table the landing job reads.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.tables import path_exists
from pyspark import cloudpickle

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "path string, member string, received_at timestamp"
CONTENT_SCHEMA = ("delivery_id bigint, feed_id string, archive string, member string, "
                  "received_at timestamp, content string, line_offset long")
# Characters of a member that a task holds at once, and a row of the table.
BLOCK_CHARS = 16 << 20
# A feed's archives are named for it; a date, with or without a time, tells its versions apart.
FEED_NAME = r"(?i)^(.*?)(?:[_-][0-9]{8}(?:T[0-9]{4,6})?)?\.zip$"


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[len("file:"):].lstrip("/"))
    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem.open_input_file(inner)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rec in batch.itertuples(index=False):
            with _open(rec.path) as handle, zipfile.ZipFile(handle) as archive:
                names = [i.filename for i in archive.infolist()
                         if not i.is_dir() and i.filename.lower().endswith(".txt")]
            yield pd.DataFrame({"path": rec.path, "member": names, "received_at": rec.modificationTime})


def text_blocks(text: io.TextIOBase, size: int) -> Iterator[tuple[str, int]]:
    """(block, lines before it): the text in blocks of about ``size`` characters that end at line breaks.

    Every block but the first begins with the header, so each is a file of its own.
    """
    header, before = text.readline(), 0
    start = header
    while True:
        block = text.read(size)
        block += text.readline() if block and not block.endswith("\n") else ""
        if not block and before:
            return
        yield start + block, before
        if not block:
            return
        start, before = header, before + block.count("\n")


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at, rec in enumerate(batch.itertuples(index=False)):
            with _open(rec.path) as handle, zipfile.ZipFile(handle) as archive, \
                    archive.open(rec.member) as member:
                for text, lines in text_blocks(io.TextIOWrapper(member, encoding="utf-8", newline=""), BLOCK_CHARS):
                    yield batch.iloc[at:at + 1].drop(columns="path").assign(content=text, line_offset=lines)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and modification times of every ``*.zip`` below ``folder``; contents are not read."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true")
            .load(folder)
            .select("path", "modificationTime"))


def list_members(spark: SparkSession, folder: str, feed_name: str = FEED_NAME) -> DataFrame:
    """One row per CSV member of every archive, without its text.

    ``feed_id`` is the first group of ``feed_name`` in the archive's path below ``folder``: by
    default all but a date at the end, so ``berlin/gtfs_20231109.zip`` is the feed ``berlin/gtfs``.  ``delivery_id`` is a
    hash of the archive's path and modification time and of the member's path in it: a
    replaced archive is a new delivery of the same feed.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    base = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    path = F.col("path")
    inside = F.when(path.startswith(f"{base}/"), path.substr(F.lit(len(base) + 2), F.length(path))).otherwise(path)
    return list_archives(spark, folder).mapInPandas(_members, MEMBER_SCHEMA).select(
        F.xxhash64("path", "received_at", "member").alias("delivery_id"),
        F.regexp_extract(inside, feed_name, 1).alias("feed_id"),
        F.substring_index("path", "/", -1).alias("archive"), "member", "received_at", "path")


def read_members(members: DataFrame) -> DataFrame:
    """Adds the text of each member from ``list_members``, a long one in several rows.

    ``line_offset`` counts the lines of the member before a row's own, its header left out.
    """
    # a task per member or few: their texts are many times larger than these rows
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(parts, "delivery_id").mapInPandas(_contents, CONTENT_SCHEMA)


def ingest_archives(spark: SparkSession, folder: str, target: str, feed_name: str = FEED_NAME) -> DataFrame:
    """Appends deliveries not seen before to the delivery table at ``target``.

    Running again over the same folder reads no text and adds nothing.  Returns the table.
    """
    members = list_members(spark, folder, feed_name)
    if path_exists(spark, target):
        members = members.join(spark.read.parquet(target).select("delivery_id"), "delivery_id", "left_anti")
    read_members(members).write.mode("append").parquet(target)
    return spark.read.parquet(target)
