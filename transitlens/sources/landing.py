"""Landing raw feed deliveries as typed tables.

``feed_files`` holds one row per delivered file of a zip archive, with the
whole CSV text in ``content``.  Per feed and member the current version is the
row with the latest ``received_at`` (ties to the larger ``delivery_id``);
rows without content are ignored.  Only the slim key columns are shuffled to
pick versions; the text itself is read once, split into lines where it lies
and the lines are dealt out over the cluster before parsing, so one very large
file does not parse in a single task.  How many tasks that takes follows from the
amount of text: adaptive execution joins small partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.session import reusable
from transitlens.sources import csv_text
from transitlens.sources.tables import (FEED_TABLES, REQUIRED_COLUMNS, TABLE_COLUMNS, Feed,
                                        conform, delete_folder, empty_table,
                                        feed_from_frames, path_exists, table_schema)

VERSION_KEYS = ["feed_id", "member"]
# the log of landed versions, beside the landed tables
VERSIONS = "_versions"


def member_table(member: Column) -> Column:
    """Table name of an archive member such as 'stops.txt' (any folder prefix ignored)."""
    return F.regexp_extract(member, r"([^/]+)\.txt$", 1)


def current_versions(feed_files: DataFrame) -> DataFrame:
    """``(feed_id, member, delivery_id, received_at)`` of the current version of every file."""
    best = F.max(F.struct("received_at", "delivery_id"))
    return (feed_files.filter(F.col("content").isNotNull())
            .groupBy(*VERSION_KEYS).agg(best.alias("v"))
            .select(*VERSION_KEYS, F.col("v.delivery_id").alias("delivery_id"),
                    F.col("v.received_at").alias("received_at")))


def current_files(feed_files: DataFrame) -> DataFrame:
    """The current version rows with their content."""
    versions = current_versions(feed_files).select("delivery_id")
    return feed_files.join(versions, "delivery_id", "left_semi")


def split_records(files: DataFrame) -> DataFrame:
    """One row per non-blank record line of every file, with its header and parsed fields.

    Columns: delivery_id, feed_id, member, table, received_at, line_no (1 for
    the first line after the header), line, header, values, accepted.  A file may come in
    several rows, each with the header and a ``line_offset``.
    """
    offset = F.col("line_offset") if "line_offset" in files.columns else F.lit(0)
    with_lines = (files
                  .select("delivery_id", "feed_id", "member", "received_at", offset.alias("line_offset"),
                          member_table(F.col("member")).alias("table"),
                          csv_text.lines(F.col("content")).alias("lines"))
                  .withColumn("header", csv_text.header_names(F.col("lines")[0])))
    records = (with_lines
               .select("delivery_id", "feed_id", "member", "table", "received_at", "header", "line_offset",
                       F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))))
                       .alias("pos", "line"))
               .filter(~csv_text.is_blank(F.col("line")))
               .repartition("delivery_id", "line_offset", "pos"))
    values = csv_text.fields(F.col("line"))
    return (records
            .withColumn("line_no", (F.col("line_offset") + F.col("pos") + 1).cast("bigint"))
            .withColumn("ok", csv_text.well_formed(F.col("line")))
            .withColumn("values", F.when(F.col("ok"), values))
            .withColumn("accepted", F.col("ok") & (F.size("values") == F.size("header")))
            .drop("pos", "ok", "line_offset"))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(value == "1", F.lit(True)).when(value == "0", F.lit(False))
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def typed_rows(records: DataFrame, table: str, with_delivery: bool = False) -> DataFrame:
    """Accepted records of one table as a typed table with ``feed_id`` first.

    ``with_delivery`` keeps the ``delivery_id`` of the file each row came from
    as a last column, which the landed tables carry.
    """
    rows = records.filter((F.col("table") == table) & F.col("accepted"))
    cols = [F.col("feed_id")]
    for name, dtype in TABLE_COLUMNS[table][1:]:
        cols.append(_typed(csv_text.value_of(F.col("header"), F.col("values"), name), dtype).alias(name))
    if with_delivery:
        cols.append(F.col("delivery_id"))
    return rows.select(*cols)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Lines set aside: bad quoting or a field count that differs from the header's."""
    return (records.filter(~F.col("accepted"))
            .select("delivery_id", "feed_id", "member", "line_no", "line"))


def landing_summary(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Per feed and member: the current version and how many records were landed or rejected."""
    counts = (records.groupBy("delivery_id")
              .agg(F.count(F.when(F.col("accepted"), 1)).alias("rows_landed"),
                   F.count(F.when(~F.col("accepted"), 1)).alias("rows_rejected")))
    zero = F.lit(0).cast("bigint")
    return (versions.join(counts, "delivery_id", "left")
            .select("feed_id", "member", "delivery_id", "received_at",
                    F.coalesce("rows_landed", zero).alias("rows_landed"),
                    F.coalesce("rows_rejected", zero).alias("rows_rejected")))


def raw_feed(feed_files: DataFrame) -> Feed:
    """The current versions of all delivered files as a feed of typed tables, without landing.

    The text is parsed once, its lines dealt out over the cluster; all tables read the records.
    """
    spark = feed_files.sparkSession
    records = split_records(current_files(feed_files))
    records = reusable(records.filter("accepted").select("feed_id", "delivery_id", "table", "header", "values", "accepted"))
    return feed_from_frames(spark, {t: typed_rows(records, t) for t in FEED_TABLES})


def inventory(feed_files: DataFrame) -> DataFrame:
    """Header and record checks of every delivered file, one row per delivery.

    Works on the lines array of each file in place, without exploding it.
    """
    known = F.create_map(*[x for t in FEED_TABLES
                           for x in (F.lit(t), F.array(*[F.lit(c) for c, _ in TABLE_COLUMNS[t][1:]]))])
    required = F.create_map(*[x for t in FEED_TABLES
                              for x in (F.lit(t), F.array(*[F.lit(c) for c in REQUIRED_COLUMNS[t]]))])
    empty = F.array().cast("array<string>")
    table = member_table(F.col("member"))
    base = (feed_files
            .withColumn("lines", csv_text.lines(F.col("content")))
            .withColumn("header", F.when(F.col("content").isNotNull(),
                                         csv_text.header_names(F.col("lines")[0])))
            .withColumn("known", F.coalesce(F.element_at(known, table), empty))
            .withColumn("required", F.coalesce(F.element_at(required, table), empty))
            .withColumn("body", F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
                                         lambda l: ~csv_text.is_blank(l))))
    width = F.size("header")
    bad = F.filter("body", lambda l: ~csv_text.well_formed(l)
                   | (F.size(csv_text.raw_fields(l)) != width))
    present = F.col("content").isNotNull()
    return base.select(
        "delivery_id", "feed_id", "member",
        F.when(present, F.col("content").startswith(csv_text.BOM)).alias("has_bom"),
        F.when(present, F.col("content").contains("\r\n")).alias("crlf"),
        "header",
        F.when(present, F.array_sort(F.array_except("required", "header"))).alias("missing_required"),
        F.when(present, F.array_sort(F.array_except("header", "known"))).alias("unknown_columns"),
        F.when(present, F.size("body").cast("bigint")).alias("records"),
        F.when(present, F.size(bad).cast("bigint")).alias("bad_records"))


LOG_COLUMNS = ["feed_id", "member", "delivery_id", "received_at", "rows_landed", "rows_rejected"]


def _read_if_present(spark, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def newer_than_landed(versions: DataFrame, log: DataFrame | None) -> DataFrame:
    """Versions newer than the newest one already landed for their feed and member.

    A late row, logged after a newer version of its file, never passes.
    """
    if log is None:
        return versions
    held = (log.groupBy(*VERSION_KEYS)
            .agg(F.max(F.struct("received_at", "delivery_id")).alias("held")))
    return (versions.join(held, VERSION_KEYS, "left")
            .filter(F.col("held").isNull()
                    | (F.struct("received_at", "delivery_id") > F.col("held")))
            .drop("held"))


def land_deliveries(feed_files: DataFrame, target: str) -> DataFrame:
    """Lands the current version of every delivered file below ``target``.

    Writes ``{target}/{table}`` partitioned by ``feed_id`` (a new version
    replaces only its own feed's partition; each row keeps its
    ``delivery_id``, see ``read_landed``), rejected lines to
    ``{target}/_rejected`` with delivery id and line number, and appends the
    landed versions to ``{target}/_versions`` last.  That log is the progress
    record: a rerun skips versions already landed, and a run stopped before
    the log was written lands the same versions again by overwriting them, so
    no version is landed twice.  Returns the current version of every feed
    and member with its landed and rejected record counts.
    """
    spark = feed_files.sparkSession
    log_path = f"{target}/{VERSIONS}"
    log = _read_if_present(spark, log_path)
    versions = current_versions(feed_files)
    fresh = newer_than_landed(versions, log)
    files = feed_files.join(fresh.select("delivery_id"), "delivery_id", "left_semi")
    staging = f"{target}/_staging/{uuid.uuid4().hex}"
    split_records(files).write.mode("overwrite").parquet(staging)
    records = spark.read.parquet(staging)
    for table in FEED_TABLES:
        (typed_rows(records, table, with_delivery=True).hint("rebalance", F.col("feed_id"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("feed_id").parquet(f"{target}/{table}"))
    (rejected_lines(records).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_id", "member").parquet(f"{target}/_rejected"))
    landing_summary(fresh, records).write.mode("append").parquet(log_path)
    delete_folder(spark, staging)
    landed = spark.read.parquet(log_path)
    latest = current_of(landed)
    return latest.select(*LOG_COLUMNS)


def current_of(log: DataFrame) -> DataFrame:
    """The newest logged version per feed and member."""
    best = F.max(F.struct("received_at", "delivery_id", "rows_landed", "rows_rejected"))
    return (log.groupBy(*VERSION_KEYS).agg(best.alias("v"))
            .select(*VERSION_KEYS, "v.delivery_id", "v.received_at", "v.rows_landed",
                    "v.rows_rejected"))


def read_landed(spark, target: str) -> Feed:
    """The landed tables below ``target`` as a feed, current versions only.

    Rows are kept when their ``delivery_id`` is the current version of their
    feed and member in the ``_versions`` log, so a version that landed no row
    still hides the rows of the version it replaced.
    """
    log = _read_if_present(spark, f"{target}/{VERSIONS}")
    # every table needs the current versions, so they are worked out once
    versions = None if log is None else reusable(
        current_of(log).select("feed_id", "delivery_id", member_table(F.col("member")).alias("table")))

    def load(table: str) -> DataFrame:
        path = f"{target}/{table}"
        if versions is None or not path_exists(spark, path):
            return empty_table(spark, table)
        current = versions.filter(F.col("table") == table).select("feed_id", "delivery_id")
        # with the types given, a feed id like 007 is not read as a number
        schema = table_schema(table).add("delivery_id", T.LongType())
        rows = spark.read.schema(schema).parquet(path).join(current, ["feed_id", "delivery_id"], "left_semi")
        return conform(rows, table)

    return Feed(load)
