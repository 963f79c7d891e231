"""What a new version of a delivered file changes against the version before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.sources.landing import VERSION_KEYS, member_table, split_records
from transitlens.sources.tables import FEED_TABLES, TABLE_COLUMNS


def table_values(table: Column, header: Column, values: Column) -> Column:
    """A record's values as text in the order of its table's columns, whatever the file's order."""
    columns = F.create_map(*[x for t in FEED_TABLES for x in (
        F.lit(t), F.array(*[F.lit(c) for c, _ in TABLE_COLUMNS[t][1:]]))])
    return F.transform(columns[table], lambda name: F.get(values, (F.array_position(header, name) - 1).cast("int")))


def version_changes(feed_files: DataFrame) -> DataFrame:
    """Per version of a file but its first: records added, removed and unchanged since the one before.

    Equal records of all versions meet once, with the list of versions that have them, so any
    number of versions takes one shuffle.  Repeated records and broken lines don't count.
    """
    files = feed_files.filter(F.col("content").isNotNull() & member_table(F.col("member")).isin(FEED_TABLES))
    order = W.partitionBy(*VERSION_KEYS).orderBy("received_at", "delivery_id")
    versions = (files.select(*VERSION_KEYS, "received_at", "delivery_id").distinct()
                .withColumn("version", F.row_number().over(order))
                .withColumn("previous_delivery_id", F.lag("delivery_id").over(order)).drop("received_at"))
    records = (split_records(files).filter("accepted")
               .select("delivery_id", table_values(F.col("table"), F.col("header"), F.col("values")).alias("record"))
               .join(versions.select(*VERSION_KEYS, "delivery_id", "version"), "delivery_id"))
    held = F.col("held")

    def change(version: Column, kind: Column) -> Column:
        return F.struct(version.alias("version"), kind.alias("kind"))

    came = F.transform(held, lambda v: change(v, F.when(F.array_contains(held, v - 1), "unchanged").otherwise("added")))
    went = F.transform(F.filter(held, lambda v: ~F.array_contains(held, v + 1)), lambda v: change(v + 1, F.lit("removed")))
    changes = (records.groupBy(*VERSION_KEYS, "record").agg(F.collect_set("version").alias("held"))
               .select(*VERSION_KEYS, F.inline(F.concat(came, went))).groupBy(*VERSION_KEYS, "version")
               .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("added", "removed", "unchanged")]))
    counts = [F.coalesce(kind, F.lit(0)).alias(kind) for kind in ("added", "removed", "unchanged")]
    return (versions.filter(F.col("version") > 1).join(changes, [*VERSION_KEYS, "version"], "left")
            .select(*VERSION_KEYS, "delivery_id", "previous_delivery_id", *counts))
