"""Raw deliveries: CSV parsing, inventory, landing and the delivery stream.

Landing and inventory are checked against a brute-force reading of the whole
feed_files table with Python's csv module; the CSV snippets below are made up
for the tests.
"""

import csv
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transitlens.sources import landing
from transitlens.sources.tables import REQUIRED_COLUMNS, TABLE_COLUMNS
from transitlens.streaming.deliveries import run_delivery_stream


def python_fields(line):
    """Fields of one line, or None when the line is not well-formed CSV."""
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if line.count('"') % 2:
        return None
    return rows[0] if rows else [""]


def brute_force(content):
    lines = content.split("\n")
    lines = [l[:-1] if l.endswith("\r") else l for l in lines]
    header = [h.strip() for h in python_fields(lines[0].lstrip("﻿")) or []]
    accepted = rejected = 0
    for line in lines[1:]:
        if line.strip() == "":
            continue
        fields = python_fields(line)
        if fields is not None and len(fields) == len(header):
            accepted += 1
        else:
            rejected += 1
    return header, accepted, rejected


@pytest.fixture(scope="module")
def deliveries(sf_dir):
    return pq.read_table(os.path.join(sf_dir, "feed_files.parquet")).to_pylist()


def test_inventory_matches_brute_force(spark, sf_dir, deliveries):
    got = {r.delivery_id: r for r in landing.inventory(
        spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet"))).collect()}
    assert len(got) == len(deliveries)
    for d in deliveries:
        row = got[d["delivery_id"]]
        if d["content"] is None:
            assert row.header is None and row.records is None
            continue
        header, accepted, rejected = brute_force(d["content"])
        table = d["member"].rsplit("/", 1)[-1][:-4]
        known = [c for c, _ in TABLE_COLUMNS.get(table, [])[1:]]
        assert row.header == header
        assert row.records == accepted + rejected
        assert row.bad_records == rejected
        assert row.has_bom == d["content"].startswith("﻿")
        assert row.crlf == ("\r\n" in d["content"])
        assert row.missing_required == sorted(set(REQUIRED_COLUMNS.get(table, [])) - set(header))
        assert row.unknown_columns == sorted(set(header) - set(known))


def test_landing_matches_brute_force(spark, sf_dir, deliveries, tmp_path):
    target = str(tmp_path / "landed")
    got = {(r.feed_id, r.member): r for r in landing.land_deliveries(
        spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet")), target).collect()}
    current = {}
    for d in deliveries:
        if d["content"] is None:
            continue
        key = (d["feed_id"], d["member"])
        if key not in current or (d["received_at"], d["delivery_id"]) > \
                (current[key]["received_at"], current[key]["delivery_id"]):
            current[key] = d
    assert set(got) == set(current)
    for key, d in current.items():
        _, accepted, rejected = brute_force(d["content"])
        assert got[key].delivery_id == d["delivery_id"]
        assert (got[key].rows_landed, got[key].rows_rejected) == (accepted, rejected)
    stops = spark.read.parquet(f"{target}/stops")
    landed = sum(r.rows_landed for k, r in got.items() if k[1] == "stops.txt")
    assert stops.count() == landed
    assert dict(stops.dtypes)["stop_lat"] == "double"
    assert dict(spark.read.parquet(f"{target}/calendar").dtypes)["monday"] == "boolean"
    rejected = (spark.read.schema("delivery_id bigint, line_no bigint, line string, feed_id string, "
                                  "member string").parquet(f"{target}/_rejected").count())
    assert rejected == sum(r.rows_rejected for r in got.values())
    # a second run over the same input lands nothing new and reports the same versions
    again = {(r.feed_id, r.member): r.delivery_id for r in landing.land_deliveries(
        spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet")), target).collect()}
    assert again == {k: r.delivery_id for k, r in got.items()}
    assert spark.read.parquet(f"{target}/stops").count() == landed
    # read back as a feed of current versions, with the landed table types
    feed = landing.read_landed(spark, target)
    assert feed.stops.count() == landed
    assert feed.stops.columns == [c for c, _ in TABLE_COLUMNS["stops"]]


def test_empty_new_version_hides_the_old_rows(spark, sf_dir, tmp_path):
    files = spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet"))
    target = str(tmp_path / "empty")
    landing.land_deliveries(files, target)
    before = landing.read_landed(spark, target).routes.count()
    assert before > 0
    # a newer routes.txt of one feed with a header only, made up for the test
    one = files.filter(F.col("member") == "routes.txt").orderBy("delivery_id").limit(1)
    feed_id = one.first().feed_id
    newer = (one.withColumn("delivery_id", F.col("delivery_id") + 10 ** 9)
             .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS"))
             .withColumn("content", F.lit("route_id,route_short_name,route_type\n")))
    landing.land_deliveries(newer, target)
    routes = landing.read_landed(spark, target).routes
    assert routes.filter(F.col("feed_id") == feed_id).count() == 0
    assert routes.count() < before


def test_late_row_never_replaces_a_newer_version(spark, sf_dir, tmp_path):
    files = spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet"))
    target = str(tmp_path / "late")
    first = {(r.feed_id, r.member): r.delivery_id for r in landing.land_deliveries(files, target).collect()}
    late = (files.filter(F.col("content").isNotNull()).limit(1)
            .withColumn("delivery_id", F.col("delivery_id") + 10 ** 9)
            .withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 30 DAYS")))
    after = {(r.feed_id, r.member): r.delivery_id for r in landing.land_deliveries(late, target).collect()}
    assert after == first


def stream_result(spark, sf_dir, work, files):
    source = f"{work}/incoming"
    (spark.read.parquet(os.path.join(sf_dir, "feed_files.parquet"))
     .repartitionByRange(files, "delivery_id").write.mode("overwrite").parquet(source))
    return {tuple(r) for r in run_delivery_stream(spark, source, f"{work}/work").collect()}


def test_stream_does_not_depend_on_batches(spark, sf_dir, deliveries, tmp_path):
    one = stream_result(spark, sf_dir, str(tmp_path / "one"), 1)
    four = stream_result(spark, sf_dir, str(tmp_path / "four"), 4)
    assert one == four
    counts = {}
    for d in deliveries:
        key = (d["feed_id"], d["member"])
        counts.setdefault(key, [0, set()])
        counts[key][0] += 1
        if d["content"] is not None:
            counts[key][1].add(d["content"])
    for feed_id, member, _, _, n, distinct in one:
        assert (n, distinct) == (counts[(feed_id, member)][0], len(counts[(feed_id, member)][1]))
    # resuming after the end adds nothing
    again = {tuple(r) for r in run_delivery_stream(
        spark, str(tmp_path / "four" / "incoming"), str(tmp_path / "four" / "work")).collect()}
    assert again == four
    # superseded state versions of a finished run are removed; the newest stays
    assert len(glob.glob(str(tmp_path / "four" / "work" / "state" / "batch=*"))) == 1
