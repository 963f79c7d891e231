"""From raw deliveries to finished map layers, and what new versions change.

The deliveries are made up: the hand-worked feed of ``golden`` written as CSV text.
"""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from golden import golden_frames
from test_deliveries import python_fields
from transitlens.functions.geometry import from_wkt, to_wkt
from transitlens.sources.tables import TABLE_COLUMNS
from transitlens.sources.versions import version_changes

FILES = "delivery_id long, feed_id string, archive string, member string, received_at timestamp, content string"


def csv_text_of(frame):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    names = frame.columns[1:]
    writer.writerow(names)
    for row in frame.collect():
        writer.writerow(["" if row[n] is None else int(row[n]) if isinstance(row[n], bool) else row[n] for n in names])
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Feed g1 whole with an older version of its trips, g2 with stops alone, g3 with a failed transfer."""
    at = dt.datetime(2023, 9, 1)
    texts = {t: csv_text_of(f) for t, f in golden_frames(spark).items()}
    rows = [(i, "g1", "a.zip", f"{t}.txt", at, text) for i, (t, text) in enumerate(texts.items())]
    rows += [(90, "g1", "a.zip", "trips.txt", at - dt.timedelta(1), "trip_id\nold\n"),
             (91, "g2", "b.zip", "stops.txt", at, texts["stops"]), (92, "g3", "c.zip", "stops.txt", at, None)]
    path = str(tmp_path_factory.mktemp("deliveries"))
    spark.createDataFrame(rows, FILES).write.parquet(f"{path}/feed_files.parquet")
    return path


def test_geometry_survives_its_text(spark):
    point, line = "struct<x:double,y:double>", "array<struct<x:double,y:double>>"
    values = [((1.5, -2.25), [(0.1, 0.2), (1e-7, 123.456789012345)]), ((None, None), []), (None, None),
              ((None, 3.0), [(179.99999999999997, 4.9e-324)])]
    frame = spark.createDataFrame(values, f"p {point}, l {line}")
    types = {c: frame.schema[c].dataType for c in "pl"}
    back = frame.select(*[from_wkt(to_wkt(F.col(c), types[c]), types[c]).alias(c) for c in "pl"])
    assert back.collect() == frame.collect()
    texts = frame.select(to_wkt(F.col("p"), types["p"]).alias("p")).collect()
    assert [r.p for r in texts][:3] == ["POINT (1.5 -2.25)", "POINT EMPTY", None]


def plain_records(content, table):
    lines = [x.removesuffix("\r") for x in content.split("\n")]
    header = [h.strip() for h in python_fields(lines[0].lstrip("﻿"))]
    found = set()
    for line in lines[1:]:
        fields = python_fields(line) if line.strip() else None
        if fields is not None and len(fields) == len(header):
            found.add(tuple(dict(zip(reversed(header), reversed(fields))).get(c) or None for c, _ in TABLE_COLUMNS[table][1:]))
    return found


def test_order_of_columns_quotes_and_line_ends_are_no_change(spark):
    at = dt.datetime(2023, 9, 1)
    texts = ["stop_id,stop_name,odd\nA,Alpha,1\nB,,2\n", "﻿stop_name,stop_id\r\n\"Alpha\",A\r\n,B\r\n,B\r\nx,y,z\r\n",
             "stop_id,stop_name\nA,alpha\n", "stop_id\n"]
    rows = [(i, "g", "a.zip", "stops.txt", at + dt.timedelta(i), text) for i, text in enumerate(texts)]
    rows.append((9, "g", "a.zip", "notes.txt", at, "stop_id\nA\n"))
    got = sorted(tuple(r)[2:] for r in version_changes(spark.createDataFrame(rows, FILES)).collect())
    assert got == [(1, 0, 0, 0, 2), (2, 1, 1, 2, 0), (3, 2, 0, 1, 0)]
