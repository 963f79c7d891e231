"""Column functions: times, windows, UTM zones and projection."""

import math

import pytest
from pyspark.sql import functions as F

import numpy as np
import pyarrow as pa

from transitlens.functions import nearest
from transitlens.functions.geometry import utm_epsg, utm_zone
from transitlens.functions.projection import utm_xy, with_utm_length
from transitlens.functions.times import to_hms, to_seconds, wrap_once
from transitlens.functions.windows import hour_label, window_table


def test_time_parsing(spark):
    texts = ["8:05:00", "08:05:00", "25:10:00", "48:00:00", "", None, "7:5", "12:60:00", "x1:00:00",
             "123:00:01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_seconds(F.col("t")).alias("s"),
                     wrap_once(to_seconds(F.col("t"))).alias("d")).collect()
    got = {r.t: (r.s, r.d) for r in rows}
    assert got["8:05:00"] == (29100, 29100)
    assert got["08:05:00"] == (29100, 29100)
    assert got["25:10:00"] == (90600, 4200)
    assert got["48:00:00"] == (172800, 86400)
    assert got["123:00:01"] == (442801, 442801 - 86400)
    for bad in ["", None, "7:5", "12:60:00", "x1:00:00"]:
        assert got[bad] == (None, None)


def test_hms_text(spark):
    df = spark.createDataFrame([(29100,), (90600,), (5,)], "s bigint")
    assert [r.t for r in df.select(to_hms(F.col("s")).alias("t")).collect()] == \
        ["8:05:00", "25:10:00", "0:00:05"]


def test_window_labels():
    assert [w.label for w in window_table((0, 24))] == ["0:00-24:00"]
    assert [w.label for w in window_table((6, 6.5, 26))] == ["6:00-6:30", "6:30-2:00"]
    assert [(w.start_s, w.end_s) for w in window_table((6, 6.5, 26))] == [(21600, 23400), (23400, 93600)]
    assert hour_label(86400) == "24:00"
    with pytest.raises(ValueError):
        window_table((6, 6))
    with pytest.raises(ValueError):
        window_table((6,))


def test_utm_zones(spark):
    points = [(13.4, 52.5, 32633), (151.2, -33.9, 32756), (5.0, 60.0, 32632), (2.0, 60.0, 32631),
              (15.0, 78.0, 32633), (25.0, 78.0, 32635), (40.0, 78.0, 32637), (5.0, 78.0, 32631),
              (-0.1, 51.5, 32630), (-58.4, -34.6, 32721)]
    df = spark.createDataFrame([(x, y) for x, y, _ in points], "lon double, lat double")
    got = [r.e for r in df.select(utm_epsg(utm_zone(F.col("lon"), F.col("lat")), F.col("lat"))
                                  .alias("e")).collect()]
    assert got == [e for _, _, e in points]


def snyder_utm(lon, lat, zone, south):
    """Transverse Mercator by the classic series of Snyder (1987), a different formulation."""
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi, lam0 = math.radians(lat), math.radians((zone - 1) * 6 - 180 + 3)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = (math.radians(lon) - lam0) * math.cos(phi)
    m = a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))
    x = k0 * n * (aa + (1 - t + c) * aa ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120)
    y = k0 * (m + n * math.tan(phi) * (aa * aa / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
                                       + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return x + 500000.0, y + (10000000.0 if south else 0.0)


def test_utm_projection_agrees_with_an_independent_series():
    points = [(13.4, 52.5, 33, False), (151.2, -33.9, 56, True), (9.0, 0.0, 32, False),
              (10.5, 48.1, 32, False), (-70.0, -30.0, 19, True), (100.3, 13.7, 47, False)]
    lon, lat, zone, south = (np.array(c) for c in zip(*points))
    e, n = utm_xy(lon.astype(float), lat.astype(float), zone, south)
    for i, (x, y, z, s) in enumerate(points):
        want_e, want_n = snyder_utm(x, y, z, s)
        assert abs(e[i] - want_e) < 0.01 and abs(n[i] - want_n) < 0.01, (points[i], e[i], n[i])
    assert abs(e[2] - 500000.0) < 1e-6 and abs(n[2]) < 1e-6


def test_line_lengths_in_metres(spark):
    rows = [([(9.0, 0.0), (9.0, 0.001), (9.001, 0.001)], 32, False), ([(13.4, 52.5)], 33, False),
            ([], 33, False), ([(151.2, -33.9), (151.21, -33.9)], 56, True)]
    df = spark.createDataFrame(
        [([{"x": x, "y": y} for x, y in g], z, s) for g, z, s in rows],
        "geometry array<struct<x: double, y: double>>, zone int, south boolean")
    got = [r.m for r in with_utm_length(df, "geometry", "zone", "south", "m").collect()]
    for (g, z, s), m in zip(rows, got):
        want = 0.0
        for (x0, y0), (x1, y1) in zip(g, g[1:]):
            e0, n0 = snyder_utm(x0, y0, z, s)
            e1, n1 = snyder_utm(x1, y1, z, s)
            want += math.hypot(e1 - e0, n1 - n0)
        assert abs(m - want) < 1e-3


def test_long_lines_are_worked_on_in_parts(monkeypatch):
    monkeypatch.setattr(nearest, "MOST_VERTICES", 10)
    sizes = [4, 4, 4, 25, 0, 3, 7, 1]
    batch = pa.RecordBatch.from_pydict({
        **{c: [[float(i * (i + k)) for i in range(n)] for n in sizes] for k, c in enumerate(nearest.VERTEX_COLUMNS)},
        "px": [3.0] * len(sizes), "py": [5.0] * len(sizes), "total": [9.0] * len(sizes)})
    parts = list(nearest.parts_of(batch, "vx"))
    assert [part.num_rows for part in parts] == [2, 1, 1, 3, 1]
    whole = nearest.nearest_in_batch(batch).to_pylist()
    assert [row for part in nearest.nearest_batches([batch]) for row in part.to_pylist()] == whole
