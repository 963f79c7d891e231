"""Jobs over a stored feed, against values worked out by hand for the made-up feed of golden.py."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from golden import DATE, golden_frames
from transitlens.plans import quality, segments, stops
from transitlens.sources import archives, landing
from transitlens.sources.tables import WEEKDAYS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("feed"))
    for name, frame in golden_frames(spark).items():
        frame.write.parquet(f"{target}/{name}.parquet")
    return target


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_segments_of_every_mode(spark, folder):
    got = rows(segments.route_segments_all_modes(spark, folder), "route_short_name", "route_type", "segment_id")
    assert got == [("100", 3, "A - B"), ("M41", 700, "A - B"), ("M41", 700, "B - C")]


def test_segment_frequency_of_every_mode(spark, folder):
    got = rows(segments.segment_frequency_all_modes(spark, folder), "route_id", "segment_id", "ntrips")
    assert got == [("ALL_LINES", "A - B", 3), ("ALL_LINES", "B - C", 2),
                   ("R1", "A - B", 2), ("R1", "B - C", 2), ("R2", "A - B", 1)]


def test_headway_and_busiest_segments(spark, folder):
    got = rows(segments.all_lines_headway(spark, folder), "segment_id", "ntrips", "min_per_trip")
    assert got == [("A - B", 3, 480), ("B - C", 2, 720)]
    assert rows(segments.busiest_segments(spark, folder, k=1), "rank", "segment_id", "ntrips") == [(1, "A - B", 3)]


def test_segment_totals_of_two_dates(spark, folder):
    # on the second date t1, t3 and t4 run
    got = rows(segments.segment_frequency_date_range(spark, folder, DATE, "2023-11-28"),
               "service_date", "segment_id", "ntrips")
    one, two = dt.date(2023, 11, 27), dt.date(2023, 11, 28)
    assert got == [(one, "A - B", 3), (one, "B - C", 2), (two, "A - B", 3), (two, "B - C", 2)]


def test_kilometres(spark, folder):
    # at 52 degrees north 0.01 degrees are 0.687 km to the east and 1.113 km to the north
    lengths = {r.route_id: r.length_km for r in segments.line_lengths(spark, folder).collect()}
    assert lengths == {"R1": pytest.approx(0.687 * 2 + 1.113, rel=0.003), "R2": pytest.approx(0.687, rel=0.003)}
    driven = {r.route_id: r.vehicle_km for r in segments.line_vehicle_km(spark, folder).collect()}
    assert driven == {"R1": pytest.approx(2 * lengths["R1"], rel=1e-3), "R2": pytest.approx(lengths["R2"], rel=1e-3)}


def test_reports_leave_their_layer(spark, folder, tmp_path):
    for job in (stops.stop_frequency, segments.route_segments, segments.all_lines_segment_frequency):
        target = tmp_path / job.__name__
        found = job(spark, folder, target=str(target))
        assert os.path.isdir(target / "feed_id=g1" / f"service_date={DATE}")
        assert spark.read.parquet(str(target)).where("crs = 'EPSG:4326'").count() == found.count() > 0


def write_archive(spark, path):
    """The made-up feed as a zip of CSV files."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for table, frame in golden_frames(spark).items():
            data = frame.drop("feed_id").withColumns(
                {d: F.col(d).cast("int") for d in WEEKDAYS if d in frame.columns}).toPandas()
            archive.writestr(f"{table}.txt", data.convert_dtypes().to_csv(index=False))


def test_from_archives_to_frequency(spark, folder, tmp_path):
    drop, table, landed = (str(tmp_path / x) for x in ("drop", "deliveries", "landed"))
    write_archive(spark, f"{drop}/berlin/gtfs.zip")
    write_archive(spark, f"{drop}/paris/gtfs.zip")
    found = archives.ingest_archives(spark, drop, table)
    assert rows(found.select("feed_id").distinct(), "feed_id") == [("berlin/gtfs",), ("paris/gtfs",)]
    want = rows(stops.stop_frequency(spark, folder), "stop_id", "lines", "ntrips", "stop_name")
    landing.land_deliveries(found, landed)
    assert os.listdir(f"{landed}/_staging") == []
    got = stops.stop_frequency(spark, landed)
    for feed in ("berlin/gtfs", "paris/gtfs"):
        assert rows(got.where(F.col("feed_id") == feed), "stop_id", "lines", "ntrips", "stop_name") == want
    # the same archives again add nothing, a replaced one is a new delivery
    before = found.count()
    assert archives.ingest_archives(spark, drop, table).count() == before
    os.utime(f"{drop}/paris/gtfs.zip", (2e9, 2e9))
    assert archives.ingest_archives(spark, drop, table).count() == before * 3 // 2


def test_validation_keeps_feed_ids_as_text(spark, tmp_path):
    for table, frame in golden_frames(spark).items():
        # one more stop time, of a trip that does not exist
        if table == "stop_times":
            frame = frame.union(frame.limit(1).withColumn("trip_id", F.lit("nowhere")))
        frame.withColumn("feed_id", F.lit("007")).write.parquet(f"{tmp_path}/{table}.parquet")
    report = quality.feed_validation(spark, str(tmp_path))
    assert {r.feed_id for r in report.collect()} == {"007"}
