"""Results on the hand-made feed, against values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from golden import DATE, golden_feed
from transitlens.operators import frequency, segments
from transitlens.operators.services import DateRange, active_services


@pytest.fixture(scope="module")
def feed(spark):
    return golden_feed(spark)


@pytest.fixture(scope="module")
def day():
    return DateRange.of(DATE)


def by_stop(df, *cols):
    return {r["stop_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_services(feed, day):
    assert sorted(r.service_id for r in active_services(feed, day).collect()) == ["ADD", "WK"]


def test_bus_stop_frequency(feed, day):
    got = by_stop(frequency.stop_frequency(feed, day), "lines", "ntrips", "headway", "frequency")
    assert got == {"A": ("100, M41", 3, 480, 3 / 24), "B": ("100, M41", 3, 480, 3 / 24),
                   "C": ("M41", 2, 720, 2 / 24)}


def test_all_modes_frequency(feed, day):
    got = by_stop(frequency.stop_frequency(feed, day, route_types=None), "lines", "ntrips", "headway")
    assert got["C"] == ("M41, T1", 3, 480)
    assert got["D"] == ("T1", 1, 1440)


def test_two_windows(feed, day):
    rows = frequency.stop_frequency(feed, day, cutoffs=(0, 12, 24)).collect()
    got = {(r.stop_id, r.window): r.ntrips for r in rows}
    assert got == {("A", "0:00-12:00"): 2, ("B", "0:00-12:00"): 3, ("C", "0:00-12:00"): 2,
                   ("A", "12:00-24:00"): 1}
    # lines cover all windows of the stop
    assert {r.lines for r in rows if r.stop_id == "A"} == {"100, M41"}


def test_snapped_measures(feed, day):
    rows = segments.snapped_stops(feed, day).filter(F.col("shape_id") == "H1").collect()
    got = {r.stop_id: (r.measure, r.snap.x, r.snap.y) for r in rows}
    assert got["A"][0] == 0.0
    assert math.isclose(got["B"][0], 1 / 3, rel_tol=1e-9)
    assert math.isclose(got["B"][1], 13.01, rel_tol=1e-12) and math.isclose(got["B"][2], 52.0)
    assert got["C"][0] == 1.0


def test_route_segments(feed, day):
    rows = segments.route_segments(feed, day).collect()
    got = {(r.route_short_name, r.segment_id): [(round(p.x, 9), round(p.y, 9)) for p in r.geometry]
           for r in rows}
    assert got == {("M41", "A - B"): [(13.0, 52.0), (13.01, 52.0)],
                   ("M41", "B - C"): [(13.01, 52.0), (13.02, 52.0), (13.02, 52.01)],
                   ("100", "A - B"): [(13.0, 52.0), (13.01, 52.0)]}
    names = {r.segment_id: r.segment_name for r in rows}
    assert names["B - C"] == "Beta - Gamma"


def test_segment_frequency_and_totals(feed, day):
    per_line, totals, _ = segments.line_frequency(feed, day)
    lines = {(r.route_id, r.segment_id): r.ntrips for r in per_line.collect()}
    assert lines == {("R1", "A - B"): 2, ("R1", "B - C"): 2, ("R2", "A - B"): 1}
    tot = {r.segment_id: r.ntrips for r in totals.collect()}
    assert tot == {"A - B": 3, "B - C": 2}
    layer = segments.with_all_lines(per_line, totals).collect()
    assert {r.direction_id for r in layer} == {"0", "NA"}


def test_totals_equal_sum_of_lines(feed, day):
    per_line, totals, _ = segments.line_frequency(feed, day)
    sums = {}
    for r in per_line.collect():
        sums[(r.segment_id, r.window)] = sums.get((r.segment_id, r.window), 0) + r.ntrips
    assert sums == {(r.segment_id, r.window): r.ntrips for r in totals.collect()}


def test_adjacent_segments_share_endpoints(feed, day):
    rows = segments.route_segments(feed, day).filter(F.col("shape_id") == "H1").collect()
    ordered = sorted(rows, key=lambda r: r.start_measure)
    for a, b in zip(ordered, ordered[1:]):
        assert a.geometry[-1] == b.geometry[0]


def test_dates_with_the_same_patterns_share_their_segments(feed, day):
    some = DateRange.of(day.first, day.first + dt.timedelta(days=2))
    found = segments.dated_segments(feed, some).collect()
    assert any(len(row["dates"]) > 1 for row in found)
    got = sorted(map(str, segments.route_segments(feed, some).select(sorted(segments.route_segments(feed, day).columns)).collect()))
    single = [segments.route_segments(feed, DateRange.of(d)) for d in some.dates]
    assert got == sorted(str(row) for df in single for row in df.select(sorted(df.columns)).collect())
