"""Vehicles, speeds, changes, reach and area against plain Python over whole tables."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import plain
from transitlens.compare import diff_rows
from transitlens.functions.projection import utm_xy
from transitlens.operators import coverage, fleet, reach
from transitlens.plans import network, segments
from transitlens.sources.tables import table_schema

TABLES = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
MODES = {**dict.fromkeys(range(100, 200), 2), **dict.fromkeys(range(400, 500), 1),
         **dict.fromkeys(range(700, 800), 3), **dict.fromkeys(range(900, 1000), 0)}


@pytest.fixture
def path(request, folder):
    return request.getfixturevalue(folder)


def assert_rows(got, want):
    assert want
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)


@TABLES
def test_buses_under_way(spark, path):
    visits, spans = plain.visits_by_trip(path), defaultdict(dict)
    for feed, trip, route, _, _ in plain.bus_trips(path):
        times = visits.get((feed, trip), [])
        starts, ends = [v[3] for v in times if v[3] is not None], [v[2] for v in times if v[2] is not None]
        if starts and ends and min(starts) < max(ends):
            for line in (route, "ALL_LINES"):
                spans[feed, line][trip] = (min(starts), max(ends))
    want = []
    for (feed, line), trips in spans.items():
        counts = {s: sum(a <= s < b for a, b in trips.values()) for s, _ in trips.values()}
        peak = max(counts.values())
        want.append((feed, plain.DAY, line, len(trips), peak, min(s for s, n in counts.items() if n == peak)))
    assert_rows(network.buses_under_way(spark, path).collect(), want)


def test_a_trip_that_ends_as_another_starts_does_not_overlap(spark):
    schema = table_schema("stop_times")
    times = [("1", "8:00:00", 1), ("1", "8:30:00", 2), ("2", "8:30:00", 1), ("2", "9:00:00", 2), ("3", "7:00:00", 1)]
    stop_times = spark.createDataFrame([("g", t, s, s, "A", n, None, None, None) for t, s, n in times], schema)
    trips = spark.createDataFrame([("g", t, "R") for t in "123"], "feed_id string, trip_id string, route_id string")
    found = {r["trip_id"]: (r["start_s"], r["end_s"]) for r in fleet.trip_spans(stop_times, trips).collect()}
    assert found == {"1": (28800, 30600), "2": (30600, 32400)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_interchange_points(spark, path):
    types = defaultdict(set)
    for r in plain.rows(path, "routes"):
        types[r["feed_id"], r["route_id"]].add(MODES.get(r["route_type"], r["route_type"]))
    modes = defaultdict(set)
    for r in plain.running_trips(path):
        modes[r["feed_id"], r["trip_id"]] |= types.get((r["feed_id"], r["route_id"]), set())
    stations, names, known = defaultdict(set), defaultdict(set), set()
    for table in ("stops", "station_stops"):
        for r in plain.rows(path, table):
            if r["parent_station"]:
                stations[r["feed_id"], r["stop_id"]].add(r["parent_station"])
            if table == "stops":
                known.add((r["feed_id"], r["stop_id"]))
                if r["stop_name"] is not None:
                    names[r["feed_id"], r["stop_id"]].add(r["stop_name"])
    at = defaultdict(set)
    for (feed, trip), visits in plain.visits_by_trip(path).items():
        for sequence, stop, _, second in visits:
            if second is None or (feed, stop) not in known:
                continue
            second -= 86400 * (second >= 86400)
            if second < 86400:
                place = min(stations.get((feed, stop), {stop}))
                at[feed, place] |= {(second, trip, stop, sequence, mode) for mode in modes[feed, trip]}
    pairs = Counter()
    for (feed, place), found in at.items():
        for a, b in itertools.combinations(sorted(found), 2):
            if a[1] != b[1] and a[4] != b[4] and b[0] - a[0] <= 600:
                pairs[feed, place, a[0] // 3600] += 1
    want = [(feed, plain.DAY, place, hour, min(names.get((feed, place), {None})), n) for (feed, place, hour), n in pairs.items()]
    assert_rows(network.interchange_points(spark, path).collect(), want)


def earliest(visits, origin, start, last):
    """Arrivals by relaxing every trip until nothing changes."""
    reached, changed = {origin: start}, True
    while changed:
        changed = False
        for trip in visits:
            for a in trip:
                if a[3] is None or a[1] not in reached or a[3] < reached[a[1]]:
                    continue
                for b in trip:
                    if b[0] > a[0] and b[2] is not None and a[3] <= b[2] <= last and b[2] < reached.get(b[1], last + 1):
                        reached[b[1]], changed = b[2], True
    return reached


@TABLES
def test_reachable_stops(spark, path):
    running, by_feed = {(r["feed_id"], r["trip_id"]) for r in plain.running_trips(path)}, defaultdict(list)
    for key, visits in plain.visits_by_trip(path).items():
        if key in running:
            by_feed[key[0]].append(visits)
    origins = {feed: Counter(v[1] for trip in trips for v in trip).most_common(1)[0][0] for feed, trips in by_feed.items()}
    given = spark.createDataFrame(list(origins.items()), "feed_id string, stop_id string")
    want = [(feed, plain.DAY, stop, second, second - 28800) for feed, trips in by_feed.items()
            for stop, second in earliest(trips, origins[feed], 28800, 32400).items()]
    assert_rows(network.reachable_stops(spark, path, origins=given).collect(), want)


def test_reach_with_changes_and_odd_times(spark):
    draw = random.Random(8)
    trips = [[(n, draw.choice("ABCDEFGHIJ"), *((s := 28000 + draw.randrange(4000)), s + draw.randrange(-60, 90)))
              for n in range(draw.randrange(2, 6))] for _ in range(60)]
    columns = ["feed_id", "service_date", "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s"]
    visits = spark.createDataFrame([("g", plain.DAY, str(i), *v) for i, trip in enumerate(trips) for v in trip],
                                   ", ".join(f"{c} {t}" for c, t in zip(columns, "string date string long string long long".split())))
    start = spark.createDataFrame([("g", plain.DAY, "A", 28800)], "feed_id string, service_date date, stop_id string, arrival_s long")
    first = {r["stop_id"]: r["arrival_s"] for r in reach.ride(visits, start).collect()}
    want = {}
    for trip in trips:
        for a, b in itertools.combinations(trip, 2):
            if a[1] == "A" and a[3] >= 28800 and b[2] >= a[3]:
                want[b[1]] = min(b[2], want.get(b[1], b[2]))
    assert first == want


@TABLES
def test_feed_coverage(spark, path):
    running, served = {(r["feed_id"], r["trip_id"]) for r in plain.running_trips(path)}, defaultdict(set)
    for (feed, trip), visits in plain.visits_by_trip(path).items():
        if (feed, trip) in running:
            served[feed] |= {v[1] for v in visits}
    want = {}
    for feed, stops in served.items():
        places = {s: {p for p in plain.positions(path)[feed, s] if abs(p[0]) <= 180 and abs(p[1]) <= 90} for s in stops}
        points = set().union(*places.values())
        if points:
            want[feed] = (sum(map(bool, places.values())), points)
    got = network.feed_coverage_map(spark, path).collect()
    assert {r["feed_id"] for r in got} == set(want)
    for r in got:
        n, points = want[r["feed_id"]]
        xs, ys = zip(*points)
        assert (r["n_stops"], r["min_lon"], r["min_lat"], r["max_lon"], r["max_lat"]) == (n, min(xs), min(ys), max(xs), max(ys))
        hull = [(p["x"], p["y"]) for p in r["hull"]]
        assert hull[0] == min(points) and set(hull) <= points
        if len(hull) > 2:
            for a, b in zip(hull, hull[1:] + hull[:1]):
                assert all(coverage.turn(a, b, p) >= 0 for p in points)


def test_hulls_of_lines_and_single_points():
    assert coverage.convex_hull([(1.0, 2.0)] * 3) == [(1.0, 2.0)]
    # 13.1, 13.2, 13.3 lie on one line as written, though their binary values don't
    assert coverage.convex_hull([(13.2, 52.2), (13.3, 52.3), (13.1, 52.1)]) == [(13.1, 52.1), (13.3, 52.3)]
    square = [(0.0, 0.0), (0.1, 0.0), (0.3, 0.0), (0.3, 0.3), (0.0, 0.3), (0.0, 0.1), (0.2, 0.1)]
    assert coverage.convex_hull(square) == [(0.0, 0.0), (0.3, 0.0), (0.3, 0.3), (0.0, 0.3)]


def length_m(points, zone, south):
    x, y = np.array(points).T
    east, north = utm_xy(x, y, np.full(len(x), zone), np.full(len(x), south))
    return float(np.hypot(np.diff(east), np.diff(north)).sum())


@TABLES
def test_segment_speeds(spark, path):
    lines, places, visits = plain.shape_points(path), plain.positions(path), plain.visits_by_trip(path)
    zones = {(r["feed_id"], r["shape_id"]): r["epsg"] for r in segments.shape_lengths(spark, path).collect()}
    sums = defaultdict(lambda: [0, 0, 0.0])
    for feed, trip, route, direction, shape in plain.bus_trips(path):
        line, merged = lines.get((feed, shape)), defaultdict(list)
        if line is None:
            continue
        for sequence, stop, arrival, departure in visits.get((feed, trip), []):
            merged[sequence, stop].append((arrival, departure))
        stops = [(key[1], *(min((t[i] for t in times if t[i] is not None), default=None) for i in (0, 1)))
                 for key, times in sorted(merged.items())]
        for (a, _, leave), (b, arrive, _) in zip(stops, stops[1:]):
            if leave is None or arrive is None or arrive < leave or not places[feed, a] or not places[feed, b]:
                continue
            if leave - 86400 * (leave >= 86400) >= 86400:
                continue
            (_, m1, e1, p1), (_, m2, e2, p2) = (min(plain.edge_places(min(places[feed, s]), line), key=lambda x: x[0]) for s in (a, b))
            if m2 > m1:
                epsg = zones[feed, shape]
                found = sums[feed, route, direction, a, b]
                found[0] += 1
                found[1] += arrive - leave
                found[2] += length_m([p1, *line[e1 + 1:e2 + 1], p2], epsg % 100, epsg > 32700)
    want = [(feed, plain.DAY, route, direction, a, b, "0:00-24:00", n, 3.6 * metres / s if s else None)
            for (feed, route, direction, a, b), (n, s, metres) in sums.items()]
    assert_rows(network.segment_speeds(spark, path).collect(), want)
