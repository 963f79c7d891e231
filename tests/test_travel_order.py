"""Stops placed in travel order, against every way to place them."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import plain
from golden import DATE, golden_frames
from transitlens.functions.path_matching import match_stops
from transitlens.operators import travel_order
from transitlens.operators.services import DateRange
from transitlens.plans import segments
from transitlens.sources.tables import feed_from_frames, table_schema


def parts(line):
    """The arrays of a line's vertices, as shapes have them."""
    x, y = np.array(line, float).T
    lengths = np.hypot(np.diff(x), np.diff(y))
    cum = np.r_[0.0, np.cumsum(lengths)]
    return x, y, cum, np.r_[lengths, 0.0], float(cum[-1])


def every_way(stops, line):
    """The best measures among all choices of an edge for each stop."""
    options = [plain.edge_places(p, line) for p in stops]
    ways = []
    for way in itertools.product(*options):
        measures = [w[1] for w in way]
        if all(b >= a - 1e-12 for a, b in zip(measures, measures[1:])):
            ways.append((round(sum(w[0] ** 2 for w in way), 9), [round(m, 9) for m in measures]))
    return min(ways, default=None)


def test_matching_equals_trying_every_way():
    draw = np.random.default_rng(5)
    unfit = 0
    for _ in range(150):
        line = [tuple(map(float, p)) for p in draw.integers(0, 4, (6, 2))]
        line = [p for i, p in enumerate(line) if not i or p != line[i - 1]]
        if len(line) < 2:
            continue
        stops = draw.uniform(0, 3, (int(draw.integers(1, 5)), 2)).round(1)
        want = every_way([tuple(p) for p in stops], line)
        got = match_stops(stops[:, 0], stops[:, 1], *parts(line))
        unfit += want is None
        assert (got is None) == (want is None)
        if got:
            assert [round(m, 9) for _, m, _, _ in got] == want[1]
    assert unfit < 30


def test_a_street_travelled_both_ways_keeps_its_order():
    line = [(0, 0), (10, 0), (0, 0)]
    stops = np.array([[2.0, 1.0], [8.0, 1.0], [2.0, -1.0]])
    assert [round(m, 9) for _, m, _, _ in match_stops(stops[:, 0], stops[:, 1], *parts(line))] == [0.1, 0.4, 0.9]
    back = match_stops(np.array([8.0, 2.0]), np.array([0.0, 0.0]), *parts([(0, 0), (10, 0)]))
    assert back is None


def test_a_closed_loop_gives_segments_in_travel_order(spark):
    frames = golden_frames(spark)
    square = [(13.0, 52.0), (13.1, 52.0), (13.1, 52.1), (13.0, 52.1), (13.0, 52.0)]
    frames["shapes"] = spark.createDataFrame([("g1", "H1", y, x, i) for i, (x, y) in enumerate(square)], table_schema("shapes"))
    frames["stops"] = spark.createDataFrame([(f, s, None, s, None, y, x, *[None] * 6) for f, s, x, y in [
        ("g1", "A", 13.0, 52.0), ("g1", "B", 13.1, 52.05), ("g1", "C", 13.0, 52.0)]], table_schema("stops"))
    matched = travel_order.matched_lists(feed_from_frames(spark, frames), DateRange.of(DATE))
    rows = sorted(travel_order.travel_order_segments(matched).collect(), key=lambda r: r["position"])
    assert [(r["start_stop_id"], r["end_stop_id"], r["ntrips"]) for r in rows] == [("A", "B", 2), ("B", "C", 2)]
    paths = [[(p["x"], p["y"]) for p in r["geometry"]] for r in rows]
    assert paths == [[(13.0, 52.0), (13.1, 52.0), (13.1, 52.05)], [(13.1, 52.05), (13.1, 52.1), (13.0, 52.1), (13.0, 52.0)]]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segments_of_whole_tables(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    places, lines, visits = plain.positions(path), plain.shape_points(path), defaultdict(list)
    for r in {tuple(r.items()) for r in plain.rows(path, "stop_times")}:
        r = dict(r)
        visits[r["feed_id"], r["trip_id"]].append((r["stop_sequence"], r["stop_id"]))
    lists = Counter()
    for feed, trip, shape in {(f, t, s) for f, t, _, _, s in plain.bus_trips(path)}:
        stops = tuple(s for _, s in sorted(visits[feed, trip]) if places[feed, s])
        if stops and (feed, shape) in lines:
            lists[feed, shape, stops] += 1
    set_aside = str(tmp_path / "unfit")
    rows = segments.travel_order_segments(spark, path, set_aside=set_aside).collect()
    found = defaultdict(list)
    for r in rows:
        found[r["feed_id"], r["shape_id"], tuple(r["stops"])].append(r)
    unfit = {(r["feed_id"], r["shape_id"], tuple(r["stops"])) for r in spark.read.parquet(set_aside).collect()}
    assert found and set(found) | unfit == {k for k in lists if len(k[2]) > 1} | unfit and not set(found) & unfit
    for key, pairs in found.items():
        pairs.sort(key=lambda r: r["position"])
        assert [r["position"] for r in pairs] == list(range(1, len(key[2])))
        assert {r["ntrips"] for r in pairs} == {lists[key]}
        measures = [pairs[0]["start_measure"], *(r["end_measure"] for r in pairs)]
        assert measures == sorted(measures)
        assert all(a["geometry"][-1] == b["geometry"][0] for a, b in zip(pairs, pairs[1:]))
        # no way to place the stops is closer: sums of squares by a plain table over stops and edges
        best = None
        for stop in key[2]:
            options = plain.edge_places(min(places[key[0], stop]), lines[key[:2]])
            best = [d * d + (0 if best is None else min([b for j, (b, m0) in enumerate(best) if j < i or j == i and m0 <= m],
                                                        default=math.inf)) for i, (d, m, _, _) in enumerate(options)]
            best = list(zip(best, (o[1] for o in options)))
        points = [pairs[0]["geometry"][0], *(r["geometry"][-1] for r in pairs)]
        cost = sum((p["x"] - q[0]) ** 2 + (p["y"] - q[1]) ** 2
                   for p, q in zip(points, (min(places[key[0], s]) for s in key[2])))
        assert math.isclose(cost, min(b for b, _ in best), rel_tol=1e-6, abs_tol=1e-15)
