"""Plain Python versions of timetable rules, for results to be compared with."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

DAY = dt.date(2023, 11, 27)
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def rows(folder, table):
    path = os.path.join(folder, f"{table}.parquet")
    return pq.read_table(path).to_pylist() if os.path.exists(path) else []


def seconds(text):
    found = re.fullmatch(r"([0-9]+):([0-5][0-9]):([0-5][0-9])", text or "")
    return int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3]) if found else None


def running_services(folder, day=DAY):
    """(feed, service) pairs that run on the day."""
    key, flag = day.strftime("%Y%m%d"), WEEKDAYS[day.weekday()]
    runs = {(r["feed_id"], r["service_id"]) for r in rows(folder, "calendar")
            if r[flag] and r["start_date"] <= key <= r["end_date"]}
    dates = [r for r in rows(folder, "calendar_dates") if r["date"] == key]
    runs |= {(r["feed_id"], r["service_id"]) for r in dates if r["exception_type"] == 1}
    return runs - {(r["feed_id"], r["service_id"]) for r in dates if r["exception_type"] == 2}


def running_trips(folder):
    services = running_services(folder)
    return [r for r in rows(folder, "trips") if (r["feed_id"], r["service_id"]) in services]


def bus_trips(folder):
    """Distinct (feed, trip, route, direction, shape) of running bus trips."""
    buses = {(r["feed_id"], r["route_id"]) for r in rows(folder, "routes") if r["route_type"] in (3, 700)}
    return {(r["feed_id"], r["trip_id"], r["route_id"], r["direction_id"], r["shape_id"])
            for r in running_trips(folder) if (r["feed_id"], r["route_id"]) in buses}


def visits_by_trip(folder):
    """Distinct (sequence, stop, arrival, departure) of each (feed, trip), in that order."""
    found = defaultdict(set)
    for r in rows(folder, "stop_times"):
        found[r["feed_id"], r["trip_id"]].add(
            (r["stop_sequence"], r["stop_id"], seconds(r["arrival_time"]), seconds(r["departure_time"])))
    return {k: sorted(v, key=lambda x: (x[0], x[1], x[2] is None, x[2], x[3] is None, x[3])) for k, v in found.items()}


def positions(folder):
    """All positions of each (feed, stop)."""
    found = defaultdict(set)
    for r in rows(folder, "stops"):
        if r["stop_lon"] is not None and r["stop_lat"] is not None:
            found[r["feed_id"], r["stop_id"]].add((r["stop_lon"], r["stop_lat"]))
    return found


def shape_points(folder):
    """Vertices of each (feed, shape) without repeats in a row; at least two."""
    found = defaultdict(set)
    for r in rows(folder, "shapes"):
        found[r["feed_id"], r["shape_id"]].add((r["shape_pt_sequence"], r["shape_pt_lat"], r["shape_pt_lon"]))
    lines = {}
    for key, points in found.items():
        line = []
        for _, lat, lon in sorted(points):
            if not line or line[-1] != (lon, lat):
                line.append((lon, lat))
        if len(line) > 1:
            lines[key] = line
    return lines


def edge_places(p, line):
    """(distance, measure, edge, point) of the point nearest to ``p`` on every edge, as on the whole line."""
    lengths = [((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2) ** 0.5 for a, b in zip(line, line[1:])]
    total, before, found = sum(lengths), 0.0, []
    for i, (a, b) in enumerate(zip(line, line[1:])):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = min(max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy), 0.0), 1.0)
        q = (a[0] + t * dx, a[1] + t * dy)
        found.append((((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) ** 0.5, (before + t * lengths[i]) / total, i, q))
        before += lengths[i]
    return found
