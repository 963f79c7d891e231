"""The area that a feed's served stops cover: bounding box and convex hull.

Hulls merge: each task reduces its stops to the corners of their hull, and a feed's hull is
that of its tasks' corners.  So few points per feed meet, however many stops it has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.services import DateRange
from transitlens.operators.trips import trips_on_date
from transitlens.sources.tables import Feed

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HULL = "array<struct<x:double,y:double>>"
Point = tuple[float, float]


def turn(a: Point, b: Point, c: Point) -> float:
    """Positive for a left turn at ``b``, 0 if the three points lie on one line as their decimals are written."""
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > 1e-9 * (abs(left) + abs(right)):
        return left - right
    ax, ay, bx, by, cx, cy = (Fraction(repr(v)) for v in (*a, *b, *c))
    return float((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def convex_hull(points: Iterable[Point]) -> list[Point]:
    """Corners counter-clockwise from the leftmost point, the lowest of several; none on a side."""
    # adding 0.0 makes -0.0 the same as 0.0
    ordered = sorted({(x + 0.0, y + 0.0) for x, y in points})
    if len(ordered) < 3:
        return ordered

    def chain(rows: Iterable[Point]) -> list[Point]:
        kept: list[Point] = []
        for p in rows:
            while len(kept) > 1 and turn(kept[-2], kept[-1], p) <= 0:
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return chain(ordered) + chain(reversed(ordered))


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    hull = convex_hull((p["x"], p["y"]) for points in rows["hull"] for p in points)
    return pd.DataFrame({"feed_id": [first["feed_id"]], "service_date": [first["service_date"]],
                         "n_stops": [int(rows["n_stops"].sum())], "hull": [[{"x": x, "y": y} for x, y in hull]]})


def _merged_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(["feed_id", "service_date"], sort=False):
            yield _merged(rows)


def served_positions(feed: Feed, days: DateRange) -> DataFrame:
    """Stops that a running trip of any mode visits, one row each with all their valid positions."""
    trips = trips_on_date(feed, days).select("feed_id", "service_date", "trip_id").distinct()
    served = (feed.stop_times.select("feed_id", "trip_id", "stop_id").join(trips, ["feed_id", "trip_id"])
              .select("feed_id", "service_date", "stop_id").distinct())
    valid = F.col("stop_lon").between(-180, 180) & F.col("stop_lat").between(-90, 90)
    places = (feed.stops.filter(valid).groupBy("feed_id", "stop_id")
              .agg(F.collect_set(F.struct(F.col("stop_lon").alias("x"), F.col("stop_lat").alias("y"))).alias("hull")))
    return served.join(places, ["feed_id", "stop_id"])


def coverage(feed: Feed, days: DateRange) -> DataFrame:
    """Per feed and date: served stops with a position, their bounding box and convex hull in degrees."""
    schema = f"feed_id string, service_date date, n_stops long, hull {HULL}"
    stops = served_positions(feed, days).select("feed_id", "service_date", F.lit(1).alias("n_stops"), "hull")
    merged = (stops.mapInPandas(_merged_in_task, schema).groupBy("feed_id", "service_date").applyInPandas(_merged, schema))
    return merged.select("feed_id", "service_date", "n_stops",
                         F.array_min("hull.x").alias("min_lon"), F.array_min("hull.y").alias("min_lat"),
                         F.array_max("hull.x").alias("max_lon"), F.array_max("hull.y").alias("max_lat"), "hull")
