"""Scheduled speed between consecutive stops.

Times are summed per line, shape and pair of stops before any geometry is needed; each stop
of a shape is then placed on it once, in metres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.linear_reference import (PLACE_FIELDS, metres_between, with_places,
                                                    with_running_metres)
from transitlens.functions.nearest import VERTEX_COLUMNS
from transitlens.functions.times import to_seconds
from transitlens.functions.windows import DEFAULT_CUTOFFS, placed, window_label, window_table
from transitlens.operators.segments import shaped_trips, used_lines
from transitlens.operators.services import DateRange
from transitlens.operators.trips import BUS_ROUTE_TYPES
from transitlens.session import reusable
from transitlens.sources.tables import Feed

SPEED_KEYS = ["feed_id", "service_date", "route_id", "direction_id", "start_stop_id", "end_stop_id"]


def stop_positions(stops: DataFrame) -> DataFrame:
    """One position per stop with any, the smallest (longitude, latitude)."""
    return (stops.filter(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull())
            .groupBy("feed_id", "stop_id").agg(F.min(F.struct("stop_lon", "stop_lat")).alias("p"))
            .select("feed_id", "stop_id", F.col("p.stop_lon").alias("px"), F.col("p.stop_lat").alias("py")))


def timed_pairs(stop_times: DataFrame, trips: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Per line, shape, pair of neighbouring stops and window: traversals and their seconds.

    Rows of a trip with equal sequence and stop are one visit.  The window is that of the
    departure; pairs without a time, or that arrive before they leave, drop.
    """
    windows = window_table(cutoffs)
    along = W.partitionBy("feed_id", "trip_id").orderBy("stop_sequence", "stop_id")
    visits = (stop_times.join(trips.select("feed_id", "trip_id").distinct(), ["feed_id", "trip_id"], "left_semi")
              .groupBy("feed_id", "trip_id", "stop_sequence", "stop_id")
              .agg(F.min(to_seconds(F.col("arrival_time"))).alias("arrival_s"),
                   F.min(to_seconds(F.col("departure_time"))).alias("departure_s")))
    pairs = (visits.withColumn("next", F.lead(F.struct("stop_id", "arrival_s")).over(along))
             .withColumn("seconds", F.col("next.arrival_s") - F.col("departure_s"))
             .withColumn("window_idx", placed(F.col("departure_s"), cutoffs, windows)["idx"])
             .filter((F.col("seconds") >= 0) & F.col("window_idx").isNotNull())
             .select("feed_id", "trip_id", F.col("stop_id").alias("start_stop_id"),
                     F.col("next.stop_id").alias("end_stop_id"), "window_idx", "seconds"))
    return (pairs.join(trips, ["feed_id", "trip_id"]).groupBy(*SPEED_KEYS, "shape_id", "window_idx")
            .agg(F.count("*").alias("traversals"), F.sum("seconds").alias("seconds"))
            .withColumn("window", window_label(F.col("window_idx"), windows)))


def segment_speeds(feed: Feed, days: DateRange, cutoffs: Sequence[float] = DEFAULT_CUTOFFS,
                   route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Kilometres an hour between consecutive stops per line, direction and window.

    The way is measured along the trip's shape; pairs whose second stop doesn't lie further
    along it drop.  The speed is null where no time passes.
    """
    trips = reusable(shaped_trips(feed, days, route_types)
                     .select("feed_id", "service_date", "trip_id", "route_id", "direction_id", "shape_id").distinct())
    pairs = reusable(timed_pairs(feed.stop_times, trips, cutoffs))
    lines = with_running_metres(used_lines(feed, trips).select("feed_id", "shape_id", *VERTEX_COLUMNS, "total"))
    stops = pairs.select("feed_id", "shape_id", F.explode(F.array("start_stop_id", "end_stop_id")).alias("stop_id")).distinct()
    places = with_places(stops.join(stop_positions(feed.stops), ["feed_id", "stop_id"]).join(lines, ["feed_id", "shape_id"]))
    places = reusable(places.select("feed_id", "shape_id", "stop_id", F.struct(*[n for n, _ in PLACE_FIELDS]).alias("place")))
    measured = pairs
    for end in ("start", "end"):
        measured = measured.join(places.withColumnsRenamed({"stop_id": f"{end}_stop_id", "place": end}),
                                 ["feed_id", "shape_id", f"{end}_stop_id"])
    metres = metres_between(F.col("start"), F.col("end"))
    seconds = F.sum("seconds")
    return (measured.filter(F.col("end.measure") > F.col("start.measure")).groupBy(*SPEED_KEYS, "window_idx", "window")
            .agg(F.sum("traversals").alias("traversals"),
                 F.when(seconds > 0, 3.6 * F.sum(metres * F.col("traversals")) / seconds).alias("speed_kmh")))
