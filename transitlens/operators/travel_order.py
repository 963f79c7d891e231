"""Segments in the order in which trips travel them, right also on loops and retraced streets.

Trips that list the same stops on the same shape are one row before any geometry is done.
Each such list is then matched to its shape as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.nearest import VERTEX_COLUMNS
from transitlens.functions.path_matching import match_batches
from transitlens.operators.segments import segment_path, shaped_trips, used_lines
from transitlens.operators.services import DateRange
from transitlens.operators.speeds import stop_positions
from transitlens.operators.trips import BUS_ROUTE_TYPES
from transitlens.sources.tables import Feed

PLACE = "struct<edge:int,m:double,p:struct<x:double,y:double>>"


def stop_lists(feed: Feed, trips: DataFrame) -> DataFrame:
    """(feed, date, shape, stops, xs, ys, ntrips): the distinct stop lists of each shape with their trips.

    Visits to stops without a position are left out of a list.
    """
    visit = F.struct("stop_sequence", "stop_id", "px", "py")
    per_trip = (feed.stop_times.join(trips.select("feed_id", "trip_id").distinct(), ["feed_id", "trip_id"], "left_semi")
                .distinct().join(stop_positions(feed.stops), ["feed_id", "stop_id"])
                .groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_list(visit)).alias("visits"))
                .select("feed_id", "trip_id", F.col("visits.stop_id").alias("stops"), F.col("visits.px").alias("xs"),
                        F.col("visits.py").alias("ys")))
    return (trips.join(per_trip, ["feed_id", "trip_id"])
            .groupBy("feed_id", "service_date", "shape_id", "stops", "xs", "ys").agg(F.count("*").alias("ntrips")))


def matched_lists(feed: Feed, days: DateRange, route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Stop lists with the ``places`` of their stops on the shape; null where a list doesn't fit."""
    trips = shaped_trips(feed, days, route_types).select("feed_id", "service_date", "trip_id", "shape_id").distinct()
    lines = used_lines(feed, trips).select("feed_id", "shape_id", "geometry", *VERTEX_COLUMNS, "total")
    lists = stop_lists(feed, trips).join(lines, ["feed_id", "shape_id"])
    places = T.StructField("places", T._parse_datatype_string(f"array<{PLACE}>"))
    return lists.mapInArrow(match_batches, T.StructType([*lists.schema.fields, places])).drop("vx", "vy", "vlen", "xs", "ys")


def travel_order_segments(matched: DataFrame) -> DataFrame:
    """One row per pair of neighbours in each fitting list of ``matched_lists``, numbered along the trip."""
    pairs = (matched.filter(F.col("places").isNotNull())
             .withColumn("position", F.explode(F.slice(F.sequence(F.lit(0), F.size("stops")), 2, F.size("stops") - 1)))
             .withColumns({"start": F.get("places", F.col("position") - 1), "end": F.get("places", F.col("position"))}))
    return pairs.select(
        "feed_id", "service_date", "shape_id", "stops", "position", F.get("stops", F.col("position") - 1).alias("start_stop_id"),
        F.get("stops", F.col("position")).alias("end_stop_id"), F.col("start.m").alias("start_measure"),
        F.col("end.m").alias("end_measure"), "ntrips",
        segment_path(F.col("geometry"), F.col("vcum"), F.col("total"), F.col("start"), F.col("end")).alias("geometry"))
