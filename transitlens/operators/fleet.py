"""How many vehicles the timetable has on the road at once.

Each trip adds one vehicle when it starts and takes one away when it ends.  These events
are summed per second first, so the running count of even the largest feed walks over no
more rows than a service day has seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.times import to_seconds
from transitlens.operators.segments import ALL_LINES_ID
from transitlens.operators.services import DateRange
from transitlens.operators.trips import BUS_ROUTE_TYPES, mode_trips
from transitlens.sources.tables import Feed


def trip_spans(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with the seconds from their earliest departure to their latest arrival.

    Times past midnight stay as they are.  Trips without either time, or that end no later
    than they start, drop.
    """
    times = (stop_times.join(trips.select("feed_id", "trip_id").distinct(), ["feed_id", "trip_id"], "left_semi")
             .groupBy("feed_id", "trip_id")
             .agg(F.min(to_seconds(F.col("departure_time"))).alias("start_s"),
                  F.max(to_seconds(F.col("arrival_time"))).alias("end_s"))
             .filter(F.col("start_s") < F.col("end_s")))
    return trips.join(times, ["feed_id", "trip_id"])


def vehicles_under_way(feed: Feed, days: DateRange,
                       route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Per line, and for all lines of a feed: trips, the most of them under way at once, and since when.

    A trip that ends in the second in which another starts doesn't overlap it.
    """
    keys = ["feed_id", "service_date", "route_id"]
    trips = trip_spans(feed.stop_times, mode_trips(feed, days, route_types).select(*keys, "trip_id").distinct())
    # a trip of several lines is one vehicle of the whole feed
    lines = (trips.groupBy("feed_id", "service_date", "trip_id", "start_s", "end_s")
             .agg(F.collect_set("route_id").alias("routes"))
             .select("feed_id", "service_date", "start_s", "end_s",
                     F.explode(F.array_append("routes", F.lit(ALL_LINES_ID))).alias("route_id")))
    events = lines.select(*keys, F.inline(F.array(
        F.struct(F.col("start_s").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end_s").alias("second"), F.lit(-1).alias("change")))))
    per_second = events.groupBy(*keys, "second").agg(F.sum("change").alias("change"),
                                                     F.count_if(F.col("change") > 0).alias("starts"))
    so_far = W.partitionBy(*keys).orderBy("second").rowsBetween(W.unboundedPreceding, W.currentRow)
    most = F.max(F.struct(F.col("under_way"), (-F.col("second")).alias("earliest")))
    return (per_second.withColumn("under_way", F.sum("change").over(so_far))
            .groupBy(*keys).agg(F.sum("starts").alias("ntrips"), most.alias("most"))
            .select(*keys, "ntrips", F.col("most.under_way").alias("peak"), (-F.col("most.earliest")).alias("peak_s")))
