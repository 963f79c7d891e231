"""Trips that run on given dates, optionally restricted to some modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.services import DateRange, active_services
from transitlens.session import reusable, spread
from transitlens.sources.tables import Feed

# Route types counted as bus: the basic bus code and the extended "bus service"
# code.  Other extended bus codes (701-716) are deliberately not counted.
BUS_ROUTE_TYPES = (3, 700)

TRIP_COLUMNS = ["feed_id", "service_date", "trip_id", "route_id", "service_id",
                "direction_id", "shape_id"]


def trips_on_date(feed: Feed, days: DateRange) -> DataFrame:
    """Distinct trips rows whose service runs, one row per trips row and date."""
    return _running_rows(feed.trips.distinct(), feed, days)


def _running_rows(trips: DataFrame, feed: Feed, days: DateRange) -> DataFrame:
    return trips.join(active_services(feed, days), ["feed_id", "service_id"]).select(*TRIP_COLUMNS)


def route_rows(routes: DataFrame, route_types: Sequence[int] | None) -> DataFrame:
    """Distinct routes rows of the given types (all types when ``route_types`` is None)."""
    rows = routes.select("feed_id", "route_id", "route_short_name", "route_type").distinct()
    if route_types is not None:
        rows = rows.filter(F.col("route_type").isin(*route_types))
    return rows


def mode_trips(feed: Feed, days: DateRange,
               route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Running trips joined to their routes of the given types; unknown routes drop.

    One row per distinct combination of a running trips row and a matching
    routes row, carrying ``route_short_name`` and ``route_type``.
    """
    # copies of a trips row collapse in the final distinct, which is pre-aggregated on
    # every partition, so trips are not made distinct first
    return (_running_rows(feed.trips, feed, days)
            .join(route_rows(feed.routes, route_types), ["feed_id", "route_id"])
            .select("feed_id", "service_date", "trip_id", "route_id", "route_short_name",
                    "route_type", "service_id", "direction_id", "shape_id")
            .distinct())


def trip_kinds(feed: Feed, days: DateRange, route_types: Sequence[int] | None,
               columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(feed_id, trip_id, kind)`` and ``(feed_id, kind, service_date, *columns)``: trips and what their kinds run as.

    Trips are of one kind if they have the same services, routes and other given ``columns`` in the
    trips table.  So visits can be counted per kind, and only the counts meet the dates.
    """
    own = ["service_id", "route_id", *[c for c in columns if c in ("direction_id", "shape_id")]]
    active, routes = active_services(feed, days), route_rows(feed.routes, route_types)
    kinds = (feed.trips.join(active, ["feed_id", "service_id"], "left_semi").join(routes, ["feed_id", "route_id"], "left_semi")
             .groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_set(F.struct(*own))).alias("kind")))
    runs = (kinds.select("feed_id", "kind").distinct().select("feed_id", "kind", F.inline("kind"))
            .join(active, ["feed_id", "service_id"]).join(routes, ["feed_id", "route_id"])
            .select("feed_id", "kind", "service_date", *columns).distinct())
    return kinds, runs


def numbered_kinds(feed: Feed, days: DateRange, route_types: Sequence[int] | None,
               columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(feed_id, trip_id, kind)`` and ``(feed_id, kind, service_date, *columns)``: trips and what their kinds run as.

    Trips are of one kind if they run on the same of the ``days``, with the same ``columns``.  So visits
    can be counted per kind, and only the counts meet the dates.  A kind is a number of
    its own in all feeds, as every visit carries it.
    """
    own = ["service_id", "route_id", *[c for c in columns if c in ("direction_id", "shape_id")]]
    active, routes = active_services(feed, days), route_rows(feed.routes, route_types)
    listed = reusable(feed.trips.join(active, ["feed_id", "service_id"], "left_semi")
                      .join(routes, ["feed_id", "route_id"], "left_semi")
                      .groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_set(F.struct(*own))).alias("rows")))
    dated = (listed.select("feed_id", "rows").distinct().select("feed_id", "rows", F.inline("rows"))
             .join(active, ["feed_id", "service_id"]).join(routes, ["feed_id", "route_id"])
             .groupBy("feed_id", "rows")
             .agg(F.array_sort(F.collect_set(F.struct("service_date", *columns))).alias("runs")))
    named = reusable(dated.select("feed_id", "runs").distinct().withColumn("kind", F.monotonically_increasing_id()))
    kinds = (spread(listed, "feed_id", "rows").join(dated.join(named, ["feed_id", "runs"]).select("feed_id", "rows", "kind"), ["feed_id", "rows"])
             .select("feed_id", "trip_id", "kind"))
    return kinds, named.select("feed_id", "kind", F.inline("runs"))


def bus_trips(feed: Feed, days: DateRange) -> DataFrame:
    """Running bus trips, one row per distinct trips row and distinct matching routes row.

    Rows that differ only in columns not shown here stay apart.
    """
    running = feed.trips.distinct().join(active_services(feed, days), ["feed_id", "service_id"])
    routes = feed.routes.filter(F.col("route_type").isin(*BUS_ROUTE_TYPES)).distinct()
    return running.join(routes.select("feed_id", "route_id", "route_short_name", "route_type"), ["feed_id", "route_id"]) \
        .select("feed_id", "service_date", "trip_id", "route_id", "route_short_name",
                "route_type", "service_id", "direction_id", "shape_id")


def canonical_routes(routes: DataFrame) -> DataFrame:
    """One row per feed and route_id: the smallest (short name, type), nulls last."""
    best = F.min(F.struct(F.col("route_short_name").isNull().alias("n"),
                          F.col("route_short_name").alias("route_short_name"),
                          F.col("route_type").alias("route_type")))
    return (routes.groupBy("feed_id", "route_id").agg(best.alias("r"))
            .select("feed_id", "route_id", "r.route_short_name", "r.route_type"))
