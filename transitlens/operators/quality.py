"""Feed size, rule violations, unserved stops, daily volume and stop patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.times import DAY_SECONDS, TIME_PATTERN, to_seconds
from transitlens.operators.services import DateRange, active_services
from transitlens.operators.trips import BUS_ROUTE_TYPES, trips_on_date
from transitlens.operators.visits import STOP_TIME_COLUMNS, canonical_stops
from transitlens.session import reusable, spread
from transitlens.sources.tables import TABLE_COLUMNS, Feed

SUMMARY_COLUMNS = ["agencies", "routes", "bus_routes", "stops", "stations", "trips", "stop_times",
                   "shapes", "shape_points", "services"]


def feed_summary(feed: Feed) -> DataFrame:
    """Distinct counts per feed over all tables; a feed missing from a table counts 0 there."""
    is_boarding = F.col("location_type").isNull() | (F.col("location_type") == 0)
    parts = [
        feed.agency.distinct().groupBy("feed_id").agg(F.count(F.lit(1)).alias("agencies")),
        feed.routes.groupBy("feed_id").agg(
            F.count_distinct("route_id").alias("routes"),
            F.count_distinct(F.when(F.col("route_type").isin(*BUS_ROUTE_TYPES), F.col("route_id")))
            .alias("bus_routes")),
        feed.stops.groupBy("feed_id").agg(
            F.count_distinct(F.when(is_boarding, F.col("stop_id"))).alias("stops"),
            F.count_distinct(F.when(F.col("location_type") == 1, F.col("stop_id"))).alias("stations")),
        feed.trips.groupBy("feed_id").agg(F.count_distinct("trip_id").alias("trips")),
        feed.stop_times.distinct().groupBy("feed_id").agg(F.count(F.lit(1)).alias("stop_times")),
        feed.shapes.distinct().groupBy("feed_id").agg(
            F.count_distinct("shape_id").alias("shapes"), F.count(F.lit(1)).alias("shape_points")),
        (feed.calendar.select("feed_id", "service_id")
         .unionByName(feed.calendar_dates.select("feed_id", "service_id"))
         .unionByName(feed.trips.select("feed_id", "service_id"))
         .groupBy("feed_id").agg(F.count_distinct("service_id").alias("services"))),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (merged.groupBy("feed_id")
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS]))


# Key columns of each table, as used by the validation rules.
TABLE_KEYS = {
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "shapes": ["shape_id", "shape_pt_sequence"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
}

VALIDATION_COLUMNS = ["feed_id", "table_name", "rule", "row_key", "occurrences"]


def row_key(table: str) -> F.Column:
    """Key columns of the table joined by '|', nulls as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TABLE_KEYS[table]])


# As many values without a match are sent to every task; more of them are joined as any table.
FEW_VALUES = 100_000


def unknown_values(rows: DataFrame, column: str, others: DataFrame, rule: str) -> DataFrame:
    """(of_feed, value, ``rule``): the values of ``column`` in ``rows`` that ``others`` does not know.

    Good feeds have few of them.  Rows then stay where they lie while they are marked.
    """
    keys = ["feed_id", column]
    unknown = reusable(rows.select(*keys).distinct().join(others.select(*keys), keys, "left_anti").toDF("of_feed", "value")
                       .withColumn(rule, F.lit(True)))
    return F.broadcast(unknown) if unknown.limit(FEW_VALUES + 1).count() <= FEW_VALUES else unknown


def _violations(rows: DataFrame, table: str, references: dict[str, tuple[str, DataFrame]],
                faults: dict[str, F.Column]) -> DataFrame:
    """All rules of one table, whose rows are moved once.

    Rows that can share a row key are brought together, by the text before its first '|'.  Copies
    of a row are counted first.  Each distinct row is then marked by the rules it breaks:
    ``references`` names a column and the table that must know its value, ``faults``
    are conditions.  The marks are summed per row key.
    """
    whose = ["feed_id", "whose"]
    distinct = (spread(rows.withColumn("whose", F.substring_index(row_key(table), "|", 1)), *whose)
                .groupBy("whose", *[c for c, _ in TABLE_COLUMNS[table]]).agg(F.count(F.lit(1)).alias("copies")))
    for rule, (column, others) in references.items():
        unknown = unknown_values(rows, column, others, rule)
        same = (F.col("feed_id") == F.col("of_feed")) & F.col(column).eqNullSafe(F.col("value"))
        distinct = distinct.join(unknown, same, "left").drop("of_feed", "value")
    same_key = F.count(F.lit(1))
    counts = {"repeated_row": F.sum(F.col("copies") - 1), "conflicting_key": F.when(same_key > 1, same_key)}
    # trips without a shape are in order
    counts |= {rule: F.count_if(F.col(rule).isNotNull() & (F.lit(rule != "unknown_shape") | F.col(column).isNotNull()))
               for rule, (column, _) in references.items()}
    counts |= {rule: F.count_if(broken) for rule, broken in faults.items()}
    found = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"n_{rule}").cast("bigint").alias("occurrences"))
                      for rule in counts])
    return (distinct.withColumn("row_key", row_key(table)).groupBy(*whose, "row_key")
            .agg(*[count.alias(f"n_{rule}") for rule, count in counts.items()])
            .select("feed_id", F.lit(table).alias("table_name"), "row_key", F.inline(found))
            .filter(F.col("occurrences") > 0)
            .select(*VALIDATION_COLUMNS))


def feed_validation(feed: Feed) -> DataFrame:
    """Rule violations per feed, table, rule and row key, with how often each occurs."""
    services = (feed.calendar.select("feed_id", "service_id")
                .unionByName(feed.calendar_dates.select("feed_id", "service_id")))
    references = {
        "trips": {"unknown_route": ("route_id", feed.routes), "unknown_shape": ("shape_id", feed.shapes),
                  "unknown_service": ("service_id", services)},
        "stop_times": {"unknown_trip": ("trip_id", feed.trips), "unknown_stop": ("stop_id", feed.stops)},
    }

    def bad(col: str) -> F.Column:
        return F.col(col).isNotNull() & ~F.col(col).rlike(TIME_PATTERN)

    placed = F.col("location_type").isNull() | F.col("location_type").isin(0, 1, 2)
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    off = lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    faults = {"stop_times": {"bad_time": bad("arrival_time") | bad("departure_time")},
              "stops": {"bad_position": placed & off}}
    return reduce(DataFrame.unionByName, [
        _violations(feed.table(table), table, references.get(table, {}), faults.get(table, {}))
        for table in TABLE_KEYS])


def unserved_stops(feed: Feed, date) -> DataFrame:
    """Boarding stops that no running trip of any mode visits on ``date``."""
    days = DateRange.of(date)
    running = trips_on_date(feed, days).select("feed_id", "trip_id").distinct()
    served = (feed.stop_times.select("feed_id", "trip_id", "stop_id")
              .join(running, ["feed_id", "trip_id"], "left_semi")
              .select("feed_id", "stop_id").distinct())
    boarding = canonical_stops(feed.stops, boarding_only=True)
    return (boarding.join(served, ["feed_id", "stop_id"], "left_anti")
            .select("feed_id", F.lit(days.first).alias("service_date"), "stop_id", "stop_name"))


def visits_of(trips: DataFrame, feed: Feed) -> DataFrame:
    """stop_times rows of the given trips; others are left out before anything is gathered."""
    return feed.stop_times.select(*STOP_TIME_COLUMNS).join(
        trips.select("feed_id", "trip_id"), ["feed_id", "trip_id"], "left_semi")


def feed_daily_trips(feed: Feed, days: DateRange) -> DataFrame:
    """Running trips, bus trips, their visits and visits after midnight per feed and date.

    Visits are counted once per trip from stop_times, then summed over the
    trips running on each date, so a long range does not repeat the scan.
    """
    active = active_services(feed, days)
    base = active.select("feed_id", "service_date").distinct()
    running = (feed.trips.select("feed_id", "trip_id", "service_id", "route_id").distinct()
               .join(active, ["feed_id", "service_id"]))
    bus_routes = (feed.routes.filter(F.col("route_type").isin(*BUS_ROUTE_TYPES))
                  .select("feed_id", "route_id").distinct())
    counts = (running.join(bus_routes.withColumn("bus", F.lit(True)), ["feed_id", "route_id"], "left")
              .groupBy("feed_id", "service_date")
              .agg(F.count_distinct("trip_id").alias("trips"),
                   F.count_distinct(F.when(F.col("bus"), F.col("trip_id"))).alias("bus_trips")))
    dep = to_seconds(F.col("departure_time"))
    per_trip = (visits_of(running, feed).distinct()
                .groupBy("feed_id", "trip_id")
                .agg(F.count(F.lit(1)).alias("v"),
                     F.count(F.when(dep >= DAY_SECONDS, 1)).alias("am")))
    volume = (running.select("feed_id", "service_date", "trip_id").distinct()
              .join(per_trip, ["feed_id", "trip_id"])
              .groupBy("feed_id", "service_date")
              .agg(F.sum("v").alias("visits"), F.sum("am").alias("after_midnight")))
    zero = F.lit(0).cast("bigint")
    return (base.join(counts, ["feed_id", "service_date"], "left")
            .join(volume, ["feed_id", "service_date"], "left")
            .select("feed_id", "service_date",
                    *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                      for c in ["trips", "bus_trips", "visits", "after_midnight"]]))


def route_patterns(feed: Feed, days: DateRange) -> DataFrame:
    """Distinct ordered stop lists of the running trips of each line and direction.

    A trip's list is built once from its distinct stop_times rows (a trip is
    short), then trips following the same list are counted per date.
    """
    running = (trips_on_date(feed, days)
               .select("feed_id", "service_date", "trip_id", "route_id", "direction_id").distinct())
    per_trip = (visits_of(running, feed).distinct()
                .groupBy("feed_id", "trip_id")
                .agg(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("visits"))
                .select("feed_id", "trip_id", F.transform("visits", lambda v: v["stop_id"]).alias("stops")))
    return (running.join(per_trip, ["feed_id", "trip_id"])
            .groupBy("feed_id", "service_date", "route_id", "direction_id", "stops")
            .agg(F.count_distinct("trip_id").alias("ntrips"))
            .select("feed_id", "service_date", "route_id", "direction_id", "stops",
                    F.size("stops").alias("n_stops"), F.col("stops")[0].alias("first_stop_id"),
                    F.element_at("stops", -1).alias("last_stop_id"), "ntrips"))
