"""How often stops and lines are served per time window.

Visits are counted per kind of trip, where they lie beside their trips, and only the
counts meet the dates and lines that a kind runs on.  So a long range of dates or a very busy
stop moves no more visits; line lists are sets bounded by the number of lines at a stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.times import to_hms, to_seconds
from transitlens.functions.windows import (DEFAULT_CUTOFFS, day_seconds, headway_minutes,
                                           per_hour, placed, window_index, window_label,
                                           window_length_s, window_table)
from transitlens.operators.services import DateRange
from transitlens.operators.trips import (BUS_ROUTE_TYPES, canonical_routes, mode_trips,
                                         numbered_kinds, trips_on_date)
from transitlens.operators.visits import STOP_TIME_COLUMNS, canonical_stops, distinct_visits
from transitlens.session import reusable, spread
from transitlens.sources.tables import Feed

LINE = ["route_id", "route_short_name", "direction_id"]


def sorted_names(names) -> F.Column:
    """Distinct names sorted by code point and joined by ', '."""
    return F.array_join(F.array_sort(F.array_distinct(names)), ", ")


def served_stops(feed: Feed, days: DateRange, cutoffs: Sequence[float],
                 route_types: Sequence[int] | None) -> tuple[DataFrame, DataFrame]:
    """What each kind of trip does at its stops, and what the kinds run as (see ``numbered_kinds``).

    Stop patterns, visits and distinct trips all follow from it, so one pass over the visits does for them.
    Per kind, stop, ``stop_sequence`` and window (null outside of all) there are ``n_visits``, and
    ``n_trips``, which add up to the distinct trips at a stop in a window: each counts where its first row lies.
    """
    kinds, runs = numbered_kinds(feed, days, route_types, ["shape_id", *LINE])
    idx = placed(to_seconds(F.col("departure_time")), cutoffs, window_table(cutoffs))["idx"]
    place = ["stop_id", "window_idx"]
    row = [*place, *[c for c in STOP_TIME_COLUMNS if c not in ("feed_id", "trip_id", "stop_id")]]
    before = F.lag(F.struct(*row)).over(W.partitionBy("feed_id", "trip_id").orderBy(*row))
    first = F.struct(*[F.col("before")[c].alias(c) for c in place]) != F.struct(*place)
    served = (spread(feed.stop_times.select(*STOP_TIME_COLUMNS), "feed_id", "trip_id")
              .join(kinds, ["feed_id", "trip_id"])
              .withColumn("window_idx", idx).withColumn("before", before)
              .filter(F.col("before").isNull() | (F.col("before") != F.struct(*row)))
              .groupBy("kind", "stop_sequence", *place)
              .agg(F.count(F.lit(1)).alias("n_visits"), F.count(F.when(F.col("before").isNull() | first, 1)).alias("n_trips")))
    return reusable(served), runs


def in_windows(served: DataFrame, count: str) -> DataFrame:
    """The sum ``n`` of a count of ``served_stops`` per kind, stop and window."""
    return (served.filter(F.col("window_idx").isNotNull())
            .groupBy("kind", "stop_id", "window_idx").agg(F.sum(count).alias("n")))


def trips_per_stop(visits: DataFrame, kinds: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct trips ``ntrips`` and their line ``names`` per stop, date and window (see ``numbered_kinds``)."""
    visits = spread(visits.select("feed_id", "trip_id", "stop_id", "window_idx"), "feed_id", "trip_id")
    per_kind = (distinct_visits(visits.join(kinds, ["feed_id", "trip_id"]), ["kind"])
                .groupBy("kind", "stop_id", "window_idx").agg(F.count(F.lit(1)).alias("n")))
    return trips_of_kinds(per_kind, runs)


def trips_of_kinds(per_kind: DataFrame, runs: DataFrame) -> DataFrame:
    """As ``trips_per_stop``, from the ``n`` trips of each kind at a stop in a window.

    A trip has one kind, so the trips of several kinds add up.
    """
    named = (runs.groupBy("feed_id", "kind", "service_date")
             .agg(F.collect_set("route_short_name").alias("names")))
    return (per_kind.join(named, "kind")
            .groupBy("feed_id", "service_date", "stop_id", "window_idx")
            .agg(F.sum("n").alias("ntrips"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("names")))


def stop_frequency(feed: Feed, days: DateRange, cutoffs: Sequence[float] = DEFAULT_CUTOFFS,
                   route_types: Sequence[int] | None = BUS_ROUTE_TYPES,
                   lines_scope: str = "stop",
                   served: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per stop, date and window: distinct trips, lines, headway and vehicles per hour.

    Trips count when their service runs, their route has one of ``route_types``
    (any type when None) and a non-null short name.  ``lines_scope='stop'``
    lists the lines of the stop over all windows; ``'window'`` only the lines
    seen in each window.  ``served`` is what ``served_stops`` gave for the same feed, dates, windows
    and route types, if that is at hand.
    """
    if lines_scope not in ("stop", "window"):
        raise ValueError("lines_scope is 'stop' or 'window'")
    windows = window_table(cutoffs)
    named = F.col("route_short_name").isNotNull()
    if served:
        per_window = trips_of_kinds(in_windows(served[0], "n_trips"), served[1].filter(named))
    else:
        window = placed(to_seconds(F.col("departure_time")), cutoffs, windows)["idx"]
        visits = (feed.stop_times.select("feed_id", "trip_id", "stop_id", window.alias("window_idx"))
                  .filter(F.col("window_idx").isNotNull()))
        kinds, runs = numbered_kinds(feed, days, route_types, ["route_short_name"])
        per_window = trips_per_stop(visits, kinds, runs.filter(named))
    if lines_scope == "stop":
        stop_w = W.partitionBy("feed_id", "service_date", "stop_id")
        lines = sorted_names(F.flatten(F.collect_list("names").over(stop_w)))
    else:
        lines = sorted_names(F.col("names"))
    length = window_length_s(F.col("window_idx"), windows)
    stops = canonical_stops(feed.stops).select("feed_id", "stop_id", "stop_name", "geometry")
    return (per_window
            .select("feed_id", "service_date", "stop_id", "window_idx",
                    window_label(F.col("window_idx"), windows).alias("window"),
                    lines.alias("lines"), "ntrips",
                    headway_minutes(F.col("ntrips"), length).alias("headway"),
                    per_hour(F.col("ntrips"), length).alias("frequency"))
            .join(stops, ["feed_id", "stop_id"])
            .select("feed_id", "service_date", "stop_id", "window_idx", "window", "lines",
                    "ntrips", "headway", "frequency", "stop_name", "geometry"))


def line_stop_counts(feed: Feed, days: DateRange, cutoffs: Sequence[float] = DEFAULT_CUTOFFS,
                     route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Visits (not distinct trips) per line, direction, stop, date and window.

    A trip passing a stop twice counts twice; null short names and null
    directions are left out.
    """
    windows = window_table(cutoffs)
    kinds, runs = numbered_kinds(feed, days, route_types, LINE)
    visits = spread(feed.stop_times.select(*STOP_TIME_COLUMNS), "feed_id", "trip_id")
    per_kind = (distinct_visits(visits.join(kinds, ["feed_id", "trip_id"]), ["kind"])
                .withColumn("window_idx", placed(to_seconds(F.col("departure_time")), cutoffs, windows)["idx"])
                .filter(F.col("window_idx").isNotNull())
                .groupBy("kind", "stop_id", "window_idx").agg(F.count(F.lit(1)).alias("n")))
    return visits_of_lines(per_kind, runs, cutoffs)


def visits_of_lines(per_kind: DataFrame, runs: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """As ``line_stop_counts``, from the ``n`` visits of each kind of trip to a stop in a window."""
    windows = window_table(cutoffs)
    length = window_length_s(F.col("window_idx"), windows)
    known = F.col("route_short_name").isNotNull() & F.col("direction_id").isNotNull()
    return (per_kind.join(runs.filter(known).select("feed_id", "kind", "service_date", *LINE).distinct(), "kind")
            .groupBy("feed_id", "service_date", *LINE, "stop_id", "window_idx")
            .agg(F.sum("n").alias("ntrips"))
            .select("feed_id", "service_date", *LINE, "stop_id", "window_idx",
                    window_label(F.col("window_idx"), windows).alias("window"), "ntrips",
                    per_hour(F.col("ntrips"), length).alias("frequency")))


def peak_trips(frequency: DataFrame) -> DataFrame:
    """Per feed and date: the largest ``ntrips`` and the stops that reach it."""
    keys = ["feed_id", "service_date"]
    peaks = frequency.groupBy(*keys).agg(F.max("ntrips").alias("peak_ntrips"),
                                         F.count_distinct("stop_id").alias("n_stops"))
    reaching = (frequency.join(peaks, keys)
                .filter(F.col("ntrips") == F.col("peak_ntrips"))
                .groupBy(*keys)
                .agg(F.array_sort(F.collect_set("stop_id")).alias("peak_stops")))
    return (peaks.join(reaching, keys)
            .select(*keys, "peak_ntrips", "peak_stops", "n_stops"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered by ``rank`` from 1.

    Spark plans ``row_number`` followed by a limit as a window group limit
    that keeps only the first ``k`` rows of every group on each partition
    before the shuffle, so a large group never travels whole.
    """
    w = W.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def busiest_stops(frequency: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(frequency, ["feed_id", "service_date"],
                   [F.col("ntrips").desc(), F.col("stop_id").asc()], k)
    return ranked.select("feed_id", "service_date", "rank", "stop_id", "stop_name", "lines",
                         "ntrips", "headway")


def route_frequency(feed: Feed, days: DateRange,
                    cutoffs: Sequence[float] = DEFAULT_CUTOFFS) -> DataFrame:
    """Trips per line, direction and window, each trip placed by its first timed departure."""
    windows = window_table(cutoffs)
    dep = to_seconds(F.col("departure_time"))
    starts = (feed.stop_times
              .select("feed_id", "trip_id", "stop_sequence", dep.alias("dep_s"))
              .filter(F.col("dep_s").isNotNull())
              .groupBy("feed_id", "trip_id")
              .agg(F.min(F.struct("stop_sequence", "dep_s")).alias("first")))
    routes = canonical_routes(feed.routes)
    trips = (trips_on_date(feed, days)
             .select("feed_id", "service_date", "trip_id", "route_id", "direction_id")
             .distinct()
             .join(routes.select("feed_id", "route_id"), ["feed_id", "route_id"], "left_semi"))
    start_s = day_seconds(F.col("first.dep_s"), cutoffs)
    placed = (trips.join(starts, ["feed_id", "trip_id"])
              .withColumn("window_idx", window_index(start_s, windows))
              .filter(F.col("window_idx").isNotNull()))
    length = window_length_s(F.col("window_idx"), windows)
    return (placed.groupBy("feed_id", "service_date", "route_id", "direction_id", "window_idx")
            .agg(F.count_distinct("trip_id").alias("ntrips"))
            .join(routes, ["feed_id", "route_id"])
            .select("feed_id", "service_date", "route_id", "direction_id",
                    window_label(F.col("window_idx"), windows).alias("window"),
                    "route_short_name", "route_type", "ntrips",
                    headway_minutes(F.col("ntrips"), length).alias("headway"),
                    per_hour(F.col("ntrips"), length).alias("frequency")))


def route_service_span(feed: Feed, days: DateRange) -> DataFrame:
    """First and last departure, span and trips per line and direction (times not wrapped)."""
    dep = to_seconds(F.col("departure_time"))
    per_trip = (feed.stop_times
                .select("feed_id", "trip_id", dep.alias("dep_s"))
                .filter(F.col("dep_s").isNotNull())
                .groupBy("feed_id", "trip_id")
                .agg(F.min("dep_s").alias("first_s"), F.max("dep_s").alias("last_s")))
    routes = canonical_routes(feed.routes)
    trips = (trips_on_date(feed, days)
             .select("feed_id", "service_date", "trip_id", "route_id", "direction_id")
             .distinct()
             .join(routes.select("feed_id", "route_id"), ["feed_id", "route_id"], "left_semi"))
    return (trips.join(per_trip, ["feed_id", "trip_id"])
            .groupBy("feed_id", "service_date", "route_id", "direction_id")
            .agg(F.min("first_s").alias("first_departure_s"),
                 F.max("last_s").alias("last_departure_s"),
                 F.count_distinct("trip_id").alias("ntrips"))
            .join(routes.select("feed_id", "route_id", "route_short_name"), ["feed_id", "route_id"])
            .select("feed_id", "service_date", "route_id", "direction_id", "route_short_name",
                    "first_departure_s", "last_departure_s",
                    (F.col("last_departure_s") - F.col("first_departure_s")).alias("span_s"),
                    to_hms(F.col("first_departure_s")).alias("first_departure"),
                    to_hms(F.col("last_departure_s")).alias("last_departure"),
                    "ntrips"))


def stop_mode_mix(feed: Feed, days: DateRange) -> DataFrame:
    """Distinct running trips and their lines per stop and route type (no time windows).

    Visits meet their trips in tasks that stay small, and a trip's stops are told apart there, so that
    neither sorting nor counting needs more memory with more trips.
    """
    runs = (spread(mode_trips(feed, days, None).select("feed_id", "trip_id", "service_date", "route_type", "route_short_name"),
                   "feed_id", "trip_id")
            .groupBy("feed_id", "trip_id", "service_date", "route_type")
            .agg(F.collect_set("route_short_name").alias("names"))
            .groupBy("feed_id", "trip_id").agg(F.collect_list(F.struct("service_date", "route_type", "names")).alias("runs")))
    visits = feed.stop_times.filter(to_seconds(F.col("departure_time")).isNotNull()).select("feed_id", "trip_id", "stop_id")
    stops = canonical_stops(feed.stops).select("feed_id", "stop_id", "stop_name")
    return (distinct_visits(spread(visits, "feed_id", "trip_id").join(runs, ["feed_id", "trip_id"]), ["runs"])
            .select("feed_id", "stop_id", F.inline("runs"))
            .groupBy("feed_id", "service_date", "stop_id", "route_type")
            .agg(F.count(F.lit(1)).alias("ntrips"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("lines"))
            .join(stops, ["feed_id", "stop_id"])
            .select("feed_id", "service_date", "stop_id", "route_type", "ntrips", "lines",
                    "stop_name"))


def stop_frequency_change(feed: Feed, first, second) -> DataFrame:
    """Bus trips per stop on two dates side by side; 0 where a stop has no trips on a date."""
    days = DateRange.of_dates([first, second])
    d1, d2 = DateRange.of(first).first, DateRange.of(second).first
    freq = stop_frequency(feed, days, DEFAULT_CUTOFFS)

    def on(day, col):
        return F.max(F.when(F.col("service_date") == F.lit(day), F.col(col)))

    return (freq.groupBy("feed_id", "stop_id")
            .agg(F.min("stop_name").alias("stop_name"),
                 F.coalesce(on(d1, "ntrips"), F.lit(0)).alias("ntrips_1"),
                 F.coalesce(on(d2, "ntrips"), F.lit(0)).alias("ntrips_2"),
                 on(d1, "lines").alias("lines_1"), on(d2, "lines").alias("lines_2"))
            .select("feed_id", "stop_id", "stop_name", "ntrips_1", "ntrips_2",
                    (F.col("ntrips_2") - F.col("ntrips_1")).alias("change"),
                    "lines_1", "lines_2"))
