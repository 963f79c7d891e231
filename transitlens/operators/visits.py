"""Stop visits: stop_times rows of running trips, with parsed times and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.times import to_seconds, wrap_once
from transitlens.functions.windows import Window, placed, window_label, window_table
from transitlens.session import spread
from transitlens.sources.tables import TABLE_COLUMNS

STOP_TIME_COLUMNS = [c for c, _ in TABLE_COLUMNS["stop_times"]]


def distinct_visits(visits: DataFrame, of_trip: Sequence[str] = ()) -> DataFrame:
    """Distinct rows of visits with ``feed_id`` and ``trip_id``; columns ``of_trip`` are equal within a trip.

    Hardly any row has a copy, so each trip's rows are sorted and compared with their neighbours;
    a hash table would hold them all.
    """
    others = [c for c in visits.columns if c not in ("feed_id", "trip_id", *of_trip)]
    before = F.lag(F.struct(*others)).over(W.partitionBy("feed_id", "trip_id").orderBy(*others))
    return (visits.withColumn("before", before)
            .filter(F.col("before").isNull() | (F.col("before") != F.struct(*others))).drop("before"))


def stop_time_seconds(stop_times: DataFrame) -> DataFrame:
    """Every distinct stop_times row with arrival and departure in seconds.

    ``departure_day_s`` is the departure folded back by one day, once, when it
    is 24:00:00 or later.
    """
    dep = to_seconds(F.col("departure_time"))
    return (distinct_visits(spread(stop_times, "feed_id", "trip_id"))
            .select("feed_id", "trip_id", "stop_sequence", "stop_id",
                    to_seconds(F.col("arrival_time")).alias("arrival_s"),
                    dep.alias("departure_s"),
                    wrap_once(dep).alias("departure_day_s")))


def canonical_stops(stops: DataFrame, boarding_only: bool = False) -> DataFrame:
    """One row per feed and stop_id: the row with the smallest non-null name.

    Coordinates come from that same row; ``geometry`` is the point
    ``(x = stop_lon, y = stop_lat)``.
    """
    rows = stops
    if boarding_only:
        rows = rows.filter(F.col("location_type").isNull() | (F.col("location_type") == 0))
    best = F.min(F.struct(F.col("stop_name").isNull().alias("n"), F.col("stop_name"),
                          F.col("stop_lat").isNull().alias("m"), F.col("stop_lat"),
                          F.col("stop_lon")))
    return (rows.groupBy("feed_id", "stop_id").agg(best.alias("s"))
            .select("feed_id", "stop_id", F.col("s.stop_name").alias("stop_name"),
                    F.col("s.stop_lat").alias("stop_lat"), F.col("s.stop_lon").alias("stop_lon"),
                    F.struct(F.col("s.stop_lon").alias("x"), F.col("s.stop_lat").alias("y"))
                    .alias("geometry")))


def windowed_visits(stop_times: DataFrame, trips: DataFrame,
                    cutoffs: Sequence[float], distinct_rows: bool,
                    trip_columns: Sequence[str] = ("route_id", "route_short_name", "direction_id"),
                    ) -> tuple[DataFrame, list[Window]]:
    """Visits of ``trips`` that fall inside a window, with ``departure_s`` and ``window_idx``.

    ``trips`` holds one row per running trip and date.  With ``distinct_rows``
    a stop_times row counts once per distinct trip attributes, which is what
    visit counts need; counts of distinct trips skip that step.
    """
    windows = window_table(cutoffs)
    keep = ["feed_id", "service_date", "trip_id", *trip_columns]
    running = trips.select(*keep).distinct()
    visits = stop_times.join(running, ["feed_id", "trip_id"])
    if distinct_rows:
        visits = visits.select(*STOP_TIME_COLUMNS, "service_date", *trip_columns).distinct()
    where = placed(to_seconds(F.col("departure_time")), cutoffs, windows)
    visits = (visits
              .withColumn("placed", where)
              .withColumn("departure_s", F.col("placed.s"))
              .withColumn("window_idx", F.col("placed.idx"))
              .drop("placed")
              .filter(F.col("window_idx").isNotNull()))
    return visits, windows


def stop_visits(stop_times: DataFrame, trips: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """One row per visit of a running trip: line, departure second and window label."""
    visits, windows = windowed_visits(stop_times, trips, cutoffs, distinct_rows=True)
    return visits.select("feed_id", "service_date", "trip_id", "route_id", "route_short_name",
                         "direction_id", "stop_id", "stop_sequence", "departure_s",
                         window_label(F.col("window_idx"), windows).alias("window"))
