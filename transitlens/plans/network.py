"""Jobs on how a network works as a whole: vehicles, speeds, changes, reach and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.windows import DEFAULT_CUTOFFS
from transitlens.operators import coverage, fleet, frequency, interchanges, reach, speeds
from transitlens.operators.services import DEFAULT_DATE, DateRange
from transitlens.sources.tables import read_feed, read_station_stops

MORNING_S = 8 * 3600


def buses_under_way(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """The most buses on the road at once, per line and for each whole feed, and since when."""
    return fleet.vehicles_under_way(read_feed(spark, folder), DateRange.of(date))


def segment_speeds(spark: SparkSession, folder: str, date=DEFAULT_DATE, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Scheduled bus speed between consecutive stops per line, direction and window."""
    return speeds.segment_speeds(read_feed(spark, folder), DateRange.of(date), cutoffs).drop("window_idx")


def interchange_points(spark: SparkSession, folder: str, date=DEFAULT_DATE, gap_minutes: int = 10) -> DataFrame:
    """Stations where different modes depart within minutes of each other, with pairs of departures per hour."""
    return interchanges.interchange_points(read_feed(spark, folder), read_station_stops(spark, folder), DateRange.of(date),
                                           gap_minutes * 60)


def reachable_stops(spark: SparkSession, folder: str, date=DEFAULT_DATE, start_s: int = MORNING_S,
                    budget_minutes: int = 60, origins: DataFrame | None = None) -> DataFrame:
    """Stops within an hour of one stop per feed, changes included; by default from the busiest bus stop.

    ``origins`` has feed_id and stop_id.
    """
    feed, days = read_feed(spark, folder), DateRange.of(date)
    if origins is None:
        origins = frequency.busiest_stops(frequency.stop_frequency(feed, days, DEFAULT_CUTOFFS), 1)
    starts = origins.select("feed_id", "stop_id", F.explode(F.array(*map(F.lit, days.dates))).alias("service_date"))
    return reach.reachable_stops(feed, days, starts, start_s, budget_minutes * 60)


def feed_coverage_map(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Bounding box and convex hull of the stops that each feed serves."""
    return coverage.coverage(read_feed(spark, folder), DateRange.of(date))
