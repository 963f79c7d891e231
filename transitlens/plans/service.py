"""Jobs over the service calendar and the trips that run.

Every job takes a SparkSession and the folder holding the feed tables
(``{folder}/{table}.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.windows import DEFAULT_CUTOFFS
from transitlens.operators import day_kinds, services, trips, visits
from transitlens.operators.services import DEFAULT_DATE, DateRange
from transitlens.sources.tables import read_feed

# Default range for calendar tables: the whole period the feeds are valid for.
CALENDAR_FIRST, CALENDAR_LAST = "2023-09-04", "2024-03-31"


def active_services(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Services of every feed running on ``date``."""
    return services.active_services(read_feed(spark, folder), DateRange.of(date))


def active_services_range(spark: SparkSession, folder: str, first=CALENDAR_FIRST,
                          last=CALENDAR_LAST) -> DataFrame:
    """Running services of every feed for each date of ``[first, last]``."""
    return services.active_services(read_feed(spark, folder), DateRange.of(first, last))


def regular_services(spark: SparkSession, folder: str, first=CALENDAR_FIRST,
                     last=CALENDAR_LAST) -> DataFrame:
    """Services running by weekly calendar alone, before exceptions."""
    return services.regular_services(read_feed(spark, folder).calendar, DateRange.of(first, last))


def service_exceptions(spark: SparkSession, folder: str, first=CALENDAR_FIRST,
                       last=CALENDAR_LAST) -> DataFrame:
    """Services added or removed on each date by the exception table."""
    return services.service_exceptions(read_feed(spark, folder).calendar_dates,
                                       DateRange.of(first, last))


def trips_on_date(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """All running trips of every mode on ``date``."""
    return trips.trips_on_date(read_feed(spark, folder), DateRange.of(date))


def bus_trips(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Running trips on bus routes (route types 3 and 700) on ``date``."""
    return trips.bus_trips(read_feed(spark, folder), DateRange.of(date))


def stop_time_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival and departure of every distinct stop_times row in seconds."""
    return visits.stop_time_seconds(read_feed(spark, folder).stop_times)


def stop_visits(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Every windowed visit of a running bus trip on ``date``."""
    feed = read_feed(spark, folder)
    running = trips.bus_trips(feed, DateRange.of(date))
    return visits.stop_visits(feed.stop_times, running, cutoffs)


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last served date of every feed and the unserved dates between."""
    feed = read_feed(spark, folder)
    served = services.all_active_services(feed).select("feed_id", "service_date").distinct()
    return (served.groupBy("feed_id")
            .agg(F.min("service_date").alias("first_service_date"),
                 F.max("service_date").alias("last_service_date"),
                 F.count(F.lit(1)).alias("service_days"))
            .select("feed_id", "first_service_date", "last_service_date", "service_days",
                    (F.datediff("last_service_date", "first_service_date") + 1
                     - F.col("service_days")).cast("bigint").alias("gap_days")))


def service_day_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of every feed on which the same trips run, to compute each layer once per kind of day."""
    return day_kinds.service_day_kinds(read_feed(spark, folder))
