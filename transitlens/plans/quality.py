"""Jobs describing feeds: size, rule violations, unserved stops and daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import quality
from transitlens.operators.services import DEFAULT_DATE, DateRange
from transitlens.plans.stops import RANGE_FIRST, RANGE_LAST
from transitlens.session import run_folder
from transitlens.sources.tables import read_feed


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Agencies, routes, stops, stations, trips, stop times, shapes and services per feed."""
    return quality.feed_summary(read_feed(spark, folder))


def feed_validation(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Writes the rule-violation report partitioned by feed and returns it as written.

    ``report_dir`` defaults to a new folder below the session's shared folder.
    """
    report = quality.feed_validation(read_feed(spark, folder))
    target = report_dir or run_folder(spark, "feed_validation")
    report.hint("rebalance", F.col("feed_id")).write.mode("overwrite").partitionBy("feed_id").parquet(target)
    return spark.read.schema(report.schema).parquet(target).select(*quality.VALIDATION_COLUMNS)


def unserved_stops(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Boarding stops that no running trip visits on ``date``."""
    return quality.unserved_stops(read_feed(spark, folder), date)


def feed_daily_trips(spark: SparkSession, folder: str, first=RANGE_FIRST, last=RANGE_LAST) -> DataFrame:
    """Daily running trips, bus trips and visits of every feed over ``[first, last]``."""
    return quality.feed_daily_trips(read_feed(spark, folder), DateRange.of(first, last))


def route_patterns(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Distinct stop sequences of each line and direction with their trip counts."""
    return quality.route_patterns(read_feed(spark, folder), DateRange.of(date))
