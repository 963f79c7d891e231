"""Kinds of service day: the dates of a feed on which exactly the same trips run.

Trips are never multiplied by dates.  Trips with the same services run on the same dates, so they
are first counted per set of services, and sets that run on the same dates become one pattern.
Two dates have the same trips when they have the same patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.sources.tables import WEEKDAYS, Feed


def real_date(text: Column) -> Column:
    """The date of a yyyyMMdd text, null when there is no such date."""
    day = F.try_to_date(text, "yyyyMMdd")
    return F.when(F.date_format(day, "yyyyMMdd") == text, day)


def feed_periods(feed: Feed) -> DataFrame:
    """First and last real date that the calendar tables of each feed name."""
    named = (feed.calendar.select("feed_id", F.explode(F.array("start_date", "end_date")).alias("date"))
             .unionByName(feed.calendar_dates.select("feed_id", "date")))
    return (named.withColumn("day", real_date(F.col("date"))).filter(F.col("day").isNotNull())
            .groupBy("feed_id").agg(F.min("day").alias("period_first"), F.max("day").alias("period_last")))


def services_of_period(feed: Feed) -> DataFrame:
    """Running services on every date of each feed's period; a removal wins over everything.

    A calendar row whose start or end is no real date is bounded by the period and still
    compared as text.
    """
    start = F.greatest(real_date(F.col("start_date")), F.col("period_first"))
    end = F.least(real_date(F.col("end_date")), F.col("period_last"))
    date_key = F.date_format("service_date", "yyyyMMdd")
    regular = (feed.calendar.distinct().join(feed_periods(feed), "feed_id")
               .withColumns({"from_d": start, "to_d": end}).filter(F.col("from_d") <= F.col("to_d"))
               .select("feed_id", "service_id", "start_date", "end_date", F.array(*WEEKDAYS).alias("flags"),
                       F.explode(F.sequence("from_d", "to_d")).alias("service_date"))
               .filter(F.get("flags", F.weekday("service_date")) & date_key.between(F.col("start_date"), F.col("end_date")))
               .select("feed_id", "service_id", "service_date", F.lit(False).alias("removed")))
    dated = (feed.calendar_dates.filter(F.col("exception_type").isin(1, 2))
             .select("feed_id", "service_id", real_date(F.col("date")).alias("service_date"),
                     (F.col("exception_type") == 2).alias("removed"))
             .filter(F.col("service_date").isNotNull()))
    return (regular.unionByName(dated).groupBy("feed_id", "service_id", "service_date")
            .agg(F.bool_or("removed").alias("removed")).filter(~F.col("removed")).drop("removed"))


def trip_patterns(feed: Feed) -> DataFrame:
    """Trips that run on the same dates, counted: feed_id, pattern (its smallest trip_id), ntrips, dates."""
    sets = (feed.trips.select("feed_id", "trip_id", "service_id")
            .groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_set("service_id")).alias("services"))
            .groupBy("feed_id", "services").agg(F.min("trip_id").alias("pattern"), F.count("*").alias("ntrips")))
    dated = (sets.select("feed_id", "pattern", "ntrips", F.explode("services").alias("service_id"))
             .join(services_of_period(feed), ["feed_id", "service_id"])
             .groupBy("feed_id", "pattern", "ntrips").agg(F.array_sort(F.collect_set("service_date")).alias("dates")))
    return dated.groupBy("feed_id", "dates").agg(F.min("pattern").alias("pattern"), F.sum("ntrips").alias("ntrips"))


def service_day_kinds(feed: Feed) -> DataFrame:
    """One row per feed and kind of day, with its dates and the number of trips on each of them.

    Dates are alike when the same trip_ids run, whatever their services; dates without trips
    belong to no kind.  Repeated rows change nothing.
    """
    by_date = (trip_patterns(feed).select("feed_id", "pattern", "ntrips", F.explode("dates").alias("service_date"))
               .groupBy("feed_id", "service_date")
               .agg(F.array_sort(F.collect_list("pattern")).alias("patterns"), F.sum("ntrips").alias("ntrips")))
    return (by_date.groupBy("feed_id", "patterns", "ntrips")
            .agg(F.array_sort(F.collect_list("service_date")).alias("dates"))
            .select("feed_id", F.col("dates")[0].alias("first_date"), "dates",
                    F.size("dates").cast("bigint").alias("n_dates"), "ntrips"))
