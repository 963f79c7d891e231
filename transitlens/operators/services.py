"""Service calendar: which services run on which dates.

A service runs on date D when a calendar row has D's weekday flag set and
``start_date <= D <= end_date`` (inclusive, compared as yyyyMMdd text), or when
calendar_dates adds it on D (type 1); a removal on D (type 2) always wins.

Dates are an inclusive range, so every job works for one date or many at
once.  The only table built from the range is one row per date: its size is
bounded by the length of the range, so it is safe to broadcast.  Calendar
tables are never broadcast by hint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.tables import WEEKDAYS, Feed

DEFAULT_DATE = "2023-11-27"

SERVICE_KEYS = ["feed_id", "service_date", "service_id"]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class DateRange:
    """Service dates: every date from ``first`` to ``last`` inclusive, or only ``picked`` ones."""

    first: dt.date
    last: dt.date
    picked: tuple[dt.date, ...] | None = None

    @classmethod
    def of(cls, first, last=None) -> "DateRange":
        start = _as_date(first)
        end = _as_date(last if last is not None else first)
        if end < start:
            raise ValueError("the last date precedes the first")
        return cls(start, end)

    @classmethod
    def of_dates(cls, dates) -> "DateRange":
        picked = tuple(sorted({_as_date(d) for d in dates}))
        if not picked:
            raise ValueError("no dates given")
        return cls(picked[0], picked[-1], picked)

    @property
    def dates(self) -> list[dt.date]:
        if self.picked is not None:
            return list(self.picked)
        return [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 1)]

    def keep(self, df: DataFrame, col: str = "service_date") -> DataFrame:
        """Rows of ``df`` whose date is one of the picked dates (all rows for a plain range)."""
        if self.picked is None:
            return df
        return df.filter(F.col(col).isin(*self.picked))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per date with its yyyyMMdd key and weekday (0 for Monday)."""
        days = (spark.range(1)
                .select(F.explode(F.sequence(F.lit(self.first), F.lit(self.last),
                                             F.expr("interval 1 day"))).alias("service_date")))
        days = self.keep(days)
        return days.select("service_date",
                           F.date_format("service_date", "yyyyMMdd").alias("date_key"),
                           F.weekday("service_date").alias("weekday"))


def regular_services(calendar: DataFrame, days: DateRange) -> DataFrame:
    """Services running on each date by their weekly pattern alone."""
    return _regular_rows(calendar, days).distinct()


def _regular_rows(calendar: DataFrame, days: DateRange) -> DataFrame:
    """Calendar rows expanded to the dates they run on; repeats are not removed.

    Each calendar row is expanded only over the dates where its own range and
    the requested range overlap, so no join against a date table is needed.
    """
    start = F.try_to_date("start_date", "yyyyMMdd")
    end = F.try_to_date("end_date", "yyyyMMdd")
    from_d = F.greatest(start, F.lit(days.first))
    to_d = F.least(end, F.lit(days.last))
    expanded = (calendar
                .select("feed_id", "service_id", "start_date", "end_date",
                        F.array(*[F.col(d) for d in WEEKDAYS]).alias("flags"),
                        from_d.alias("from_d"), to_d.alias("to_d"))
                .filter(F.col("from_d") <= F.col("to_d"))
                .select("feed_id", "service_id", "start_date", "end_date", "flags",
                        F.explode(F.sequence("from_d", "to_d", F.expr("interval 1 day")))
                        .alias("service_date")))
    date_key = F.date_format("service_date", "yyyyMMdd")
    return (days.keep(expanded)
            .filter(F.get(F.col("flags"), F.weekday("service_date")))
            .filter((date_key >= F.col("start_date")) & (date_key <= F.col("end_date")))
            .select(*SERVICE_KEYS))


def _exception_rows(calendar_dates: DataFrame, days: DateRange) -> DataFrame:
    spark = calendar_dates.sparkSession
    wanted = F.broadcast(days.frame(spark).select("service_date", F.col("date_key").alias("date")))
    return (calendar_dates.filter(F.col("exception_type").isin(1, 2))
            .join(wanted, "date")
            .select(*SERVICE_KEYS, "exception_type"))


def service_exceptions(calendar_dates: DataFrame, days: DateRange) -> DataFrame:
    """Services added (type 1) or removed (type 2) on each date, as ``kind`` 'added' / 'removed'."""
    return (_exception_rows(calendar_dates, days)
            .select(*SERVICE_KEYS,
                    F.when(F.col("exception_type") == 1, F.lit("added"))
                    .otherwise(F.lit("removed")).alias("kind"))
            .distinct())


def _resolve(regular: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(regular or added) and not removed, in a single aggregation per service and date."""
    flags = (regular.select(*SERVICE_KEYS, F.lit(1).alias("kind"))
             .unionByName(exceptions.select(*SERVICE_KEYS,
                                            (F.col("exception_type").cast("int") + 1).alias("kind"))))
    return (flags.groupBy(*SERVICE_KEYS)
            .agg(F.max(F.when(F.col("kind") <= 2, 1).otherwise(0)).alias("runs"),
                 F.max(F.when(F.col("kind") == 3, 1).otherwise(0)).alias("removed"))
            .filter((F.col("runs") == 1) & (F.col("removed") == 0))
            .select(*SERVICE_KEYS))


def active_services(feed: Feed, days: DateRange) -> DataFrame:
    """(regular or added) and not removed, one row per feed, date and service."""
    return _resolve(_regular_rows(feed.calendar, days), _exception_rows(feed.calendar_dates, days))


def all_active_services(feed: Feed) -> DataFrame:
    """Running services on every date any table mentions, with no range given.

    Each calendar row is expanded over its own range and each exception is
    placed on its own date, so the work grows with the calendar tables only.
    """
    start = F.try_to_date("start_date", "yyyyMMdd")
    end = F.try_to_date("end_date", "yyyyMMdd")
    regular = (feed.calendar
               .select("feed_id", "service_id", "start_date", "end_date",
                       F.array(*[F.col(d) for d in WEEKDAYS]).alias("flags"),
                       start.alias("s"), end.alias("e"))
               .filter(F.col("s") <= F.col("e"))
               .select("feed_id", "service_id", "start_date", "end_date", "flags",
                       F.explode(F.sequence("s", "e", F.expr("interval 1 day"))).alias("service_date"))
               .filter(F.get(F.col("flags"), F.weekday("service_date")))
               .filter((F.date_format("service_date", "yyyyMMdd") >= F.col("start_date"))
                       & (F.date_format("service_date", "yyyyMMdd") <= F.col("end_date")))
               .select(*SERVICE_KEYS))
    dated = (feed.calendar_dates
             .filter(F.col("exception_type").isin(1, 2))
             .select("feed_id", "service_id", "exception_type", "date",
                     F.try_to_date("date", "yyyyMMdd").alias("service_date"))
             .filter(F.date_format("service_date", "yyyyMMdd") == F.col("date")))
    return _resolve(regular, dated)
