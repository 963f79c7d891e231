"""Jobs reporting how often stops and lines are served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.functions.windows import DEFAULT_CUTOFFS
from transitlens.operators import frequency
from transitlens.operators.services import DEFAULT_DATE, DateRange
from transitlens.session import run_folder
from transitlens.sources import layers
from transitlens.sources.tables import read_feed

STOP_COLUMNS = ["feed_id", "service_date", "stop_id", "window", "lines", "ntrips", "headway",
                "frequency", "stop_name", "geometry"]
STOP_WINDOW_COLUMNS = ["feed_id", "service_date", "stop_id", "window_idx", "window", "lines",
                       "ntrips", "headway", "frequency", "stop_name", "geometry"]

# Example windows of a service day: early morning, the morning peak, the day,
# the evening peak, the evening and the night past midnight.
PEAK_CUTOFFS = (4, 6, 9, 15, 19, 22, 26)

# One window per hour of the service day.
HOURLY_CUTOFFS = tuple(range(25))

# Default range of the multi-date reports: the week around Christmas 2023,
# with weekdays, a weekend and public holidays.
RANGE_FIRST, RANGE_LAST = "2023-12-20", "2023-12-27"
HOLIDAY = "2023-12-25"


def stop_frequency(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                   cutoffs=DEFAULT_CUTOFFS, target: str | None = None) -> DataFrame:
    """Bus stop frequency on one date: trips, lines, headway and vehicles per hour per window.

    Also written as a point layer below ``target``, by default a new folder in the shared folder.
    """
    days = DateRange.of(date)
    freq = frequency.stop_frequency(read_feed(spark, folder), days, cutoffs)
    return layers.keep_layer(freq.select(*STOP_COLUMNS), layers.STOP_LAYER_FIELDS,
                             target or run_folder(spark, "stop_frequency"), days=days)


def stop_frequency_all_modes(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                             cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Stop frequency counting every mode, not only buses."""
    feed = read_feed(spark, folder)
    return (frequency.stop_frequency(feed, DateRange.of(date), cutoffs, route_types=None)
            .select(*STOP_COLUMNS))


def stop_frequency_windows(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                           cutoffs=PEAK_CUTOFFS) -> DataFrame:
    """Bus stop frequency for caller-given windows; windows past 24:00 keep night times unwrapped."""
    feed = read_feed(spark, folder)
    return frequency.stop_frequency(feed, DateRange.of(date), cutoffs).select(*STOP_WINDOW_COLUMNS)


def stop_frequency_window_lines(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                                cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """As stop_frequency_windows, but each window lists only the lines seen in it."""
    feed = read_feed(spark, folder)
    return (frequency.stop_frequency(feed, DateRange.of(date), cutoffs, lines_scope="window")
            .select(*STOP_WINDOW_COLUMNS))


def stop_frequency_hourly(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Bus stop frequency in 24 one-hour windows, for timetable charts of a stop's day."""
    feed = read_feed(spark, folder)
    return (frequency.stop_frequency(feed, DateRange.of(date), HOURLY_CUTOFFS)
            .select(*STOP_WINDOW_COLUMNS))


def stop_frequency_date_range(spark: SparkSession, folder: str, first=RANGE_FIRST,
                              last=RANGE_LAST, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Bus stop frequency for every date of ``[first, last]`` in one pass over stop_times."""
    feed = read_feed(spark, folder)
    return frequency.stop_frequency(feed, DateRange.of(first, last), cutoffs).select(*STOP_COLUMNS)


def stop_frequency_change(spark: SparkSession, folder: str, first=DEFAULT_DATE,
                          second=HOLIDAY) -> DataFrame:
    """Bus trips per stop on two dates side by side."""
    return frequency.stop_frequency_change(read_feed(spark, folder), first, second)


def line_stop_counts(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                     cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Stop visits per bus line, direction, stop and window."""
    feed = read_feed(spark, folder)
    return (frequency.line_stop_counts(feed, DateRange.of(date), cutoffs)
            .select("feed_id", "service_date", "route_id", "route_short_name", "direction_id",
                    "stop_id", "window", "ntrips", "frequency"))


def peak_trips(spark: SparkSession, folder: str, date=DEFAULT_DATE,
               cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Largest number of bus trips at one stop and window, with the stops reaching it."""
    feed = read_feed(spark, folder)
    return frequency.peak_trips(frequency.stop_frequency(feed, DateRange.of(date), cutoffs))


def busiest_stops(spark: SparkSession, folder: str, date=DEFAULT_DATE, k: int = 10) -> DataFrame:
    """The ``k`` bus stops of every feed with the most trips on ``date``."""
    feed = read_feed(spark, folder)
    return frequency.busiest_stops(frequency.stop_frequency(feed, DateRange.of(date)), k)


def route_frequency(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                    cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Trips per line, direction and window with headway and vehicles per hour."""
    return frequency.route_frequency(read_feed(spark, folder), DateRange.of(date), cutoffs)


def route_service_span(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """First and last departure and span of service per line and direction."""
    return frequency.route_service_span(read_feed(spark, folder), DateRange.of(date))


def stop_mode_mix(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Running trips of each mode per stop."""
    return frequency.stop_mode_mix(read_feed(spark, folder), DateRange.of(date))
