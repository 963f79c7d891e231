"""Time-of-day columns.

GTFS times are text offsets ``H:MM:SS`` from the start of the service day.
Hours may pass 24 (night trips belong to the previous service day), so they
are kept as whole seconds in a ``bigint``, never as a time-of-day type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400

# A valid time: one or more digits of hours, then minutes and seconds 00-59.
TIME_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def to_seconds(text: Column) -> Column:
    """Seconds since the start of the service day, or null for null or malformed text.

    One pattern test, then plain substrings: a valid text always ends in
    ``MM:SS``, and the hours are everything before the first colon.
    """
    hours = F.substring_index(text, ":", 1).try_cast("bigint")
    minutes = F.substring(text, -5, 2).try_cast("int")
    seconds = F.substring(text, -2, 2).try_cast("int")
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), (minutes * 60 + seconds).cast("bigint"))
    return F.when(text.rlike(TIME_PATTERN), total)


def wrap_once(seconds: Column) -> Column:
    """Fold a time of 24:00:00 or later back by one day, once only (48:00:00 gives 86400)."""
    return F.when(seconds >= DAY_SECONDS, seconds - DAY_SECONDS).otherwise(seconds)


def to_hms(seconds: Column) -> Column:
    """Seconds as ``H:MM:SS`` text with unpadded hours."""
    return F.format_string("%d:%02d:%02d", F.floor(seconds / 3600).cast("bigint"),
                           F.floor((seconds % 3600) / 60).cast("bigint"), (seconds % 60).cast("bigint"))
