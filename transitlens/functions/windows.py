"""Time windows of the service day.

Windows are given as cutoffs in hours, strictly increasing, fractions allowed;
window ``i`` is the half-open interval ``[c_i, c_i+1)``.  Bounds are rounded to
whole seconds.  The window list is a handful of literals, so binning a time is
a ``CASE`` expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.times import wrap_once

DEFAULT_CUTOFFS = (0, 24)


@dataclass(frozen=True)
class Window:
    idx: int
    label: str
    start_s: int
    end_s: int

    @property
    def length_s(self) -> int:
        return self.end_s - self.start_s


def hour_label(seconds: int) -> str:
    """``H:MM`` for a bound; times past 24:00 are shown minus 24 hours (24:30 is '0:30')."""
    hours, minutes = seconds // 3600, (seconds % 3600) // 60
    if seconds > 24 * 3600:
        hours -= 24
    return f"{hours}:{minutes:02d}"


def window_table(cutoffs: Sequence[float] = DEFAULT_CUTOFFS) -> list[Window]:
    cuts = [float(c) for c in cutoffs]
    if len(cuts) < 2:
        raise ValueError("at least two cutoffs are needed")
    if any(b <= a for a, b in zip(cuts, cuts[1:])):
        raise ValueError("cutoffs must be strictly increasing")
    bounds = [int(math.floor(c * 3600 + 0.5)) for c in cuts]
    return [Window(i, f"{hour_label(a)}-{hour_label(b)}", a, b)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def wraps(cutoffs: Sequence[float]) -> bool:
    """Times past midnight fold back onto the day when no window reaches past 24:00."""
    return max(float(c) for c in cutoffs) <= 24


def day_seconds(seconds: Column, cutoffs: Sequence[float]) -> Column:
    """Departure seconds as binned: wrapped once past 24:00 if the windows end by 24:00."""
    return wrap_once(seconds) if wraps(cutoffs) else seconds


def placed(seconds: Column, cutoffs: Sequence[float], windows: list[Window]) -> Column:
    """``struct<s, idx>``: the binned seconds (wrapped as ``day_seconds``) and window index.

    The seconds are bound once to a lambda variable, so the parsing that
    produces them runs once per row; written inline, the optimizer would copy
    it into every bound test of the window conditions.
    """
    def bin_one(s: Column) -> Column:
        day = day_seconds(s, cutoffs)
        return F.struct(day.alias("s"), window_index(day, windows).alias("idx"))

    return F.transform(F.array(seconds), bin_one)[0]


def _pick(seconds: Column, windows: list[Window], value) -> Column:
    expr = None
    for w in windows:
        cond = (seconds >= w.start_s) & (seconds < w.end_s)
        expr = F.when(cond, value(w)) if expr is None else expr.when(cond, value(w))
    return expr


def window_index(seconds: Column, windows: list[Window]) -> Column:
    """Index of the window holding ``seconds``, or null."""
    return _pick(seconds, windows, lambda w: F.lit(w.idx))


def window_label(index: Column, windows: list[Window]) -> Column:
    return _pick_by_index(index, windows, lambda w: F.lit(w.label))


def window_length_s(index: Column, windows: list[Window]) -> Column:
    return _pick_by_index(index, windows, lambda w: F.lit(w.length_s))


def _pick_by_index(index: Column, windows: list[Window], value) -> Column:
    expr = None
    for w in windows:
        expr = F.when(index == w.idx, value(w)) if expr is None else expr.when(index == w.idx, value(w))
    return expr


def headway_minutes(ntrips: Column, length_s: Column) -> Column:
    """Whole minutes between vehicles: floor(window minutes / trips), which may be 0."""
    return F.floor(length_s / (ntrips * F.lit(60))).cast("bigint")


def per_hour(ntrips: Column, length_s: Column) -> Column:
    """Vehicles per hour: trips divided by the window length in hours."""
    return ntrips / (length_s / F.lit(3600.0))
