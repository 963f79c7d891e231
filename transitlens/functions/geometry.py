"""Geometry as plain columns: points are ``struct<x: double, y: double>`` (x is
longitude), lines are arrays of points, all in WGS-84 degrees unless stated.

Zones of the UTM grid are chosen here as column expressions; the projection
itself and metric lengths are in ``projection``.  Stored layers hold geometry as
well-known text, which map tools read and databases import.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def planar_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Straight distance in the units of the coordinates."""
    dx, dy = bx - ax, by - ay
    return F.sqrt(dx * dx + dy * dy)


def utm_zone(lon: Column, lat: Column) -> Column:
    """UTM zone number of a point, with the Norway (32V) and Svalbard (31X-37X) exceptions."""
    regular = F.least(F.floor((lon + 180) / 6) + 1, F.lit(60)).cast("int")
    return (F.when((lat >= 56) & (lat < 64) & (lon >= 3) & (lon < 12), F.lit(32))
            .when((lat >= 72) & (lat < 84) & (lon >= 0) & (lon < 9), F.lit(31))
            .when((lat >= 72) & (lat < 84) & (lon >= 9) & (lon < 21), F.lit(33))
            .when((lat >= 72) & (lat < 84) & (lon >= 21) & (lon < 33), F.lit(35))
            .when((lat >= 72) & (lat < 84) & (lon >= 33) & (lon < 42), F.lit(37))
            .otherwise(regular))


def utm_epsg(zone: Column, lat: Column) -> Column:
    """EPSG code of the UTM zone: 326zz north of the equator, 327zz south."""
    return F.when(lat >= 0, F.lit(32600) + zone).otherwise(F.lit(32700) + zone).cast("int")


def _pair(p: Column) -> Column:
    """``x y``; a missing coordinate is nan."""
    missing = F.lit(float("nan"))
    return F.concat_ws(" ", F.coalesce(p["x"], missing).cast("string"), F.coalesce(p["y"], missing).cast("string"))


def to_wkt(geometry: Column, dtype: T.DataType) -> Column:
    """A point or line as well-known text with every digit kept; null stays null."""
    if isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit("LINESTRING ("), F.array_join(F.transform(geometry, _pair), ", "), F.lit(")"))
        return F.when(F.size(geometry) > 0, text).when(geometry.isNotNull(), F.lit("LINESTRING EMPTY"))
    text = F.concat(F.lit("POINT ("), _pair(geometry), F.lit(")"))
    nowhere = geometry["x"].isNull() & geometry["y"].isNull()
    return F.when(geometry.isNull(), F.lit(None)).when(nowhere, F.lit("POINT EMPTY")).otherwise(text)


def from_wkt(text: Column, dtype: T.DataType) -> Column:
    """The point or line that ``to_wkt`` wrote."""
    def coordinate(pair: Column, at: int) -> Column:
        value = F.get(F.split(pair, " "), F.lit(at)).try_cast("double")
        return F.when(~F.isnan(value), value)

    def read(pair: Column) -> Column:
        return point(coordinate(pair, 0), coordinate(pair, 1))

    inner = F.regexp_extract(text, r"\((.*)\)", 1)
    if isinstance(dtype, T.ArrayType):
        empty = F.array().cast(dtype)
        return F.when(text == "LINESTRING EMPTY", empty).when(text.isNotNull(), F.transform(F.split(inner, ", "), read))
    return F.when(text.isNotNull(), read(inner))
