"""Places on a line in metres, for whole Arrow batches at once.

A line's running length in metres is computed once for all of its vertices.  A point
snapped to the line then only needs its own edge: the metres up to it from the edge's
start, and those back from its end.  The length between two places follows from these
numbers, without cutting the path between them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.geometry import utm_zone
from transitlens.functions.nearest import VERTEX_COLUMNS, nearest_in_batch
from transitlens.functions.projection import utm_xy

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE_FIELDS = [("edge", T.IntegerType()), ("measure", T.DoubleType()), ("east", T.DoubleType()),
                ("north", T.DoubleType()), ("metres_from", T.DoubleType()), ("metres_to", T.DoubleType())]


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vx")
        many = lists.value_lengths().to_numpy()
        xs, ys = (batch.column(c).flatten().to_numpy() for c in ("vx", "vy"))
        zone, south = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), many) for c in ("zone", "south"))
        east, north = utm_xy(xs, ys, zone, south)
        steps = np.hypot(np.diff(east, prepend=east[:1]), np.diff(north, prepend=north[:1]))
        starts = np.cumsum(many) - many
        metres = [np.cumsum(np.r_[0.0, steps[a + 1:a + n]]) for a, n in zip(starts, many, strict=True)]
        ends = pa.array(np.r_[0, np.cumsum(many)].astype(np.int32))
        values = pa.array(np.concatenate(metres) if metres else np.zeros(0))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, values)],
                                         names=[*batch.schema.names, "vmetres"])


def with_running_metres(lines: DataFrame) -> DataFrame:
    """Lines with ``zone`` and ``south`` of their first point and ``vmetres``, the metres up to each vertex."""
    first_x, first_y = F.col("vx")[0], F.col("vy")[0]
    zoned = lines.withColumn("zone", utm_zone(first_x, first_y)).withColumn("south", first_y < 0)
    return zoned.mapInArrow(_running, T.StructType([*zoned.schema.fields,
                                                    T.StructField("vmetres", T.ArrayType(T.DoubleType()))]))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    drop = {*VERTEX_COLUMNS, "vmetres", "total", "px", "py", "zone", "south"}
    for batch in batches:
        if not len(batch):
            continue
        near = nearest_in_batch(batch)
        edge = near.column("edge").to_numpy()
        at = batch.column("vx").offsets.to_numpy()[:-1] + edge
        xs, ys = (batch.column(c).values.to_numpy() for c in ("vx", "vy"))
        metres = batch.column("vmetres")
        place = metres.offsets.to_numpy()[:-1] + edge
        running = metres.values.to_numpy()
        zone, south = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("zone", "south"))
        ax, ay = utm_xy(xs[at], ys[at], zone, south)
        bx, by = utm_xy(xs[at + 1], ys[at + 1], zone, south)
        east, north = utm_xy(near.column("snap_x").to_numpy(), near.column("snap_y").to_numpy(), zone, south)
        keep = [c for c in batch.schema.names if c not in drop]
        found = [near.column("edge"), near.column("measure"), pa.array(east), pa.array(north),
                 pa.array(running[place + 1] - np.hypot(bx - east, by - north)),
                 pa.array(running[place] + np.hypot(east - ax, north - ay))]
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *found],
                                         names=[*keep, *[name for name, _ in PLACE_FIELDS]])


def with_places(points: DataFrame) -> DataFrame:
    """Snaps ``(px, py)`` to the row's line, which comes from ``with_running_metres`` and is dropped.

    Adds the edge, the fraction ``measure`` of the line up to the point, its UTM coordinates, and
    its metres along the line as counted back from the edge's end and on from its start.
    """
    drop = {*VERTEX_COLUMNS, "vmetres", "total", "px", "py", "zone", "south"}
    fields = [f for f in points.schema.fields if f.name not in drop]
    return points.mapInArrow(_placed, T.StructType(fields + [T.StructField(n, t) for n, t in PLACE_FIELDS]))


def metres_between(start: Column, end: Column) -> Column:
    """Metres along the line from one place of ``with_places`` on to a later one."""
    dx, dy = end["east"] - start["east"], end["north"] - start["north"]
    return F.when(start["edge"] == end["edge"], F.sqrt(dx * dx + dy * dy)) \
        .otherwise(end["metres_to"] - start["metres_from"])
