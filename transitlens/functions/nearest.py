"""Nearest point of a polyline, for whole Arrow batches at once.

Each row holds a point ``(px, py)`` and the vertices of one polyline as lists
``vx``, ``vy`` (coordinates), ``vcum`` (length travelled before the vertex)
and ``vlen`` (length of the edge starting at the vertex), plus the line's
``total`` length.  All edges of all rows in a batch are evaluated together
with NumPy; per row the edge at the smallest distance wins, the earliest edge
on ties.  The arithmetic is the planar formula in the same order as the
column expressions elsewhere in the package:

    t = clamp(((p - a)·(b - a)) / |b - a|², 0, 1)   (0 on a zero-length edge)
    q = a + t (b - a);  dist = |p - q|;  measure = (cum_a + t·len_a) / total
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_FIELDS = [("edge", pa.int32()), ("t", pa.float64()), ("measure", pa.float64()),
                 ("snap_x", pa.float64()), ("snap_y", pa.float64()), ("snap_dist", pa.float64())]
VERTEX_COLUMNS = ["vx", "vy", "vcum", "vlen"]
# vertices worked on at once
MOST_VERTICES = 200_000


def _list_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)


def nearest_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch without the vertex lists, plus edge, t, measure, snap point and distance."""
    n = batch.num_rows
    keep = [name for name in batch.schema.names if name not in VERTEX_COLUMNS]
    offsets, xs = _list_parts(batch.column("vx"))
    _, ys = _list_parts(batch.column("vy"))
    _, cums = _list_parts(batch.column("vcum"))
    _, lens = _list_parts(batch.column("vlen"))
    px = batch.column("px").to_numpy(zero_copy_only=False).astype(np.float64)
    py = batch.column("py").to_numpy(zero_copy_only=False).astype(np.float64)
    total = batch.column("total").to_numpy(zero_copy_only=False).astype(np.float64)

    counts = np.diff(offsets)
    edges_per_row = np.maximum(counts - 1, 0)
    row = np.repeat(np.arange(n), edges_per_row)
    first = np.repeat(offsets[:-1], edges_per_row)
    local = np.arange(row.size) - np.repeat(np.cumsum(edges_per_row) - edges_per_row, edges_per_row)
    a = first + local
    b = a + 1
    ax, ay = xs[a], ys[a]
    dx, dy = xs[b] - ax, ys[b] - ay
    len2 = dx * dx + dy * dy
    rx, ry = px[row], py[row]
    with np.errstate(divide="ignore", invalid="ignore"):
        raw = ((rx - ax) * dx + (ry - ay) * dy) / len2
    t = np.where(len2 == 0, 0.0, np.minimum(np.maximum(raw, 0.0), 1.0))
    qx, qy = ax + t * dx, ay + t * dy
    ex, ey = rx - qx, ry - qy
    dist = np.sqrt(ex * ex + ey * ey)
    measure = (cums[a] + t * lens[a]) / total[row]

    # the first edge at the smallest distance of its row; fmin leaves out what is not a number, as long as there are others
    filled = np.flatnonzero(edges_per_row)
    starts = (np.cumsum(edges_per_row) - edges_per_row)[filled]
    least = np.repeat(np.fmin.reduceat(dist, starts), edges_per_row[filled]) if filled.size else dist
    hits = np.flatnonzero((dist == least) | np.isnan(least))
    best = hits[np.searchsorted(hits, starts)]
    owner = row[best]

    def per_row(values: np.ndarray, dtype) -> pa.Array:
        out = np.zeros(n, dtype=dtype)
        present = np.zeros(n, dtype=bool)
        out[owner] = values[best]
        present[owner] = True
        return pa.array(out, mask=~present)

    arrays = [batch.column(name) for name in keep]
    arrays += [per_row(local.astype(np.int32), np.int32), per_row(t, np.float64),
               per_row(measure, np.float64), per_row(qx, np.float64), per_row(qy, np.float64),
               per_row(dist, np.float64)]
    names = keep + [name for name, _ in RESULT_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def parts_of(batch: pa.RecordBatch, lists: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose ``lists`` have about ``MOST_VERTICES`` elements, which bounds the memory of NumPy."""
    ends = np.cumsum(batch.column(lists).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + MOST_VERTICES, "right")))
        yield batch.slice(start, end - start)
        start = end


def nearest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts_of(batch, "vx"):
            yield nearest_in_batch(part)
