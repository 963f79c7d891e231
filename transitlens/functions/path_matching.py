"""Places the stops of a trip on its shape in travel order, for whole Arrow batches at once.

Where a shape crosses itself or runs back along a street, the point nearest to a stop may
lie on the wrong pass.  So every edge of the shape is a candidate for every stop, and the
edges are chosen together: along the trip the places never go back, and the sum of squared
distances is the smallest possible.  The sums are built from the last stop to the first,
each with the best that can follow it, so the work grows with stops times edges.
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

# Sums that differ by less are equal: passes along one street are measured in either direction.
SAME = 1e-9


def match_stops(px: np.ndarray, py: np.ndarray, vx: np.ndarray, vy: np.ndarray, vcum: np.ndarray,
                vlen: np.ndarray, total: float) -> list[tuple[int, float, float, float]] | None:
    """(edge, measure, x, y) of every stop in order, or None if they fit in no way.

    Of equally good choices the one with smaller measures wins, the first stop's before others.
    """
    ax, ay, dx, dy = vx[:-1], vy[:-1], np.diff(vx), np.diff(vy)
    square = dx * dx + dy * dy
    t = np.clip(((px[:, None] - ax) * dx + (py[:, None] - ay) * dy) / square, 0.0, 1.0)
    x, y = ax + t * dx, ay + t * dy
    cost = (px[:, None] - x) ** 2 + (py[:, None] - y) ** 2
    measure = (vcum[:-1] + t * vlen[:-1]) / total
    # best[i, e]: the smallest sum of the stops from i on with stop i on edge e
    best = cost.copy()
    for i in range(len(px) - 2, -1, -1):
        later = np.r_[np.minimum.accumulate(best[i + 1][::-1])[::-1][1:], np.inf]
        same_edge = np.where(measure[i + 1] >= measure[i], best[i + 1], np.inf)
        best[i] += np.minimum(later, same_edge)
    chosen: list[tuple[int, float, float, float]] = []
    open_edges = np.ones(len(ax), bool)
    for i in range(len(px)):
        sums = np.where(open_edges, best[i], np.inf)
        least = sums.min()
        if not np.isfinite(least):
            return None
        good = np.flatnonzero(sums <= least * (1 + SAME) + 1e-24)
        edge = int(good[np.argmin(measure[i][good])])
        chosen.append((edge, float(measure[i][edge]), float(x[i][edge]), float(y[i][edge])))
        if i + 1 < len(px):
            open_edges[:edge] = False
            open_edges[edge] = measure[i + 1][edge] >= measure[i][edge]
    return chosen


PLACES = pa.list_(pa.struct([("edge", pa.int32()), ("m", pa.float64()),
                             ("p", pa.struct([("x", pa.float64()), ("y", pa.float64())]))]))


def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``places`` to rows with ``xs`` and ``ys`` of their stops and the vertices of their shape; null if unfit."""
    for batch in batches:
        places = []
        for row in zip(*(batch.column(c) for c in ("xs", "ys", "vx", "vy", "vcum", "vlen")), batch.column("total")):
            found = match_stops(*(v.values.to_numpy(zero_copy_only=False) for v in row[:6]), row[6].as_py())
            places.append(found and [{"edge": e, "m": m, "p": {"x": x, "y": y}} for e, m, x, y in found])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, PLACES)], names=[*batch.schema.names, "places"])
