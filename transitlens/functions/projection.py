"""UTM projection and metric line lengths, for whole Arrow batches at once.

The transverse Mercator projection of UTM is evaluated with the Krüger series
to sixth order in the third flattening (Karney 2011, "Transverse Mercator with
an accuracy of a few nanometers"): WGS-84, scale 0.9996 on the central
meridian, false easting 500 km, false northing 10,000 km in the south.  All
points of all lines in a batch are projected together with NumPy.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from transitlens.functions.nearest import parts_of

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 ellipsoid and UTM parameters.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E = 2 * math.sqrt(_N) / (1 + _N)
_RECTIFYING_RADIUS = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64 + _N ** 6 / 256)
# Series coefficients alpha_1 .. alpha_6 of the forward projection.
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180 - 127 * _N ** 5 / 288
    + 7891 * _N ** 6 / 37800,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440 + 281 * _N ** 5 / 630
    - 1983433 * _N ** 6 / 1935360,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140 + 15061 * _N ** 5 / 26880 + 167603 * _N ** 6 / 181440,
    49561 * _N ** 4 / 161280 - 179 * _N ** 5 / 168 + 6601661 * _N ** 6 / 7257600,
    34729 * _N ** 5 / 80640 - 3418889 * _N ** 6 / 1995840,
    212378941 * _N ** 6 / 319334400,
]


def utm_xy(lon: np.ndarray, lat: np.ndarray, zone: np.ndarray,
           south: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Easting and northing in metres of points in the given UTM zones."""
    central = (zone.astype(np.float64) - 1) * 6 - 180 + 3
    phi = np.radians(lat)
    lam = np.radians(lon - central)
    sin_phi = np.sin(phi)
    tau = np.sinh(np.arctanh(sin_phi) - _E * np.arctanh(_E * sin_phi))
    xi_p = np.arctan2(tau, np.cos(lam))
    eta_p = np.arctanh(np.sin(lam) / np.sqrt(1.0 + tau * tau))
    xi, eta = xi_p.copy(), eta_p.copy()
    for j, alpha in enumerate(_ALPHA, start=1):
        xi += alpha * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
        eta += alpha * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
    k = UTM_SCALE * _RECTIFYING_RADIUS
    return UTM_FALSE_EASTING + k * eta, k * xi + np.where(south, UTM_FALSE_NORTHING_SOUTH, 0.0)


def lengths_in_batch(batch: pa.RecordBatch, geometry: str, zone: str, south: str,
                     out: str) -> pa.RecordBatch:
    """The batch plus ``out``: each line's length in metres in its row's UTM zone."""
    lines = batch.column(geometry)
    offsets = lines.offsets.to_numpy()
    points = lines.values
    xs = points.field("x").to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    ys = points.field("y").to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    zones = batch.column(zone).to_numpy(zero_copy_only=False)
    souths = batch.column(south).to_numpy(zero_copy_only=False).astype(bool)
    n = batch.num_rows
    counts = np.diff(offsets)
    # project every point of every line once
    point_row = np.repeat(np.arange(n), counts)
    first_point = offsets[0]
    e, north = utm_xy(xs[first_point:offsets[-1]], ys[first_point:offsets[-1]],
                      zones[point_row], souths[point_row])
    # a step joins point i to point i + 1 of the same line
    steps_per_row = np.maximum(counts - 1, 0)
    step_row = np.repeat(np.arange(n), steps_per_row)
    local = np.arange(step_row.size) - np.repeat(np.cumsum(steps_per_row) - steps_per_row,
                                                 steps_per_row)
    a = np.repeat(offsets[:-1], steps_per_row) + local - first_point
    de, dn = e[a + 1] - e[a], north[a + 1] - north[a]
    lengths = np.bincount(step_row, weights=np.sqrt(de * de + dn * dn), minlength=n)
    names = batch.schema.names + [out]
    return pa.RecordBatch.from_arrays([batch.column(c) for c in batch.schema.names]
                                      + [pa.array(lengths, pa.float64())], names=names)


def with_utm_length(df: DataFrame, geometry: str, zone: str, south: str, out: str) -> DataFrame:
    """Adds ``out``: the length in metres of the ``geometry`` line in its UTM zone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, geometry):
                yield lengths_in_batch(part, geometry, zone, south, out)

    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])
    return df.mapInArrow(run, schema)
