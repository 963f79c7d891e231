"""Clusters vectors around centroids in exact integer arithmetic.

Components are scaled to whole numbers, so sums and distances are the same on every
cluster size and order of rows.  Each vector keeps its dot product with every centroid.
A round moves few components of a centroid once the clusters settle, so a dot product is
not computed anew: only the changed components are multiplied and added.  Squared
distances follow from the dot products and the centroids' own squares.

The vectors with their dot products are written to the shared folder once a round; the
round before it is deleted then.  Only the sums per cluster reach the Spark driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.session import shared_dir
from transitlens.sources.tables import delete_folder

SCALE = 1024
# scaled components up to here have exact 64-bit distances for 64 components
MOST = 1 << 27


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int = SCALE) -> DataFrame:
    """(id, vector) with components scaled to whole numbers.

    Vectors that are null, have another number of components, or have any that is null, not
    finite or beyond ``MOST`` when scaled, are left out.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    good = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False)))
    return vectors.where((F.size(vector_column) == size) & good).select(
        F.col(id_column).alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def first_centroids(whole: DataFrame, order: Column, count: int) -> np.ndarray:
    """The vectors that come first in ``order``; fewer if there are fewer."""
    rows = whole.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def update_dots(dots: np.ndarray, vectors: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Dot products after the centroids moved by ``step``; components that stayed cost nothing."""
    dots = dots.copy()
    for at, moved in enumerate(step):
        changed = np.flatnonzero(moved)
        if len(changed):
            dots[:, at] += vectors[:, changed].astype(np.int64) @ moved[changed]
    return dots


def assign(state: DataFrame, centroids: np.ndarray, step: np.ndarray) -> DataFrame:
    """(id, vector, dots, cluster, distance) with the dot products brought up to date.

    ``state`` has id and vector, and dots but for the first time, when ``step`` is the
    centroids themselves.  The nearest centroid wins, the first of equals.
    """
    count, width = centroids.shape
    squares = (centroids * centroids).sum(axis=1)
    schema = T.StructType([state.schema["id"], state.schema["vector"], T.StructField("dots", T.ArrayType(T.LongType())),
                           T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            known = _matrix(batch.column("dots"), count) if "dots" in batch.schema.names \
                else np.zeros((len(vectors), count), np.int64)
            dots = update_dots(known, vectors, step)
            apart = squares - 2 * dots
            cluster = apart.argmin(axis=1)
            own = np.square(vectors.astype(np.int64)).sum(axis=1)
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                 pa.array(cluster, pa.int32()), pa.array(own + apart[np.arange(len(vectors)), cluster])],
                names=schema.names)

    return state.select(*[c for c in ("id", "vector", "dots") if c in state.columns]).mapInArrow(run, schema)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = state.groupBy("cluster").agg(F.count("*").alias("count"), *(
        F.sum(F.get("vector", F.lit(i)).cast("long")).alias(f"sum{i}") for i in range(centroids.shape[1])))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"]] = [row[i] // row["count"] for i in range(2, len(row))]
    return moved


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, order: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                    size: int = 64, count: int = 8, rounds: int = 10) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    ``order`` is a column of ``id`` that says which vectors the centroids start from.
    After ``rounds`` rounds the vectors are assigned once more.  See ``whole_vectors`` for
    vectors that are left out; repeated rows count each.  Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_column, vector_column, size)
    centroids = first_centroids(whole, order, count)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
        rounds = 0
    folder = f"{shared_dir(spark)}/centroids-{uuid.uuid4().hex}"
    state, step = whole, centroids
    for turn in range(rounds + 1):
        assign(state, centroids, step).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn:
            delete_folder(spark, f"{folder}/{turn - 1}")
        if turn < rounds:
            moved = moved_centroids(state, centroids)
            centroids, step = moved, moved - centroids
    sums = {r["cluster"]: r["sum"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    inertia = sum(sums.values())
    clusters = spark.createDataFrame(
        [(i, sums.get(i, 0), inertia, digest(c)) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # a row per centroid
    return state.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
