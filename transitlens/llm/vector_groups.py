"""Near-duplicate vectors: spherical k-means cells and blocked cosine products within them.

Each vector lives in the cell of its nearest centre and also visits every later cell that
can hold a vector linked to it, so each link across a border is seen exactly once.  Cells
are cut into blocks of bounded size, and every block of visitors is multiplied with every
block of residents in a task of its own.  Only counts and connecting edges leave a block.

For unit vectors u and v with home centres c and d, v is at least as near to d as to c.  So
u.(c - d) is at most (u - v).(c - d), and for a link at most sqrt(2 - 2 least) |c - d|.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from transitlens.llm.components import components
from transitlens.session import reusable

LEAST_COSINE = 0.9
# the sample that centres are fitted on, and the most centres
SAMPLE = 20_000
MOST_CELLS = 4096
# small tables have so many cells; larger ones have one per block, as each visit copies a vector
FEW_CELLS = 16
BLOCK = 4096
# more than the rounding errors of a cosine
ROUNDING = 1e-9


def usable(column: str) -> F.Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Unit centres of the cells; an empty cell takes a random vector."""
    draw = np.random.default_rng(seed)
    centres = vectors[draw.choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        empty = np.linalg.norm(sums, axis=1) < 1e-9
        sums[empty] = vectors[draw.integers(0, len(vectors), empty.sum())]
        centres = _unit(sums)
    return centres


def alike(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of ``least`` or more.

    Products of unit vectors carry rounding errors, so pairs next to the limit are worked out
    again with more digits: their cosine is the double nearest to the true one.
    """
    cosines = _unit(a) @ _unit(b).T
    linked = cosines >= least + ROUNDING
    rows, columns = np.nonzero(linked != (cosines >= least - ROUNDING))
    for at in range(0, len(rows), 50_000):
        near = rows[at:at + 50_000], columns[at:at + 50_000]
        u, v = a[near[0]].astype(np.longdouble), b[near[1]].astype(np.longdouble)
        exact = (u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1))
        linked[near] = exact.astype(np.float64) >= least
    return linked


def connected(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row and column that links join, named by its first row; each needs a link."""
    across = np.ascontiguousarray(linked.T)
    of_row, of_column = np.full(len(linked), -1), np.full(len(across), -1)
    for start in range(len(linked)):
        reached = np.array([start] if of_row[start] < 0 else [], int)
        while reached.size:
            of_row[reached] = start
            columns = np.flatnonzero(linked[reached].any(0) & (of_column < 0))
            of_column[columns] = start
            reached = np.flatnonzero(across[columns].any(0) & (of_row < 0))
    return of_row, of_column


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 least: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component) of every vector with a link, for distinct non-null ids.

    Vectors link at a cosine of ``least`` or more in double precision; vectors of different
    length never do.  The component is the smallest id that links reach.
    """
    stored = np.float32 if vectors.schema[vector_column].dataType.elementType == FloatType() else np.float64
    rows = vectors.where(usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .withColumn("size", F.size("vector"))
    sizes = {r["size"]: r["count"] for r in rows.groupBy("size").count().orderBy("size").collect()}
    centres, margins = {}, {}
    for size, count in sizes.items():
        sample = rows.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
        cells = int(min(MOST_CELLS, max(1, min(FEW_CELLS, count ** 0.5), count / BLOCK), len(sample)))
        # equal centres would share their vectors by rounding errors
        own = centres[size] = np.unique(spherical_means(_unit(np.stack(sample["vector"])), cells).round(9), axis=0)
        apart = np.sqrt(np.maximum(0, (own ** 2).sum(1)[:, None] + (own ** 2).sum(1) - 2 * own @ own.T) + ROUNDING ** 2)
        # earlier cells visit this one, not the other way round
        margins[size] = np.where(np.tri(len(own), k=-1, dtype=bool), -np.inf, (max(0, 2 - 2 * least)) ** 0.5 * apart + ROUNDING)

    def cells_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        lengths = batch.column("size").to_numpy()
        for size in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == size))
            values = part.column("vector").flatten().to_numpy().reshape(-1, size)
            near = _unit(values) @ centres[size].T
            home = near.argmax(1)
            yield size, part.column("id").to_numpy(), values, home, near.max(1, keepdims=True) - near <= margins[size][home]

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, _, home, visits in cells_of(batch):
                cells = np.arange(visits.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cells), size)), pa.array(cells),
                     pa.array(np.bincount(home, minlength=len(cells))), pa.array(visits.sum(0))],
                    names=["size", "cell", "residents", "visitors"])

    # one row per cell, so their number is bounded; a vector between two cells may move into an empty one
    blocks = {(r["size"], r["cell"]): [max(1, -(-r[side] // BLOCK)) for side in ("residents", "visitors")] for r in rows.mapInArrow(
        count_cells, "size long, cell long, residents long, visitors long").groupBy("size", "cell").agg(
        F.sum("residents").alias("residents"), F.sum("visitors").alias("visitors")).collect()}

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block that a vector takes part in, as a resident or as a visitor."""
        for batch in batches:
            for size, ids, values, home, visits in cells_of(batch):
                out = []
                for row, (ident, own) in enumerate(zip(ids.tolist(), home.tolist(), strict=True)):
                    mix = (ident * 0x9E3779B97F4A7C15 >> 17) & 0xFFFFFFFF
                    for cell in np.flatnonzero(visits[row]).tolist():
                        high, wide = blocks[size, cell]
                        out += [(row, cell, part, mix % wide, False, own) for part in range(high)]
                    high, wide = blocks[size, own]
                    out += [(row, own, mix % high, part, True, own) for part in range(wide)]
                for at in range(0, len(out), 20_000):
                    at_rows, *columns = zip(*out[at:at + 20_000], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at_rows), size)), *(pa.array(c, t) for c, t in zip(columns, (
                            pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()), strict=True)),
                         pa.array(ids[list(at_rows)]),
                         pa.array([x.tobytes() for x in values[list(at_rows)].astype(stored)], pa.binary())],
                        names=["size", "cell", "part", "side", "resident", "home", "id", "vector"])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of a block: how many each vector has, and an edge to the smallest id that they reach.

        A link across a border is seen from the visitor's side only, and counts for both.
        """
        here, there = block[~block["resident"]], block[block["resident"]]
        if here.empty or there.empty:
            return pd.DataFrame({"id": [], "links": [], "other": []})
        a, b = (np.frombuffer(b"".join(x["vector"]), stored).reshape(len(x), -1).astype(np.float64) for x in (here, there))
        ids, others = here["id"].to_numpy(), there["id"].to_numpy()
        linked = alike(a, b, least) & (ids[:, None] != others[None])
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows, columns)]
        if not linked.size:
            return pd.DataFrame({"id": [], "links": [], "other": []})
        back = linked[here["home"].to_numpy()[rows] != block["cell"].iloc[0]].sum(0)
        ids = np.r_[ids[rows], others[columns]]
        group = np.concatenate(connected(linked))
        smallest = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, ids)
        return pd.DataFrame({"id": ids, "links": np.r_[linked.sum(1), back], "other": smallest[group]})

    dealt = rows.mapInArrow(deal, "size long, cell long, part long, side long, resident boolean, home long, "
                                  "id long, vector binary")
    found = reusable(dealt.groupBy("size", "cell", "part", "side").applyInPandas(
        compare, "id long, links long, other long").groupBy("id", "other").agg(F.sum("links").alias("links")))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("n_links")) \
        .join(groups.withColumnRenamed("node", "id"), "id")
