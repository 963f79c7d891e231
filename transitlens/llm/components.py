"""Connected components of a graph whose edges lie in a DataFrame or in one task's arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import reusable


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index of each of ``size`` nodes' component under the given edges."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        # a node's label moves with the node that it named so far
        for ends in (label[left], label[right]):
            np.minimum.at(new, ends, low)
        while (jumped := new[new] if size else new).tobytes() != new.tobytes():
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); the component is its smallest node.

    Alternates large stars and small stars: each node hands its neighbours the smallest
    node it knows, until nothing changes.  The number of rounds grows with the logarithm
    of the longest path, and a node with very many neighbours only meets their minimum.
    Nodes must be non-null; an edge from a node to itself says nothing.
    """
    def smallest_known(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(low, "a").withColumn("low", F.least("low", "a"))

    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = reusable(pairs.where("a != b").distinct())
        return pairs, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars, state = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while state != before and state[0]:
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest_known(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = smallest_known(large.where("a != b").distinct())
        stars, state = settled(small.select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                              F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
