"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Equal fingerprints are one trie entry.  If two fingerprints differ in at most k bits,
then of k + 2 blocks of bits at least two are equal, so the trie is entered once for
every choice of two blocks, at the node that those blocks name.  From there pairs of
nodes are followed down together: each level splits both nodes by the next bit and
adds one to the difference where they part, and pairs over the budget are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.components import components, local_roots
from transitlens.llm.names import unused
from transitlens.llm.worker import rows_by_size
from transitlens.session import reusable

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# fingerprints of one node that a task compares with the whole node; larger nodes get more tasks
NODE_ROWS = 16384


def _hashes(text: str, words: int) -> Iterator[int]:
    import xxhash

    found = text.encode().lower().split()
    if len(found) <= words:
        shingles = [b" ".join(found)] if found else []
    else:
        line = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.r_[0, ends[:-1] + 1]
        shingles = map(line.__getitem__, map(slice, starts[:len(found) - words + 1].tolist(),
                                             ends[words - 1:].tolist()))
    return map(xxhash.xxh64_intdigest, shingles, repeat(SEED))


def add_fingerprints(docs: DataFrame, text_column: str = "text", words: int = SHINGLE) -> DataFrame:
    """Replaces the text by ``fingerprint``, a 64-bit number; other columns stay.

    Words are separated by ASCII white space and A-Z is lower-cased.  A bit is set where
    over half of the shingles' XXH64 values have it.  A text with fewer words than a
    shingle is one shingle; without words (or null) the fingerprint is 0.  A column that is
    already called ``fingerprint`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text_column, "fingerprint")]
    schema = docs.select(*others).schema.add("fingerprint", "long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, text_column, 2 << 20):
            found = []
            for text in batch.column(text_column).to_pylist():
                hashes = np.fromiter(_hashes(text or "", words), np.uint64)
                ones = np.zeros(64, np.int64)
                for at in range(0, len(hashes), 1 << 17):
                    part = hashes[at:at + (1 << 17)].view(np.uint8).reshape(-1, 8)
                    ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
                found.append(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.int64())],
                                             names=[*others, "fingerprint"])

    return docs.mapInArrow(run, schema)


def trie_links(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, own: np.ndarray,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within sorted groups of fingerprints, as (index, smallest linked index).

    Group i is prints[starts[i]:ends[i]], sorted.  Only pairs with an ``own`` member are
    followed.  The result connects what is linked; it has no row for every pair.
    """
    zeros: dict[int, np.ndarray] = {}
    mine = np.r_[0, np.cumsum(own)]
    roots = np.arange(len(prints))

    def split(bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if bit not in zeros:
            zeros[bit] = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)]
        return low + zeros[bit][high] - zeros[bit][low]

    def join(left: np.ndarray, right: np.ndarray) -> None:
        nonlocal roots
        if len(left):
            roots = local_roots(len(prints), np.r_[left, np.arange(len(prints))], np.r_[right, roots])

    big = ends - starts > 1
    stack = [(63, np.stack([starts[big], ends[big], starts[big], ends[big], np.zeros(big.sum(), np.int64)]))]
    while stack:
        bit, pairs = stack.pop()
        a, b, c, d, _ = pairs
        area = (b - a) * (d - c)
        few = (area <= 16) | (bit < 0)
        if few.any():
            x, y, width, size = a[few], c[few], (d - c)[few], area[few]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(width, size)
            left, right = np.repeat(x, size) + at // width, np.repeat(y, size) + at % width
            near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits) \
                & (own[left] | own[right])
            join(left[near], right[near])
        a, b, c, d, differ = pairs[:, ~few]
        if not len(a):
            continue
        m, n = split(bit, a, b), split(bit, c, d)
        same = a == c
        children = np.concatenate([np.stack(x) for x in (
            (a, m, c, n, differ), (m, b, n, d, differ), (a, m, n, d, differ + 1),
            (m[~same], b[~same], c[~same], n[~same], differ[~same] + 1))], axis=1)
        a, b, c, d, differ = children
        children = children[:, (b > a) & (d > c) & (differ <= max_bits)
                            & (mine[b] - mine[a] + mine[d] - mine[c] > 0)]
        for at in range(0, children.shape[1], 1 << 18):
            stack.append((bit - 1, children[:, at:at + (1 << 18)]))
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return linked, roots[linked]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Edges (a, b) that connect the distinct values of ``fingerprint`` within ``max_bits`` bits.

    Fingerprints with a link, direct or over others, are connected by the edges.
    """
    blocks = max_bits + 2
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
             for chosen in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("entry"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("node"))
        for i, m in enumerate(signed)))).alias("e")).select("fingerprint", "e.*")
    shares = entries.groupBy("entry", "node").count().where("count > 1") \
        .select("entry", "node", F.ceil(F.col("count") / node_rows).cast("int").alias("shares"))
    rows = entries.join(shares, ["entry", "node"]) \
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))) \
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "shares") == F.col("share")) \
        .repartition("entry", "node", "share") \
        .sortWithinPartitions("entry", "node", "share", F.col("fingerprint") < 0, "fingerprint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            values = table[3].view(np.uint64)
            cuts = np.flatnonzero((np.diff(table[:3]) != 0).any(axis=0)) + 1
            at, root = trie_links(values, np.r_[0, cuts], np.r_[cuts, len(values)], own, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(table[3][at]), pa.array(table[3][root])], names=["a", "b"])

        held, mine = np.empty((4, 0), np.int64), np.empty(0, bool)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                            for c in ("entry", "node", "share", "fingerprint")])
            held = np.concatenate([held, new], axis=1)
            mine = np.r_[mine, batch.column("own").to_numpy(zero_copy_only=False)]
            # the last group may go on in the next batch
            last = np.flatnonzero((held[:3] != held[:3, -1:]).any(axis=0)) if held.shape[1] else []
            if len(last) and last[-1] > 50_000:
                yield linked(held[:, :last[-1] + 1], mine[:last[-1] + 1])
                held, mine = held[:, last[-1] + 1:], mine[last[-1] + 1:]
        if held.shape[1]:
            yield linked(held, mine)

    return rows.select("entry", "node", "share", "fingerprint", "own").mapInArrow(run, "a long, b long")


def group_near_duplicates(prints: DataFrame, key: list[str], max_bits: int = MAX_BITS) -> DataFrame:
    """Adds ``first``, a struct of ``key``: the smallest key among all rows a row is linked to.

    ``prints`` has a ``fingerprint`` and is read several times, so pass a stored table.
    Rows with equal fingerprints are linked; null keys come first.
    """
    own = prints.groupBy("fingerprint").agg(F.min(F.struct(*key)).alias("first"))
    groups = components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = own.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(named.drop("first").join(firsts, "component").drop("component"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keeps one document of each group, the one with the smallest id, with all its columns.

    Of rows that are equal in every column one stays.  Rows without an id come first.
    """
    own, = unused(docs, "row_key")
    keyed = docs.withColumn(own, F.xxhash64(*docs.columns))
    prints = reusable(add_fingerprints(keyed.select(id_column, F.col(own).alias("row_key"), text_column), text_column))
    grouped = group_near_duplicates(prints, [id_column, "row_key"], max_bits)
    kept = reusable(grouped.where(F.col("row_key") == F.col("first.row_key")).groupBy("row_key").count()
                    .withColumnRenamed("row_key", own))
    once = keyed.join(kept.where("count = 1"), own, "left_semi")
    repeated = kept.where("count > 1")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, own, "left_semi").dropDuplicates([own]))
    return once.drop(own)
