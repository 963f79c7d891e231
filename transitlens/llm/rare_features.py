"""Document fingerprints from improbable features, and their likeness.

Every 32-byte window of a text gets a rank by its entropy: windows far from the usual
entropy of prose are rare.  A window that is the rarest of its neighbourhood often
enough is a feature.  Features go into a chain of Bloom filters, and two chains are as
alike as their best matching filters share bits beyond what chance explains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.worker import kept, rows_by_size

WINDOW = 32
USUAL_ENTROPY = 3.7
LEAST_ENTROPY = 1.0
POPULARITY = 10
FILTER_BITS = 2048
FILTER_FEATURES = 160
# growth of the sum of c * log2(c) when a byte that a window has c times comes once more, in
# whole units so that sums are exact and equal texts get equal fingerprints wherever they lie
UNIT = 1 << 24
GAIN = np.diff([0] + [round(UNIT * c * np.log2(c)) for c in range(1, WINDOW + 2)])
ODD = 0x9E3779B97F4A7C15


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses, for at least ``size`` bytes."""
    held = kept(("powers",), dict)
    if len(held.get("up", ())) < size:
        count = max(1 << 16, 2 * size)
        for name, base in (("up", ODD), ("down", pow(ODD, -1, 1 << 64))):
            held[name] = np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)].cumprod(dtype=np.uint64)
    return held["up"], held["down"]


def digests(texts: list[str]) -> list[np.ndarray]:
    """The chain of Bloom filters of each text, one row of bytes per filter.

    An empty text has none.  Texts of less than a window are padded to one, and a text
    without any unusual window is represented by its whole hash.
    """
    encoded = [text.encode() for text in texts]
    padded = [x.ljust(WINDOW, b"\0") for x in encoded]
    ends = np.cumsum([len(x) for x in padded])
    data = np.frombuffer(b"".join(padded), np.uint8)
    earlier = np.zeros(len(data), np.uint8)
    later = np.zeros(len(data), np.uint8)
    for gap in range(1, min(WINDOW, len(data))):
        same = data[gap:] == data[:-gap]
        earlier[gap:] += same
        later[:-gap] += same
    first = np.bincount(data[:WINDOW])
    start = sum(GAIN[:c].sum() for c in first.tolist())
    total = np.r_[0, np.cumsum(GAIN[earlier[WINDOW:]] - GAIN[later[:-WINDOW]])] + start
    entropy = np.log2(WINDOW) - total / (UNIT * WINDOW)
    common = 4096 - np.rint(500 * np.abs(entropy - USUAL_ENTROPY)).astype(np.int64)
    # windows over the end of a text keep those of two texts out of each other's neighbourhood
    for end in ends[:-1].tolist():
        common[end - WINDOW + 1:end] = 9999
    common[entropy < LEAST_ENTROPY] = 9999
    rarest = (np.r_[np.full(WINDOW - 1, 9999), common, np.full(WINDOW - 1, 9999)] << 40) \
        | np.arange(len(common) + 2 * WINDOW - 2)
    reach = 1
    while reach < WINDOW:
        rarest = np.minimum(rarest[:-reach], rarest[reach:])
        reach *= 2
    chosen, often = np.unique(rarest[rarest < 9999 << 40] & ((1 << 40) - 1), return_counts=True)
    chosen = chosen[often >= POPULARITY] - (WINDOW - 1)
    up, down = _powers(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    found = (sums[chosen + WINDOW] - sums[chosen]) * down[chosen]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(29)
    cuts = np.searchsorted(chosen, ends).tolist()
    out = []
    for text, low, high in zip(encoded, [0, *cuts], cuts, strict=False):
        own = found[low:high][np.sort(np.unique(found[low:high], return_index=True)[1])]
        if text and not len(own):
            own = np.frombuffer(hashlib.sha256(text).digest()[:8], np.uint64)
        bits = np.zeros((-(-len(own) // FILTER_FEATURES) if text else 0, FILTER_BITS), bool)
        if text:
            row = np.arange(len(own)) // FILTER_FEATURES
            for shift in range(0, 55, 11):
                bits[row, (own >> np.uint64(shift)) & np.uint64(2047)] = True
        out.append(np.packbits(bits, axis=1))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """0 to 1: shared bits of the best matching filters, less those expected by chance."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    a, b = (np.unpackbits(x, axis=1).astype(np.float32) for x in (one, other))
    left, right = a.sum(1)[:, None], b.sum(1)[None]
    chance, most = left * right / FILTER_BITS, np.minimum(left, right)
    share = (a @ b.T - chance) / np.maximum(most - chance, 1e-9)
    return float(np.clip(share.max(axis=1).mean(), 0, 1))


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of a copy whose second half comes from the next document.

    The next document is the one with the next larger id, and the first one for the last;
    rows with equal ids are ordered by text, null ids come first, and a null text is
    empty.  The copy replaces the last half of the code points by as many first ones of
    the next text.  Rows are dealt out by ranges of ids.  A range's last row needs the
    first row of the next range, which is the only row that is sent twice.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    stats = rows.select(F.min("id").alias("low"), F.count_if(F.col("id").isNull()).alias("nulls"), F.percentile_approx(
        "id", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("starts")).first()
    starts = np.array(sorted({*(stats["starts"] or []), *([stats["low"]] if stats["nulls"] else [])}
                             - ({stats["low"]} if not stats["nulls"] else set())), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.searchsorted(starts, ids.fillna(0).to_numpy().astype(np.int64), side="right")
        return pd.Series(np.where(known, found, 0).astype(np.int32))

    # the smallest id follows the last range; without null ids it is also a first row
    is_first = F.col("id").isNull() if stats["nulls"] else F.col("id") == F.lit(stats["low"])
    is_start = F.col("id").isin([]) if not len(starts) else F.col("range") > 0
    placed = rows.withColumn("range", range_of("id"))
    bounds = spark.createDataFrame([(i + 1, int(x)) for i, x in enumerate(starts)] or [(-1, 0)], "range int, start long")
    placed = placed.join(F.broadcast(bounds), "range", "left")
    copies = F.filter(F.array(
        F.struct(F.col("range"), F.lit(False).alias("follows")),
        F.when(is_start & (F.col("id") == F.col("start")),
               F.struct((F.col("range") - 1).alias("range"), F.lit(True).alias("follows"))),
        F.when(is_first, F.struct(F.lit(len(starts)).alias("range"), F.lit(True).alias("follows")))),
        lambda x: x.isNotNull())
    dealt = placed.select("id", "text", F.explode(copies).alias("place")).select("id", "text", "place.*") \
        .repartition(ranges, "range").sortWithinPartitions("range", "follows", F.asc_nulls_first("id"), "text")

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """Rows of one or more ranges, each with its successor in the next place."""
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[2] == b[2] and not a[3]]
        edited = [a[1][:len(a[1]) - len(a[1]) // 2] + b[1][:len(a[1]) // 2] for a, b in pairs]
        known = dict(zip(map(id, rows), digests([x[1] for x in rows]), strict=True))
        out = [(a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), known[id(a)].tobytes().hex(),
                changed.tobytes().hex(), likeness(known[id(a)], changed), likeness(known[id(a)], known[id(b)]))
               for (a, b), text, changed in zip(pairs, edited, digests(edited) if edited else [], strict=True)]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in rows_by_size(batches, "text", 1 << 19):
            held += zip(*(batch.column(c).to_pylist() for c in ("id", "text", "range", "follows")), strict=True)
            yield compared(held)
            held = held[-1:]

    schema = pa.schema([(id_column, pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return dealt.mapInArrow(run, f"{id_column} long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")
