"""Ranks all documents for each item of a query set by the terms they share.

Of a document only its counts of the items' terms and its rounded length matter, and most
documents of a large corpus share those with many others.  So every document is restricted
to the items' vocabulary, documents with equal counts and length form one class, and a
class is scored once for each item.  The best classes are then expanded to their documents.

Equal documents are found by a hash first and by their counts themselves after it, so
two classes never mix.  A class keeps as many of its first documents as a ranking can hold.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.worker import rows_by_size
from transitlens.session import reusable

# ASCII letters and digits and everything beyond ASCII make terms; only A-Z change case
SEPARATE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# how strongly long documents lose, in hundredths
LENGTH_SHARE = 75
# items are answered in blocks of so many bytes of text
BLOCK_BYTES = 4 << 20


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(SEPARATE).split()


def item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[object, Counter]]]:
    """(id, terms) of the items, block by block, so that the Spark driver holds one block at a time."""
    block, size = [], 0
    for row in items.groupBy(id_column).agg(F.min(text_column)).toLocalIterator():
        block.append((row[0], Counter(terms(row[1]))))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """(id, size, terms, counts) of every document: all its terms with repeats, and those in the vocabulary."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("size", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, "text", 8 << 20):
            sizes, places, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = sorted((vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary)
                sizes.append(len(words))
                places += [x for x, _ in found]
                counts += [n for _, n in found]
                ends.append(len(places))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (places, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists],
                                             names=["id", "size", "terms", "counts"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


class Scorer:
    """Scores of document classes for the items of a block, in 64-bit integers."""

    def __init__(self, items: list[tuple[object, Counter]], vocabulary: dict[bytes, int], weights: np.ndarray, best: int):
        self.best = best
        self.wanted = [(np.array([vocabulary[w] for w in words], np.int64), np.array(list(words.values()), np.int64))
                       for _, words in items]
        self.weights = weights

    def scores(self, rows: np.ndarray, places: np.ndarray, counts: np.ndarray, lengths: np.ndarray,
               size: int) -> Iterator[np.ndarray]:
        """Per item the scores of ``size`` classes; the four arrays have an entry for each class and term."""
        values = self.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths))
        order = np.argsort(places, kind="stable")
        rows, values = rows[order], values[order]
        starts = np.searchsorted(places[order], np.arange(len(self.weights) + 1))
        for wanted, times in self.wanted:
            first, many = starts[wanted], starts[wanted + 1] - starts[wanted]
            at = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
            total = np.zeros(size, np.int64)
            np.add.at(total, rows[at], values[at] * np.repeat(times, many))
            yield total

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best classes of each item among a task's, as (item, score, members)."""
        kept: dict[int, list[tuple[int, object]]] = defaultdict(list)
        least = np.zeros(len(self.wanted), np.int64)
        member_type = None
        for batch in batches:
            lists, members = batch.column("terms"), batch.column("members")
            member_type = members.type
            many = lists.value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(batch)), many)
            lengths = batch.column("m").to_numpy()[rows]
            # a class's place by its first document decides between equal scores
            firsts = pa.compute.list_element(members, 0)
            rank = np.empty(len(batch), np.int64)
            rank[pa.compute.sort_indices(firsts).to_numpy()] = np.arange(len(batch))
            found = self.scores(rows, lists.flatten().to_numpy().astype(np.int64),
                                batch.column("counts").flatten().to_numpy().astype(np.int64), lengths, len(batch))
            for item, total in enumerate(found):
                good = np.flatnonzero(total >= max(1, least[item]))
                if len(good) > self.best:
                    limit = np.partition(total[good], -self.best)[-self.best]
                    good = good[total[good] >= limit]
                    good = good[np.lexsort((rank[good], -total[good]))[:self.best]]
                kept[item] += [(int(total[at]), members[int(at)].as_py()) for at in good]
                if len(kept[item]) > self.best:
                    kept[item] = sorted(kept[item], key=lambda x: (-x[0], x[1][0]))[:self.best]
                    least[item] = kept[item][-1][0]
        rows = [(item, score, members) for item, found in kept.items() for score, members in found]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in rows], pa.int32()), pa.array([x[1] for x in rows], pa.int64()),
                 pa.array([x[2] for x in rows], member_type)], names=["item", "score", "members"])


def document_classes(counted: DataFrame, best: int) -> DataFrame:
    """(m, terms, counts, members): documents alike in all that a score depends on, and the first of them."""
    # the hash makes for short comparisons, the columns after it for true equality
    same = ["hash", "m", "terms", "counts"]
    first = Window.partitionBy(*same).orderBy("id")
    return counted.withColumn("hash", F.xxhash64("m", "terms", "counts")) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= best) \
        .groupBy(*same).agg(F.array_sort(F.collect_list("id")).alias("members"))


def _ranked(docs: DataFrame, items: list[tuple[object, Counter]], item_type: T.DataType, best: int,
            id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*(words for _, words in items))))}
    counted = reusable(count_terms(docs, vocabulary, id_column, text_column))
    size = counted.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("terms")).first()
    many, total = size["docs"], size["terms"] or 1
    # a row per term of the block
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    length = F.lit(100 - LENGTH_SHARE) + F.call_function("div", F.col("size") * LENGTH_SHARE * many, F.lit(total))
    classes = document_classes(counted.where(F.size("terms") > 0).select("id", "terms", "counts", length.alias("m")), best)
    scorer = Scorer(items, vocabulary, weights, best)
    members = T.ArrayType(docs.schema[id_column].dataType)
    found = classes.select("m", "terms", "counts", "members").mapInArrow(
        scorer.run, T.StructType([T.StructField("item", T.IntegerType()), T.StructField("score", T.LongType()),
                                  T.StructField("members", members)]))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)],
                                  T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", item_type)]))
    return found.select("item", "score", F.explode("members").alias("doc")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "item") \
        .select("name", "rank", "doc", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10, id_column: str = "doc_id",
                   item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of each item, over whole texts.

    A term that many documents hold weighs little, and a long document loses against a short
    one.  Only scores above 0 count; equal ones are ranked by document id.  Null and empty
    texts have no terms.  Repeated rows of an item are one item, with the smallest text;
    repeated documents are ranked one after the other.  Documents without an id come first
    among equals.  A query set beyond ``BLOCK_BYTES`` is answered in several passes.
    """
    item_type = items.schema[item_column].dataType
    found = None
    for block in item_blocks(items, item_column, text_column):
        if any(words for _, words in block):
            part = _ranked(docs, block, item_type, best, id_column, text_column)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], T.StructType([
            T.StructField("name", item_type), T.StructField("rank", T.IntegerType()),
            T.StructField("doc", docs.schema[id_column].dataType), T.StructField("score", T.LongType())]))
    return found.withColumnsRenamed({"name": item_column, "doc": id_column})

