"""Packs documents into fixed-length training sequences with little padding.

Documents become token ids, ended by an end token, and are cut into pieces of at
most one sequence.  Only the histogram of piece lengths, which has one entry per
possible length, reaches the Spark driver.  There lengths are placed longest
first, each into the sequences with the most room left (the shortest packs), many
equal sequences at once.  A placement says which ranks of a length go to which
sequences; pieces find theirs by their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.names import unused
from transitlens.llm.worker import kept, rows_by_size
from transitlens.session import reusable

SEQUENCE = 2048
END_ID = 1


# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable characters of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_encoding(path: str):
    """A tokenizers file of byte-level BPE as a tiktoken encoding with the same ids.

    tiktoken needs no memory between texts and a seventh of the time.  It merges the pair
    with the smallest id first, so the file's ids must follow the order of its merges.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, byte_of = content["model"], _byte_names()
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    kind = content["pre_tokenizer"] or {}
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or content["normalizer"] or merged != sorted(merged):
        raise ValueError(f"not a plain byte-level vocabulary in the order of its merges: {path}")
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, word)): at for word, at in model["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token pieces of every document: id, start, length, ids, doc_tokens.

    ``tokenizer`` is the path of a byte-level tokenizers file, see ``read_encoding``.  ``ids`` holds unsigned
    little-endian 32-bit numbers.  A document's pieces are full sequences but for its
    last.  A null or empty text is one piece that holds the end token alone.
    """
    schema = f"{id_column} {dict(docs.dtypes)[id_column]}, start long, length long, ids binary, doc_tokens long"

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = kept(("packing", tokenizer), lambda: read_encoding(tokenizer))
        end, width = array("I", [end_id]).tobytes(), 4 * size
        for batch in rows_by_size(batches, "text", 4 << 20):
            keys, starts, ids, totals = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                data = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + end
                for at in range(0, len(data), width):
                    keys.append(row)
                    starts.append(at // 4)
                    ids.append(data[at:at + width])
                    totals.append(len(data) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(keys)), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(totals, pa.int64())],
                names=[id_column, "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(pieces, schema)


def place_lengths(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first placement of a length histogram.

    Returns (length, first rank, count, first sequence, offset): that many pieces of the
    length, from that rank on, go one each into consecutive sequences at that offset.
    """
    placements: list[tuple[int, int, int, int, int]] = []
    open_packs: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, count)
    rooms: set[int] = set()
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = max(rooms, default=0)
            if room < length:
                room, first, count = size, sequences, max(1, left // (size // length))
                sequences += count
            else:
                first, count = open_packs[room].pop()
                if not open_packs[room]:
                    rooms.discard(room)
            used = min(count, left)
            placements.append((length, rank, used, first, size - room))
            rank, left = rank + used, left - used
            for rest, start, many in ((room - length, first, used), (room, first + used, count - used)):
                if many and rest:
                    open_packs.setdefault(rest, []).append((start, many))
                    rooms.add(rest)
    return placements


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to pieces that have a ``length`` from 1 to ``size``.

    Pieces of a sequence follow one another without gaps from offset 0.  ``order`` names
    columns that fix the ranks of pieces of equal length; ties may take either place.
    An empty table stays empty.  ``pieces`` is read twice, so pass a stored table.  Columns
    that already have the name of a result are replaced.
    """
    spark = pieces.sparkSession
    share, first_rank, rank, places, place = unused(pieces, "share", "first_rank", "rank", "places", "place")
    # pieces of one length are ranked in as many shares, so that no task holds a common length
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = pieces.withColumn(share, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = shares.groupBy("length", share).count()
    before = Window.partitionBy("length").orderBy(share).rowsBetween(Window.unboundedPreceding, -1)
    firsts = reusable(counts.withColumn(first_rank, F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = {r["length"]: r["n"] for r in
                 firsts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placed = spark.createDataFrame(
        place_lengths(histogram, size) or [(0, 0, 0, 0, 0)],
        "length long, place_rank long, place_count long, place_sequence long, place_offset long")
    within = Window.partitionBy("length", share).orderBy(*order)
    ranked = shares.withColumn(rank, F.row_number().over(within) - 1) \
        .join(firsts.drop("count"), ["length", share]) \
        .withColumn(rank, F.col(rank) + F.col(first_rank))
    spans = placed.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(
        "place_rank", "place_count", "place_sequence", "place_offset"))).alias(places))
    # the broadcast table has a row per length, however large the data is
    return ranked.join(F.broadcast(spans), "length") \
        .withColumn(place, F.filter(places, lambda p: (F.col(rank) >= p["place_rank"]) & (
            F.col(rank) < p["place_rank"] + p["place_count"]))[0]) \
        .withColumn("sequence_id", F.col(place)["place_sequence"] + F.col(rank) - F.col(place)["place_rank"]) \
        .withColumn("offset", F.col(place)["place_offset"]) \
        .drop(share, first_rank, rank, places, place)
