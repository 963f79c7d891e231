"""Byte-level BPE encoding by merge replay over all words of a batch, and decoding.

The distinct words of a batch lie in one array of tokens, at first single bytes.
An inverted index leads from a merge's rank to the positions of its token pairs.
Ranks are replayed in order; each merge is applied at all its positions at once and
only pairs that touch a merged position are looked up again.  A word's merges come
in the same order as if it were encoded alone, so the ids are the same too.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from transitlens.llm.chunks import WHITE, ChunkCache
from transitlens.llm.worker import kept, rows_by_size

# splits a text into the words within which byte pairs merge
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file, read through Python's file access."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many distinct words at once by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        import regex

        white = WHITE.replace("\t-\r", r"\t-\r")
        self.words = regex.compile(pattern.replace(r"[^\s", f"[^{white}").replace(r"\s", f"[{white}]")
                                   .replace(r"\S", f"[^{white}]"), regex.V0).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:i]] << 20) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, ``NONE`` where there is none."""
        key = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        # a border (-1) stands before, between and after the words
        place = np.arange(len(data)) + owner + 1
        token = np.full(len(data) + len(words) + 1, -1)
        token[place] = self.bytes[data]
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        pair = np.full(len(token), NONE)
        pair[:-1] = self.rank(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(at: np.ndarray) -> None:
            ranks = pair[at]
            at, ranks = at[ranks < NONE], ranks[ranks < NONE]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, start, end in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()],
                                        [*cuts.tolist(), len(at)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(at[start:end])

        note(np.flatnonzero(pair < NONE))
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[pair[at] == rank]
            if len(at) > 1:
                # of pairs that overlap, every second one merges, from the left
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                if chained.any():
                    index_of = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(chained, 0, index_of))
                    at = at[(index_of - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone], pair[gone] = rank, -2, NONE
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([at, before[at]])
            pair[touched] = self.rank(token[touched], token[after[touched]])
            note(np.unique(touched))
        alive = token[place] >= 0
        return token[place][alive], np.bincount(owner[alive], minlength=len(words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [[w.encode() for w in self.words(text)] for text in texts]
        distinct = list(set().union(*split))
        if not distinct:
            return [b""] * len(texts)
        ids, counts = self.replay(distinct)
        data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
        known = dict(zip(distinct, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]


def _encoded(batches: Iterable[pa.RecordBatch], ranks: str, pattern: str, text_column: str,
             ids_column: str) -> Iterator[pa.RecordBatch]:
    cache = kept(("byte_bpe", ranks, pattern), lambda: ChunkCache(
        MergeReplay(read_ranks(ranks), pattern).encode, 400_000))
    for batch in rows_by_size(batches, text_column, 12 << 20):
        texts = [x or "" for x in batch.column(text_column).to_pylist()]
        found = [b"".join(x) for x in cache.values(texts)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        others = [c for c in batch.schema.names if c != text_column]
        yield pa.RecordBatch.from_arrays([*map(batch.column, others), ids], names=[*others, ids_column])


def _decoded(batches: Iterable[pa.RecordBatch], ranks: str, ids_column: str,
             bytes_column: str) -> Iterator[pa.RecordBatch]:
    def vocabulary() -> pa.Array:
        known = read_ranks(ranks)
        return pa.array(sorted(known, key=known.get), pa.binary())

    words = kept(("byte_bpe_words", ranks), vocabulary)
    for batch in batches:
        # rows by the number of ids before them, so that a slice has about a million
        before = pa.compute.cumulative_sum(batch.column(ids_column).value_lengths().fill_null(0)).to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(before >> 20)) + 1, len(before)].tolist()
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            ids = part.column(ids_column)
            found = words.take(ids.flatten())
            _, places, data = found.buffers()
            # the tokens' bytes lie one after the other, so a text is a slice of them
            ends = np.cumsum(np.r_[0, ids.value_lengths().fill_null(0).to_numpy()])
            starts = np.frombuffer(places, np.int32)[ends] if len(found) else np.zeros(len(ends), np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, bytes_column])


def encode(docs: DataFrame, ranks: str, text_column: str = "text", ids_column: str = "ids",
           decoded_column: str | None = None, pattern: str = SPLIT) -> DataFrame:
    """Replaces the text by ``ids``, the tokens of the whole text; all other columns stay.

    A column that already has the name of a result is replaced.
    ``ranks`` is the path of a .tiktoken file.  Null and empty texts have no ids.  With a
    ``decoded_column`` the ids are decoded again in the same pass, for a round trip.
    """
    docs = docs.drop(*{ids_column, decoded_column or ids_column} - {text_column})
    schema = docs.drop(text_column).schema.add(ids_column, ArrayType(IntegerType()))
    if decoded_column:
        schema = schema.add(decoded_column, BinaryType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, ranks, pattern, text_column, ids_column)
        return _decoded(found, ranks, ids_column, decoded_column) if decoded_column else found

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: str, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for; no ids give no bytes.

    A column that already has that name is replaced.
    """
    docs = docs.drop(bytes_column)
    return docs.mapInArrow(lambda batches: _decoded(batches, ranks, ids_column, bytes_column),
                           docs.select("*").schema.add(bytes_column, BinaryType()))
