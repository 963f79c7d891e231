"""Counts the tokens of whole texts without keeping any ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from transitlens.llm.chunks import ChunkCache
from transitlens.llm.worker import kept, rows_by_size


def _counter(path: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, text_column: str = "text",
                 count_column: str = "n_tokens", batch_bytes: int = 4 << 20) -> DataFrame:
    """Adds ``n_tokens``, as the tokenizers library counts them, to all columns of ``docs``.

    Rows are batched by the bytes of their texts, not by their number.  Texts are split at
    spaces, where no token can span the cut, and each distinct chunk is encoded once in
    one call per batch.  Null and empty texts have 0 tokens.  No special tokens are added.
    A column that already has the name of the result is replaced.
    """
    docs = docs.drop(count_column)
    schema = docs.select("*").schema.add(count_column, "long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept(("token_counts", tokenizer), lambda: ChunkCache(_counter(tokenizer)))
        for batch in rows_by_size(batches, text_column, batch_bytes):
            texts = [x or "" for x in batch.column(text_column).to_pylist()]
            counts = pa.array(map(sum, cache.values(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, count_column])

    return docs.mapInArrow(run, schema)
