"""Objects that a Python worker keeps between tasks, and Arrow batch helpers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute


MOST_KEPT = 2


def kept(key: tuple, make: Callable[[], object]) -> object:
    """``make()``'s result, built once per Python worker for as long as no more than ``MOST_KEPT`` are in use.

    For tokenizers, models and caches, which take longer to build than a task.  Spark uses a
    worker for one stage after another, so what was not asked for lately is let go.
    """
    store = vars(sys.modules.setdefault("transitlens_worker", types.ModuleType("transitlens_worker")))
    held = store.pop(key, None)
    while len(names := [k for k in store if isinstance(k, tuple)]) >= MOST_KEPT:
        del store[names[0]]
    store[key] = make() if held is None else held
    return store[key]


def rows_by_size(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``size`` bytes of ``column``; one longer row is one slice."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)
