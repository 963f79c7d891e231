"""Order-insensitive comparison of query results, used to check jobs against SQL statements.

Rows are normalised to plain tuples (structs and maps to tuples, arrays to
tuples, dates to ISO text) and doubles are compared with a relative
tolerance after sorting both sides.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row


def normalise(value, digits: int = 9):
    if isinstance(value, Row):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return repr(row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(left: Iterable, right: Iterable, rel: float = 1e-6, digits: int = 6,
              limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; an empty list means equal."""
    a = sorted((normalise(r, digits) for r in left), key=_key)
    b = sorted((normalise(r, digits) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            problems.append(f"{x}\n  != {y}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df: DataFrame, columns: Sequence[str] | None = None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with one view per ``*.parquet`` table of ``folder``."""
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
