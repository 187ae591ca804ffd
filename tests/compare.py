"""Order-insensitive comparison of a job's result with reference SQL run in DuckDB.

Used by the tests: both results are brought to plain Python values
(timestamps as UTC epoch microseconds, arrays and structs as tuples, floats
rounded to a relative tolerance) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

TABLES = (
    "readings",
    "rainfall",
    "reading_lines",
    "topic_records",
    "text_lines",
    "registrations",
    "inspections",
)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def normalise(rows: Iterable[Iterable], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in row) for row in rows)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())} e.g. {missing}; extra {sum((actual - expected).values())} e.g. {extra}"
