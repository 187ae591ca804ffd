"""Parsing ``id,ts,vc`` reading lines into typed columns, with a reject reason.

Rules: drop one leading U+FEFF; split at every comma; drop trailing empty
fields; accept when at least three fields remain, the id is not empty, ``ts``
is an optional sign and ASCII digits within 64 bits and ``vc`` the same within
32 bits.  Fields after the third are ignored and nothing is trimmed, so a
space, tab or carriage return makes a number invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import ColumnOrName, _col

_INTEGER = "\\A[+-]?[0-9]+\\z"

REASONS = ("too_few_fields", "empty_id", "bad_ts", "bad_vc")


def reading_fields(line: ColumnOrName) -> Column:
    """The comma-separated fields of a line, after the rules above."""
    body = F.regexp_replace(_col(line), "^\\x{FEFF}", "")
    return F.split(F.regexp_replace(body, ",+\\z", ""), ",", -1)


def _integer(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(type_name))


def parse_reading(line: ColumnOrName) -> Column:
    """A struct ``(id, ts, vc, reason)``; ``reason`` is null for an accepted line."""
    fields = reading_fields(line)
    n = F.size(fields)
    rid = F.get(fields, 0)
    ts_raw = F.get(fields, 1)
    vc_raw = F.get(fields, 2)
    ts = _integer(ts_raw, "bigint")
    vc = _integer(vc_raw, "int")
    reason = (
        F.when(n < 3, F.lit("too_few_fields"))
        .when(rid == F.lit(""), F.lit("empty_id"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(vc.isNull(), F.lit("bad_vc"))
    )
    return F.struct(
        F.when(reason.isNull(), rid).alias("id"),
        F.when(reason.isNull(), ts).alias("ts"),
        F.when(reason.isNull(), vc).alias("vc"),
        reason.alias("reason"),
    )
