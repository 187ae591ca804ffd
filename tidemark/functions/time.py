"""Event-time and arrival-time helpers.

``ts`` columns hold epoch seconds.  All windows are half-open ``[start, end)``
and aligned to the epoch.  Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: ColumnOrName = "ts") -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(ts))


def window_start_s(ts: ColumnOrName, size_s: int) -> Column:
    """Start, in epoch seconds, of the ``size_s`` tumbling window holding ``ts``."""
    t = _col(ts)
    return t - F.pmod(t, F.lit(size_s))


def window_end_s(ts: ColumnOrName, size_s: int) -> Column:
    return window_start_s(ts, size_s) + F.lit(size_s)


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar day of epoch seconds, as a DATE, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86400)).cast("int"))


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
