"""Event-time timers on tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fired_timers(df: DataFrame, key: str, timer_ms: Column) -> DataFrame:
    """One row per key and timer time: every row registers ``timer_ms``
    (absolute epoch milliseconds) for its key; equal registrations merge.  On
    a finite table the end of input passes every timer, so all of them fire.
    """
    return (
        df.select(key, timer_ms.cast("bigint").alias("_ms"))
        .distinct()
        .select(key, F.timestamp_millis("_ms").alias("timer_at"))
    )
