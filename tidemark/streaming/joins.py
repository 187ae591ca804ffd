"""Watermarked stream-stream joins of level and rain readings.

Both sides carry a watermark on event time, and the join condition bounds
how far apart matching times can be, so Spark evicts join state once the
watermark has passed; the state holds only the rows that can still match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time


def _stamped(df: DataFrame, ts: str, name: str, delay_s: int) -> DataFrame:
    return df.withColumn(name, event_time(ts)).withWatermark(name, f"{delay_s} seconds")


def window_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_s: int, delay_s: int
) -> DataFrame:
    """Pairs with equal key in the same tumbling event-time window; a pair is
    emitted as soon as both rows have arrived."""
    ls = _stamped(left, left_ts, "_let", delay_s).withColumn("_lw", F.window("_let", f"{size_s} seconds"))
    rs = _stamped(right, right_ts, "_ret", delay_s).withColumn("_rw", F.window("_ret", f"{size_s} seconds"))
    rs = rs.withColumnRenamed(key, "_rkey")
    cond = (F.col(key) == F.col("_rkey")) & (F.col("_lw") == F.col("_rw"))
    return ls.join(rs, cond, "inner").drop("_rkey")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, lower_s: int, upper_s: int, delay_s: int
) -> DataFrame:
    """Pairs with equal key and ``left + lower <= right <= left + upper`` in event time."""
    ls = _stamped(left, left_ts, "_let", delay_s)
    rs = _stamped(right, right_ts, "_ret", delay_s).withColumnRenamed(key, "_rkey")
    lo = F.col("_let") + F.expr(f"INTERVAL '{lower_s}' SECOND")
    hi = F.col("_let") + F.expr(f"INTERVAL '{upper_s}' SECOND")
    cond = (F.col(key) == F.col("_rkey")) & (F.col("_ret") >= lo) & (F.col("_ret") <= hi)
    return ls.join(rs, cond, "inner").drop("_rkey")
