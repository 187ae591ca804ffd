"""Watermarked window aggregations on streams.

These are the stream forms of the table operators: the same grouping
expressions with ``withWatermark`` in front, emitted in append mode when the
watermark closes a window.  Spark's watermark trails the largest event time of
the *previous* micro-batch by the delay, so a row is dropped only when its
window closed before the batch it arrived in; the table forms in
:mod:`tidemark.operators.lateness` decide row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time


def with_event_time(readings: DataFrame, delay_s: int, ts: str = "ts") -> DataFrame:
    """Add ``et`` (TIMESTAMP from epoch seconds) and a watermark ``delay_s`` behind it."""
    return readings.withColumn("et", event_time(ts)).withWatermark("et", f"{delay_s} seconds")


def event_window_counts(readings: DataFrame, size_s: int, delay_s: int, key: str = "id") -> DataFrame:
    """Rows per key and tumbling event-time window, emitted when the window closes."""
    w = with_event_time(readings, delay_s)
    return w.groupBy(key, F.window("et", f"{size_s} seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "row_count")


def sliding_top_levels(readings: DataFrame, size_s: int, slide_s: int, delay_s: int, n: int) -> DataFrame:
    """The ``n`` most frequent levels per sliding event-time window, as two
    chained aggregations: counts per (window, level), then a bounded top-n per
    window, both in append mode."""
    w = with_event_time(readings.where(F.col("vc").isNotNull()), delay_s)
    counts = w.groupBy(F.window("et", f"{size_s} seconds", f"{slide_s} seconds").alias("_w"), "vc").agg(
        F.count(F.lit(1)).alias("count")
    )
    best = counts.groupBy(F.col("_w")).agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("vc"))), True), 1, n).alias(
            "_top"
        )
    )
    return best.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.posexplode("_top").alias("_i", "_e"),
    ).select(
        "window_start",
        "window_end",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_e.vc").alias("vc"),
        (-F.col("_e.neg")).alias("count"),
    )


def arrival_sessions(readings: DataFrame, gap: float | Column, delay_s: int = 0, key: str = "id") -> DataFrame:
    """Arrival-time sessions per key on a stream, closed by ``gap`` seconds of
    silence; ``gap`` may be a Column of intervals, one per row (a row's own
    gap).  Spark drops rows whose gap is not positive, so validate gaps first."""
    w = readings.withWatermark("pt", f"{delay_s} seconds")
    g = gap if isinstance(gap, Column) else f"{gap} seconds"
    return w.groupBy(key, F.session_window("pt", g).alias("_s")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(key, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), "row_count")


def multi_feed_window_counts(feeds: list[DataFrame], size_s: int, delay_s: int, key: str = "id") -> DataFrame:
    """Keyed tumbling event-time windows over several feed streams.

    Every feed gets its own watermark before the union.  Spark combines them
    with ``spark.sql.streaming.multipleWatermarkPolicy``: ``min`` (the
    default) waits for the slowest feed, ``max`` lets a silent feed stop
    holding the windows back.  Set the policy on the session before starting.
    """
    stamped = [with_event_time(f.select(key, "ts"), delay_s) for f in feeds]
    merged = stamped[0]
    for s in stamped[1:]:
        merged = merged.unionByName(s)
    return merged.groupBy(key, F.window("et", f"{size_s} seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "row_count")
