"""Time windows: tumbling and sliding windows on event or arrival time, and sessions.

Tumbling and sliding windows use ``F.window`` on a TIMESTAMP, so the same
expression runs on tables and on watermarked streams.  Sessions are built by
:func:`sessionize`, which cuts hot keys into arrival segments (see
:mod:`tidemark.operators.scan`) and stitches sessions across segment edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.scan import HEAVY, SEG, in_segment, join_on, with_segments

READING_STRUCT = ("seq", "ts", "vc")


def _window_cols(w: str = "_w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def window_counts(df: DataFrame, key: str, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Rows per key and window of ``time_col`` (a TIMESTAMP)."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.groupBy(key, w.alias("_w")).agg(F.count(F.lit(1)).alias("row_count")).select(
        key, *_window_cols(), "row_count"
    )


def window_contents(df: DataFrame, key: str, time_col: str, size: str, fields: Sequence[str] = READING_STRUCT) -> DataFrame:
    """Per key and tumbling window: bounds, row count and the rows as structs in ``fields[0]`` order."""
    return (
        df.groupBy(key, F.window(time_col, size).alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sort_array(F.collect_list(F.struct(*fields))).alias("contents"),
        )
        .select(key, *_window_cols(), "row_count", "contents")
    )


def window_reduce(df: DataFrame, key: str, time_col: str, size: str, value: str = "vc") -> DataFrame:
    """Per key and window: the ``ts`` of the earliest arrival and the 64-bit sum of ``value``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key, F.window(time_col, size).alias("_w"))
        .agg(F.min_by("ts", "seq").alias("ts"), F.sum(F.col(value).cast("bigint")).alias(value))
        .select(key, *_window_cols(), "ts", value)
    )


def window_sum_text(df: DataFrame, key: str, time_col: str, size: str, value: str = "vc") -> DataFrame:
    """Per key and window: the sum of ``value`` rendered as decimal text."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key, F.window(time_col, size).alias("_w"))
        .agg(F.sum(F.col(value).cast("bigint")).cast("string").alias("result"))
        .select(key, *_window_cols(), "result")
    )


def window_sum_count(df: DataFrame, key: str, time_col: str, size: str, value: str = "vc") -> DataFrame:
    """Per key and window: bounds, 64-bit sum of ``value`` and the number of rows summed."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key, F.window(time_col, size).alias("_w"))
        .agg(F.sum(F.col(value).cast("bigint")).alias("sum_vc"), F.count(F.lit(1)).alias("row_count"))
        .select(key, *_window_cols(), "sum_vc", "row_count")
    )


def level_stats(df: DataFrame, key: str, size_s: int, value: str = "vc") -> DataFrame:
    """Per key and tumbling event-time window of ``ts``: counts and level statistics."""
    v = F.col(value)
    return (
        df.groupBy(key, F.window(event_time("ts"), f"{size_s} seconds").alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(v).alias("level_count"),
            F.min(v).alias("min_vc"),
            F.max(v).alias("max_vc"),
            F.sum(v.cast("bigint")).alias("sum_vc"),
            F.avg(v).cast("double").alias("avg_vc"),
        )
        .select(key, *_window_cols(), "row_count", "level_count", "min_vc", "max_vc", "sum_vc", "avg_vc")
    )


def sessionize(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Group rows whose spans ``[start, end)`` overlap or touch, transitively, per key.

    ``start`` and ``end`` are numeric columns.  Adds ``_sid_seg`` and
    ``_sid_local``, which together name the session of each row.

    Hot keys are cut into segments by ``start``.  Each segment first learns
    the largest end of all earlier segments of its key (a small table,
    broadcast back).  Inside a segment, a row opens a new session when its
    start lies beyond every earlier end, that one included; rows before the
    segment's first opening continue the key's last session so far, whose
    name a second small table carries along the key.
    """
    seg = with_segments(df, keys, start)
    ends = seg.where(F.col(HEAVY)).groupBy(*keys, SEG).agg(F.max(end).alias("_seg_end"))
    by_key = Window.partitionBy(*keys).orderBy(SEG)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_end = ends.select(*keys, SEG, F.max("_seg_end").over(before).alias("_earlier_end"))
    seeded = join_on(seg, earlier_end, [*keys, SEG])

    w_seg = in_segment(keys, [start, end])
    prev_end = F.greatest(F.max(end).over(w_seg.rowsBetween(Window.unboundedPreceding, -1)), F.col("_earlier_end"))
    opens = F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0)
    local = seeded.withColumn("_open", opens).withColumn(
        "_local", F.sum("_open").over(w_seg.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    opened = local.where(F.col(HEAVY)).groupBy(*keys, SEG).agg(F.max("_local").alias("_n"))
    last = opened.select(
        *keys,
        SEG,
        F.last(F.when(F.col("_n") > 0, F.col(SEG)), ignorenulls=True).over(upto).alias("_last_seg"),
        F.last(F.when(F.col("_n") > 0, F.col("_n")), ignorenulls=True).over(upto).alias("_last_local"),
    )
    carried = last.select(
        *keys,
        SEG,
        F.lag("_last_seg").over(by_key).alias("_carry_seg"),
        F.lag("_last_local").over(by_key).alias("_carry_local"),
    )
    joined = join_on(local, carried, [*keys, SEG])
    continues = F.col("_local") == 0
    return joined.select(
        *df.columns,
        F.when(continues, F.col("_carry_seg")).otherwise(F.col(SEG)).alias("_sid_seg"),
        F.when(continues, F.col("_carry_local")).otherwise(F.col("_local")).alias("_sid_local"),
    )


def fixed_gap_sessions(df: DataFrame, key: str, time_col: str, gap_s: float, aggs: Sequence[Column]) -> DataFrame:
    """Sessions of ``time_col`` (TIMESTAMP) closed by ``gap_s`` seconds of silence.

    Each row spans ``[t, t + gap)``; output has ``session_start`` (first time),
    ``session_end`` (last time plus the gap) and the given aggregates.
    """
    gap_us = int(round(gap_s * 1_000_000))
    spans = df.withColumn("_s", F.unix_micros(time_col)).withColumn("_e", F.col("_s") + F.lit(gap_us))
    return _session_rows(sessionize(spans, [key], "_s", "_e"), key, aggs)


def dynamic_gap_sessions(df: DataFrame, key: str, time_col: str, gap_us: Column, aggs: Sequence[Column]) -> DataFrame:
    """Sessions where each row sets its own gap ``gap_us`` (microseconds)."""
    spans = df.withColumn("_s", F.unix_micros(time_col)).withColumn("_e", F.col("_s") + gap_us)
    return _session_rows(sessionize(spans, [key], "_s", "_e"), key, aggs)


def _session_rows(sessions: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    agged = sessions.groupBy(key, "_sid_seg", "_sid_local").agg(
        F.min("_s").alias("_smin"), F.max("_e").alias("_emax"), *aggs
    )
    rest = [c for c in agged.columns if c not in (key, "_sid_seg", "_sid_local", "_smin", "_emax")]
    return agged.select(
        key,
        F.timestamp_micros("_smin").alias("session_start"),
        F.timestamp_micros("_emax").alias("session_end"),
        *rest,
    )


def apply_per_window(df: DataFrame, key: str, time_col: str, size: str, fn, schema) -> DataFrame:
    """Run a pandas function over the rows of each key and tumbling window.

    ``fn`` gets one pandas DataFrame per (key, window), with the window as a
    ``_w`` struct column, and returns rows of ``schema``.  A window's rows form
    one group, so use this for logic that needs them all at once; aggregates
    that merge belong in ``groupBy().agg()``.
    """
    return df.withColumn("_w", F.window(time_col, size)).groupBy(key, "_w").applyInPandas(fn, schema)
