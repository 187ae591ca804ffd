"""Watermarks and late data on tables.

A stream read in arrival order (``seq``) has a watermark that follows the
largest event time seen so far, over all keys: ``M(r) = max(ts)`` over rows with
``seq`` up to ``r``'s.  With window end ``end``, delay ``d`` and allowed lateness
``L`` a row is

* ``on_time`` when ``M < end + d``: counted in the window's first result;
* ``refire`` when ``end + d <= M < end + d + L``: the window is emitted again;
* ``late`` otherwise: kept out of every count and sent to a late table.

``M`` is a global running maximum, computed by :func:`global_running_max`
without funnelling rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, window_end_s, window_start_s
from tidemark.operators.scan import global_running_max

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def with_max_ts(df: DataFrame, ts: str = "ts", order: str = "seq", out: str = "max_ts") -> DataFrame:
    """Add ``out``: the largest ``ts`` of all rows arrived up to and including this one."""
    return global_running_max(df, {out: ts}, order)


def lateness_class(max_ts: Column, ts: Column, size_s: int, delay_s: int, lateness_s: int) -> Column:
    end = window_end_s(ts, size_s)
    return (
        F.when(max_ts < end + F.lit(delay_s), F.lit(ON_TIME))
        .when(max_ts < end + F.lit(delay_s + lateness_s), F.lit(REFIRE))
        .otherwise(F.lit(LATE))
    )


def lateness_audit(
    readings: DataFrame, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3, ts: str = "ts", order: str = "seq"
) -> DataFrame:
    """Each reading with its lag behind the newest event time and its lateness class."""
    m = with_max_ts(readings.select(order, "id", ts), ts, order)
    return m.select(
        order,
        "id",
        ts,
        "max_ts",
        (F.col("max_ts") - F.col(ts)).alias("lag"),
        lateness_class(F.col("max_ts"), F.col(ts), size_s, delay_s, lateness_s).alias("class"),
    )


def watermarked_window_counts(
    readings: DataFrame, size_s: int = 10, delay_s: int = 0, key: str = "id", ts: str = "ts", order: str = "seq"
) -> DataFrame:
    """Per key and tumbling event-time window, the rows that arrived before the
    watermark (``M - delay``) passed the window end; later rows are dropped."""
    m = with_max_ts(readings.select(order, key, ts), ts, order)
    kept = m.where(F.col("max_ts") < window_end_s(ts, size_s) + F.lit(delay_s))
    start = window_start_s(ts, size_s)
    return (
        kept.groupBy(key, start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            key,
            event_time("_start").alias("window_start"),
            event_time(F.col("_start") + F.lit(size_s)).alias("window_end"),
            "row_count",
        )
    )


def late_rows_by_feed(
    readings: DataFrame, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3, feed: str = "feed"
) -> DataFrame:
    """Readings per feed and lateness class."""
    m = with_max_ts(readings.select("seq", "ts", feed))
    cls = lateness_class(F.col("max_ts"), F.col("ts"), size_s, delay_s, lateness_s)
    return m.groupBy(feed, cls.alias("class")).agg(F.count(F.lit(1)).alias("row_count"))


def lateness_threshold_sweep(readings: DataFrame, delays_s: Sequence[int], size_s: int = 10) -> DataFrame:
    """For each delay, how many rows a watermark with that delay would drop.

    One pass computes each row's *tolerance* ``M - end``; a row is late at delay
    ``d`` when ``d <= tolerance``.  The per-delay counts are then a small
    aggregate over conditional sums, with no fan-out of rows per delay.
    """
    m = with_max_ts(readings.select("seq", "ts"))
    tol = (F.col("max_ts") - window_end_s("ts", size_s)).alias("_tol")
    sums = m.select(tol).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.when(F.col("_tol") >= F.lit(d), 1).otherwise(0)).alias(f"_d{i}") for i, d in enumerate(delays_s)],
    )
    stacked = sums.select(
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(int(d)).alias("delay_s"), F.coalesce(F.col(f"_d{i}"), F.lit(0)).alias("late_rows"))
                    for i, d in enumerate(delays_s)
                ]
            )
        ).alias("_e"),
    )
    return stacked.select(
        F.col("_e.delay_s").alias("delay_s"),
        F.col("_e.late_rows").cast("bigint").alias("late_rows"),
        F.try_divide("_e.late_rows", "_n").cast("double").alias("late_share"),
    )


def late_window_report(
    readings: DataFrame, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Window emissions with revisions, and the late rows.

    Per key and window: revision 0 once the window closes, counting its
    on-time rows (if it has any); then one revision per refire row, in arrival
    order, counting every row so far.  Late rows are returned unchanged in the
    second DataFrame and appear in no count.
    """
    m = with_max_ts(readings)
    cls = lateness_class(F.col("max_ts"), F.col("ts"), size_s, delay_s, lateness_s)
    tagged = m.withColumn("_class", cls).withColumn("_start", window_start_s("ts", size_s))
    late = tagged.where(F.col("_class") == LATE).select(*readings.columns)

    counted = tagged.where(F.col("_class") != LATE)
    first = counted.groupBy(key, "_start").agg(
        F.sum(F.when(F.col("_class") == ON_TIME, 1).otherwise(0)).cast("bigint").alias("_on_time")
    )
    refires = counted.where(F.col("_class") == REFIRE).select(key, "_start", "seq")
    first_emission = first.where(F.col("_on_time") > 0).select(
        key, "_start", F.lit(0).alias("revision"), F.col("_on_time").alias("row_count")
    )
    k = F.row_number().over(Window.partitionBy(key, "_start").orderBy("seq"))
    refire_emission = (
        refires.join(first, [key, "_start"], "inner")
        .withColumn("_k", k)
        .select(
            key,
            "_start",
            (F.col("_k") - F.when(F.col("_on_time") > 0, 0).otherwise(1)).cast("int").alias("revision"),
            (F.col("_on_time") + F.col("_k")).cast("bigint").alias("row_count"),
        )
    )
    emissions = first_emission.unionByName(refire_emission).select(
        key,
        event_time("_start").alias("window_start"),
        event_time(F.col("_start") + F.lit(size_s)).alias("window_end"),
        F.col("revision").cast("int").alias("revision"),
        "row_count",
    )
    return emissions, late


def idle_input_windows(
    readings: DataFrame,
    feeds: Sequence[int],
    size_s: int = 10,
    idle_s: int = 5,
    key: str = "id",
    feed: str = "feed",
) -> DataFrame:
    """Keyed tumbling event-time windows over several feeds, where a feed that
    delivered nothing for ``idle_s`` of arrival time stops holding back the
    watermark.

    At each row, every feed's newest event time and newest arrival time so far
    come from one global scan (one column pair per feed).  The watermark
    candidate is the smallest newest-event-time over active feeds; the
    watermark is its running maximum, from a second scan.
    """
    pt_us = F.unix_micros("pt")
    per_feed: dict[str, Column] = {}
    for f in feeds:
        mine = F.col(feed) == F.lit(f)
        per_feed[f"_m{f}"] = F.when(mine, F.col("ts"))
        per_feed[f"_p{f}"] = F.when(mine, pt_us)
    scanned = global_running_max(readings.select("seq", key, "ts", "pt", feed), per_feed, keep_segments=True)
    now = F.unix_micros("pt")
    active = [
        F.when((F.col(f"_p{f}") > now - F.lit(idle_s * 1_000_000)) | (F.col(feed) == F.lit(f)), F.col(f"_m{f}"))
        for f in feeds
    ]
    cand = scanned.select("seq", key, "ts", "_seg", F.least(*active).alias("_v"))
    wm = global_running_max(cand, {"_w": "_v"})
    kept = wm.where(F.col("_w") < window_end_s("ts", size_s))
    start = window_start_s("ts", size_s)
    return (
        kept.groupBy(key, start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            key,
            event_time("_start").alias("window_start"),
            event_time(F.col("_start") + F.lit(size_s)).alias("window_end"),
            "row_count",
        )
    )
