"""Windowed top-N.

Counts are aggregated first (partial aggregation before the shuffle), then
ranked with ``row_number() <= n`` per window, which Spark plans as a
``WindowGroupLimit`` that trims each partition before the final sort.  No
window's raw rows are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.lateness import with_max_ts


def rank_within(counts: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def sliding_top_levels(
    readings: DataFrame, size_s: int = 10, slide_s: int = 5, delay_s: int = 3, n: int = 2
) -> DataFrame:
    """The ``n`` most frequent levels over all sensors in each sliding event-time window.

    A reading counts in a window only if the watermark (newest event time seen
    minus ``delay_s``) had not yet passed that window's end when it arrived.
    Ties go to the smaller level.
    """
    # every reading advances the watermark; only readings with a level are counted
    m = with_max_ts(readings.select("seq", "ts", "vc")).where(F.col("vc").isNotNull())
    k = -(-size_s // slide_s)  # windows holding one timestamp, rounded up
    last_start = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_s))
    starts = m.select(
        "ts",
        "vc",
        "max_ts",
        F.explode(F.sequence(last_start - F.lit((k - 1) * slide_s), last_start, F.lit(slide_s))).alias("_start"),
    ).where(F.col("_start") > F.col("ts") - F.lit(size_s))
    counted = starts.where(F.col("max_ts") < F.col("_start") + F.lit(size_s + delay_s))
    counts = counted.groupBy("_start", "vc").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts, ["_start"], [F.col("count").desc(), F.col("vc").asc()], n)
    return ranked.select(
        event_time("_start").alias("window_start"),
        event_time(F.col("_start") + F.lit(size_s)).alias("window_end"),
        "rank",
        "vc",
        "count",
    )


def keyed_top_levels(readings: DataFrame, size_s: int = 3600, n: int = 2, key: str = "id") -> DataFrame:
    """Per key and tumbling event-time window, the ``n`` most frequent levels."""
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))
    counts = (
        readings.where(F.col("vc").isNotNull())
        .groupBy(key, start.alias("_start"), "vc")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = rank_within(counts, [key, "_start"], [F.col("count").desc(), F.col("vc").asc()], n)
    return ranked.select(key, event_time("_start").alias("window_start"), "rank", "vc", "count")


def top_keys_per_window(readings: DataFrame, size_s: int = 3600, n: int = 3, key: str = "id") -> DataFrame:
    """Per tumbling event-time window, the ``n`` keys with the most rows; ties by smaller key."""
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))
    counts = readings.groupBy(start.alias("_start"), key).agg(F.count(F.lit(1)).alias("row_count"))
    ranked = rank_within(counts, ["_start"], [F.col("row_count").desc(), F.col(key).asc()], n)
    return ranked.select(
        event_time("_start").alias("window_start"),
        event_time(F.col("_start") + F.lit(size_s)).alias("window_end"),
        "rank",
        key,
        "row_count",
    )
