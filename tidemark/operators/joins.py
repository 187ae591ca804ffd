"""Joins of level readings with rain readings and of registry tables.

* window join: pairs with equal key in the same tumbling event-time window;
* interval join: pairs with equal key whose times are within bounds;
* history join: every pair with equal key, whichever side came first.

All are inner equi-joins.  The time window, or a time bucket for the
interval join, is part of the join key, so a hot sensor is spread over many
join keys instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_s: int) -> DataFrame:
    """Pairs with equal ``key`` whose times (epoch seconds) fall in the same
    ``size_s`` tumbling window.  Adds ``_start``, the window start in epoch
    seconds; column names must not clash except ``key``."""
    ls = left.withColumn("_start", F.col(left_ts) - F.pmod(F.col(left_ts), F.lit(size_s)))
    rs = right.withColumn("_start", F.col(right_ts) - F.pmod(F.col(right_ts), F.lit(size_s)))
    return ls.join(rs, [key, "_start"], "inner")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_s: int,
    upper_s: int,
    bucket_s: int = 60,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower_s <= right_ts <= left_ts + upper_s``.

    Both timestamps are epoch seconds.  The right side is keyed by a
    ``bucket_s`` time bucket; each left row looks up the few buckets its range
    touches, so the join is an equi-join on (key, bucket) followed by the exact
    range filter.  Column names must not clash except ``key``.
    """
    if upper_s - lower_s >= bucket_s:
        bucket_s = upper_s - lower_s + 1
    lb = left.withColumn(
        "_b",
        F.explode(
            F.sequence(
                F.floor((F.col(left_ts) + F.lit(lower_s)) / F.lit(bucket_s)),
                F.floor((F.col(left_ts) + F.lit(upper_s)) / F.lit(bucket_s)),
            )
        ),
    )
    rb = right.withColumn("_b", F.floor(F.col(right_ts) / F.lit(bucket_s)))
    cond = F.col(right_ts).between(F.col(left_ts) + F.lit(lower_s), F.col(left_ts) + F.lit(upper_s))
    return lb.join(rb, [key, "_b"], "inner").where(cond).drop("_b")


def window_start_col(name: str = "_start") -> Column:
    """The window start of :func:`window_join` (epoch seconds) as a TIMESTAMP named ``window_start``."""
    return event_time(name).alias("window_start")


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal, non-null ``key``; duplicates pair again."""
    return left.where(F.col(key).isNotNull()).join(right.where(F.col(key).isNotNull()), key, "inner")


def any_match_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_s: int,
    upper_s: int,
    flag: str = "matched",
    bucket_s: int = 60,
) -> DataFrame:
    """Every left row once, with ``flag`` true when at least one right row has
    equal key and ``left_ts + lower_s <= right_ts <= left_ts + upper_s``.

    Each right time is copied into the (at most two) ``bucket_s`` buckets of
    left times that can match it and collected per (key, bucket); a list holds
    one bucket's right times of one key, so its size is bounded by the right
    side's rate.  Left rows then need a single left join on (key, bucket) and
    an ``exists`` test; no left row is multiplied or shuffled twice.
    """
    if upper_s - lower_s >= bucket_s:
        bucket_s = upper_s - lower_s + 1
    u = F.col(right_ts)
    first = F.floor((u - F.lit(upper_s)) / F.lit(bucket_s))
    last = F.floor((u - F.lit(lower_s)) / F.lit(bucket_s))
    lists = (
        right.select(key, u.alias("_u"), F.explode(F.sequence(first, last)).alias("_b"))
        .groupBy(key, "_b")
        .agg(F.collect_set("_u").alias("_times"))
    )
    t = F.col(left_ts)
    lb = left.withColumn("_b", F.floor(t / F.lit(bucket_s)))
    hit = F.exists("_times", lambda x: (x >= t + F.lit(lower_s)) & (x <= t + F.lit(upper_s)))
    return (
        lb.join(lists, [key, "_b"], "left")
        .withColumn(flag, F.coalesce(hit, F.lit(False)))
        .drop("_b", "_times")
    )
