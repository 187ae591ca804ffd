"""Silences: stretches of time in which a source delivered nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import in_segment, segment_prefix, with_segments


def silences(df: DataFrame, key: str, time_col: str, min_gap_s: float) -> DataFrame:
    """Per ``key``, every pair of consecutive rows in ``time_col`` order whose
    times differ by at least ``min_gap_s``: ``silence_start``, ``silence_end``
    and ``seconds``.

    A busy key (a feed carries a twelfth of all rows) is cut into time
    segments; the first row of a segment takes the last time of the earlier
    segments as its predecessor.
    """
    t = df.select(key, F.unix_micros(time_col).alias("_t"))
    seg = with_segments(t, [key], "_t")
    pre = segment_prefix(seg, [key], {"last": F.max("_t")}, {"last": lambda c, fr: F.max(c).over(fr)})
    prev = F.coalesce(F.lag("_t").over(in_segment([key], "_t")), F.col("prefix_last"))
    gaps = pre.select(key, prev.alias("_p"), "_t").where(
        F.col("_p").isNotNull() & ((F.col("_t") - F.col("_p")) >= F.lit(int(round(min_gap_s * 1_000_000))))
    )
    return gaps.select(
        key,
        F.timestamp_micros("_p").alias("silence_start"),
        F.timestamp_micros("_t").alias("silence_end"),
        ((F.col("_t") - F.col("_p")) / F.lit(1_000_000.0)).alias("seconds"),
    )
