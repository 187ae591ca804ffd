"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: mergeable Misra-Gries summaries, one per task, merged by a
  grouped sum.  With ``k`` counters a summary undercounts any item by at most
  ``n / (k + 1)`` (Agarwal et al., "Mergeable Summaries", 2012).

All three merge partial states, so hot groups are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_estimate(df: DataFrame, group: Sequence[Column | str], target: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``target`` values per group, as a double."""
    return df.groupBy(*group).agg(F.approx_count_distinct(target, rsd).cast("double").alias("estimate"))


def quantile_estimates(
    df: DataFrame, group: Sequence[Column | str], value: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    The rank error is at most ``count / accuracy``.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch["word"].value_counts()
            counts = counts.add(vc, fill_value=0) if len(counts) else vc.astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({"word": counts.index.astype(object), "count": counts.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(words: DataFrame, min_share: float, max_share_below: float, counters: int | None = None) -> DataFrame:
    """Words whose share of all tokens is at least ``min_share``, with estimated shares.

    Each task keeps at most ``counters`` counts.  The estimate of a word is the
    sum of its task summaries, short by at most ``n / (counters + 1)``; words
    are reported when the estimate reaches the midpoint of ``max_share_below``
    and ``min_share``, which separates the two bands when
    ``counters + 1 >= 2 / (min_share - max_share_below)``.
    """
    gap = min_share - max_share_below
    k = counters or int(4 / gap)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    summaries = words.select("word").mapInPandas(_misra_gries(k), schema)
    estimates = summaries.groupBy("word").agg(F.sum("count").alias("_est"))
    total = words.agg(F.count(F.lit(1)).alias("_n"))
    cut = (min_share + max_share_below) / 2
    return (
        estimates.crossJoin(F.broadcast(total))
        .select("word", (F.col("_est") / F.col("_n")).cast("double").alias("share"))
        .where(F.col("share") >= F.lit(cut))
    )
