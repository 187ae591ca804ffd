"""As-of join: each row with the latest row of another table that is not after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import running, segment_prefix, with_segments


def with_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, fields: Sequence[str]) -> DataFrame:
    """Every left row once, with ``fields`` of the latest right row of its key whose time is not after its own.

    Times are numbers of one unit.  The fields are null where no right row
    qualifies.  Of several right rows at one time, the one whose fields sort
    first counts.  A null key matches nothing, nor does a null time.

    Both sides are put into one time order per key and the last right row is
    carried forward, so a key with many rows on both sides costs no more than
    their sum.  Heavy keys are cut into segments, and what is latest at the end of
    one segment is carried into the next.
    """
    match = F.struct(*fields)
    a = left.select(F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    b = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    b = b.groupBy(F.col(key).alias("_k"), F.col(right_time).alias("_t")).agg(F.min(match).alias("_match"))
    both = a.unionByName(b.withColumn("_side", F.lit(0)), allowMissingColumns=True)
    seg = with_segments(both, ["_k"], "_t")
    at = F.when(F.col("_match").isNotNull(), F.col("_t"))
    pre = segment_prefix(seg, ["_k"], {"match": F.max_by("_match", at)}, {"match": lambda c, fr: F.last(c, ignorenulls=True).over(fr)})
    latest = F.coalesce(F.last("_match", ignorenulls=True).over(running(["_k"], ["_t", "_side"])), F.col("prefix_match"))
    found = pre.withColumn("_latest", F.when(F.col("_t").isNotNull(), latest)).where("_side = 1")
    return found.select("_row.*", *[F.col(f"_latest.{f}").alias(f) for f in fields])
