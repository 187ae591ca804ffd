"""Runs of neighbouring rows with equal values, and patterns of such runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import HEAVY, SEG, in_segment, join_on, running, segment_prefix, with_segments


def number_runs(df: DataFrame, key: str, order: Sequence[str], value: str, out: str = "run") -> DataFrame:
    """Number each key's longest runs of neighbours with equal ``value`` 1, 2, ... in the order of ``order``.

    ``value`` must not be null, and the first column of ``order`` must be a number.

    Heavy keys are cut into segments.  A segment counts its own runs; its first run
    continues the last one of the segment before when their values agree.  A frame
    that is cut into segments already (it has ``_seg`` and ``_heavy``) keeps them.
    """
    seg = df if SEG in df.columns else with_segments(df, [key], order[0])
    before = F.lag(value).over(in_segment([key], order))
    seg = seg.withColumn("_starts", F.when(before != F.col(value), 1).otherwise(0))
    seg = seg.withColumn("_changes", F.sum("_starts").over(running([key], order)))  # before the join, which would undo the sort
    place = F.struct(*order)
    part = seg.where(HEAVY).groupBy(key, SEG).agg(
        F.sum("_starts").alias("_inner"), F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last")
    )
    by_segment = Window.partitionBy(key).orderBy(SEG)
    opens = F.when(F.lag("_last").over(by_segment) == F.col("_first"), 0).otherwise(1)
    part = part.withColumn("_opens", opens)
    earlier = F.sum(F.col("_inner") + F.col("_opens")).over(by_segment.rowsBetween(Window.unboundedPreceding, -1))
    part = part.select(key, SEG, (F.coalesce(earlier, F.lit(0)) + F.col("_opens")).alias("_base"))
    number = F.coalesce("_base", F.lit(1)) + F.col("_changes")
    return join_on(seg, part, [key, SEG]).select(*df.columns, number.cast("long").alias(out))


def waves(df: DataFrame, key: str = "id", time: str = "ts", value: str = "vc") -> DataFrame:
    """Waves of each key's values: a run of rises, then one of holds, then one of falls.

    A row rises, holds or falls against the row before it in ``time`` order; of
    several rows at one time only the highest value counts.  One row per wave: where
    it starts (the row before the first rise), peaks (the last rise), stops holding
    and ends (the last fall).

    Rises, holds and falls are numbered as runs.  A wave is three runs in a row, so
    each row names the wave that it could belong to by its run's number and kind, and
    one grouping finds the waves that have all three.  A rise starts at its lowest value
    and ends at its highest, a fall ends at its lowest, so plain minima and maxima are
    enough; Spark groups those without sorting, which keeps tasks small.
    """
    rows = df.where(F.col(time).isNotNull() & F.col(value).isNotNull()).groupBy(key, time).agg(F.max(value).alias(value))
    seg = with_segments(rows, [key], time)
    latest = lambda c, frame: F.last(c, ignorenulls=True).over(frame)
    pre = segment_prefix(seg, [key], {"t": F.max(time), "v": F.max_by(value, time)}, {"t": latest, "v": latest})
    before = lambda c, prefix: F.coalesce(F.lag(c).over(in_segment([key], time)), F.col(prefix))
    steps = pre.select(key, time, value, SEG, HEAVY, before(time, "prefix_t").alias("_t"), before(value, "prefix_v").alias("_v")).where("_t is not null")
    kind = F.when(F.col(value) > F.col("_v"), 0).when(F.col(value) == F.col("_v"), 1).otherwise(2)  # rise, hold, fall
    runs = number_runs(steps.withColumn("_kind", kind), key, [time], "_kind")
    of = lambda k, c: F.when(F.col("_kind") == k, F.col(c))
    found = runs.groupBy(key, (F.col("run") - F.col("_kind")).alias("_wave")).agg(
        F.min(of(0, "_t")).alias("start_ts"),
        F.min(of(0, "_v")).alias("start_vc"),
        F.max(of(0, time)).alias("peak_ts"),
        F.max(of(0, value)).alias("peak_vc"),
        F.max(of(1, time)).alias("peak_end_ts"),
        F.max(of(2, time)).alias("end_ts"),
        F.min(of(2, value)).alias("end_vc"),
    )
    return found.where("start_ts is not null and peak_end_ts is not null and end_ts is not null").drop("_wave")
