"""Aggregates over the rows of a key that fall into an interval, for many intervals at once.

A join that pairs every interval with its rows copies a row as often as intervals
overlap it.  Sums are read off running totals at both ends of an interval instead,
and extremes are put together from blocks of time that were summarised once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAR = 1 << 62  # after every time


def interval_totals(
    rows: DataFrame, intervals: DataFrame, key: str, time: str, low: str, high: str, totals: dict[str, Column], bucket: int
) -> DataFrame:
    """Every interval with sums of ``totals`` over the rows of its key with ``low <= time < high``.

    ``time``, ``low`` and ``high`` are integers of one unit; a null ``high`` leaves
    the interval open.  Sums are 0 where no row qualifies, also for a null key.
    Repeated intervals come out once.

    Rows are summed per ``bucket`` of time before they are shuffled.  Only rows in
    the buckets where an interval begins or ends are looked at one by one, and one
    key and bucket is the largest group that a task sorts.
    """
    names = list(totals)
    start_of = lambda t: t - F.pmod(t, F.lit(bucket))
    values = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(time).cast("long").alias("_t"), *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in totals.items()]
    )
    values = values.withColumn("_b", start_of(F.col("_t")))
    whole = F.struct(*intervals.columns)
    ends = F.array(
        F.struct(F.lit(False).alias("upper"), F.col(low).cast("long").alias("t")),
        F.struct(F.lit(True).alias("upper"), F.coalesce(F.col(high).cast("long"), F.lit(FAR)).alias("t")),
    )
    probes = intervals.select(F.col(key).alias("_k"), whole.alias("_interval"), F.explode(ends).alias("_e"))
    probes = probes.select("_k", "_interval", F.col("_e.upper").alias("_upper"), F.col("_e.t").alias("_t")).withColumn("_b", start_of(F.col("_t")))
    probed = probes.where("_k is not null").select("_k", "_b").distinct()

    per_bucket = values.groupBy("_k", "_b").agg(*[F.sum(n).alias(n) for n in names], F.lit(False).alias("_probed"))
    per_bucket = per_bucket.unionByName(probed.withColumns({**{n: F.lit(0).cast("long") for n in names}, "_probed": F.lit(True)}))
    earlier = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    openings = per_bucket.select("_k", "_b", "_probed", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in names]).where("_probed")

    # in each probed bucket: its opening totals, then its rows and the interval ends in time order
    steps = openings.select("_k", "_b", F.lit(None).cast("long").alias("_t"), F.lit(0).alias("_kind"), *names)
    steps = steps.unionByName(values.join(probed, ["_k", "_b"], "left_semi").withColumn("_kind", F.lit(2)))
    steps = steps.unionByName(probes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    read = steps.select("_kind", "_interval", "_upper", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]).where("_kind = 1")
    both = [(F.max(F.when(F.col("_upper"), F.col(n))) - F.max(F.when(~F.col("_upper"), F.col(n)))).alias(n) for n in names]
    return read.groupBy("_interval").agg(*both).select("_interval.*", *names)


def interval_extremes(
    rows: DataFrame, intervals: DataFrame, key: str, time: str, value: str, low: str, high: str, fan: int = 8, levels: int = 5
) -> DataFrame:
    """Every interval with the ``first`` and the ``peak`` row of its key among those with ``low <= time <= high``.

    Both are structs of ``time`` and ``value``, null where no row qualifies: the
    earliest row (of several the lowest value) and the highest (of several the
    earliest).  Times are integers.  Repeated intervals come out once.

    Rows are summarised in blocks of 1, ``fan``, ``fan``², ... units of time.  An
    interval is the union of at most ``2 * fan`` blocks of each length (and any number
    of the longest), so it never meets single rows however many there are.
    """
    sizes = [fan**i for i in range(levels)]
    t = F.col(time).cast("long")
    blocks = rows.where(t.isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("_k"),
        t.alias("_t"),
        F.col(value).alias("_v"),
        F.explode(F.array(*[F.struct(F.lit(s).cast("long").alias("size"), (t - F.pmod(t, F.lit(s))).alias("start")) for s in sizes])).alias("_block"),
    )
    blocks = blocks.groupBy("_k", "_block.size", "_block.start").agg(
        F.min(F.struct("_t", "_v")).alias("_first"), F.max(F.struct("_v", (-F.col("_t")).alias("_before"))).alias("_peak")
    )

    lo, end = F.col(low).cast("long"), F.col(high).cast("long") + 1

    def starts(begin: Column, stop: Column, size: int) -> Column:
        """Starts of the blocks that make up ``[begin, stop)``."""
        some = F.sequence(begin, stop - size, F.lit(size).cast("long"))
        found = F.when(begin < stop, some).otherwise(F.array().cast("array<long>"))
        return F.transform(found, lambda s: F.struct(F.lit(size).cast("long").alias("size"), s.alias("start")))

    up = lambda x, s: x + F.pmod(-x, F.lit(s))
    down = lambda x, s: x - F.pmod(x, F.lit(s))
    pieces = []
    for i, size in enumerate(sizes):
        a, z = up(lo, size), down(end, size)
        if i + 1 < levels:  # what longer blocks leave over at both ends
            wide_a, wide_z = up(lo, sizes[i + 1]), down(end, sizes[i + 1])
            split = wide_a < wide_z
            pieces += [starts(a, F.when(split, wide_a).otherwise(z), size), F.when(split, starts(wide_z, z, size)).otherwise(starts(z, z, size))]
        else:
            pieces.append(starts(a, z, size))
    parts = intervals.select(F.col(key).alias("_k"), F.struct("*").alias("_interval"), F.explode_outer(F.concat(*pieces)).alias("_block"))
    met = parts.select("_k", "_interval", "_block.*").join(blocks, ["_k", "size", "start"], "left")
    best = met.groupBy("_interval").agg(F.min("_first").alias("_first"), F.max("_peak").alias("_peak"))
    row = lambda at, v: F.struct(at.alias(time), v.alias(value))
    return best.select(
        "_interval.*",
        F.when(F.col("_first").isNotNull(), row(F.col("_first._t"), F.col("_first._v"))).alias("first"),
        F.when(F.col("_peak").isNotNull(), row(-F.col("_peak._before"), F.col("_peak._v"))).alias("peak"),
    )
