"""Distributed ordered scans.

Running aggregates follow arrival order (``seq``) within a key, and the
watermark follows arrival order over all rows.  A plain
``Window.partitionBy(key).orderBy(seq)`` puts a hot key, or the whole table,
into one task.  Here the order is cut into segments instead:

1. One pass over the input counts its most frequent keys and finds quantiles of the
   order, both as sketches of bounded size.  They only steer how evenly the work is
   spread, so estimates are enough.  Keys holding more than a fair share of rows are
   *heavy*; at most ``share_factor * parallelism`` keys can be.
   ``tidemark.scan.shareFactor`` in the session conf overrides the factor.
2. Rows of heavy keys are split into arrival buckets at the quantiles of all rows, so
   every (key, bucket) holds at most about ``rows / buckets`` rows
   (``tidemark.scan.buckets`` overrides the default of ``share_factor * parallelism``
   buckets).  Light keys keep one segment.
3. A small table of per-segment partial aggregates is scanned per key to give
   each segment the aggregate of all earlier segments (its *prefix*).
4. Each segment finishes its own running aggregate and combines it with the prefix.

Segment tables have at most ``heavy keys * buckets`` rows.  Spark picks their join
by size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import parallelism

SEG = "_seg"
HEAVY = "_heavy"


SEGMENTS_PER_PARTITION = 8  # of an input without keys
SKETCHES = 64  # sketches that reach the driver; each covers a share of the input's partitions


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def frequent_keys_and_splits(df: DataFrame, keys: Sequence[str], order: str, buckets: int) -> tuple[list[int], list[float]]:
    """Hashes of the keys with more than ``1 / buckets`` of the rows, and edges that cut ``order`` into about ``buckets`` equal parts.

    Both come from one pass.  Partitions are summarised in at most ``SKETCHES`` groups,
    whose counts and quantiles are merged here.
    """
    points = max(64, 8 * buckets // SKETCHES, 4 * buckets if buckets <= 256 else 0)
    shares = ", ".join(f"{i / points!r}D" for i in range(points))
    tracked = max(1_000, min(8 * buckets, 1_000_000))
    rows = df.select(_key_hash(keys).alias("key") if keys else F.lit(0).alias("key"), F.col(order).cast("double").alias("x"))
    found = (
        rows.groupBy((F.spark_partition_id() % SKETCHES).alias("part"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.expr(f"percentile_approx(if(isnan(x), null, x), array({shares}), {4 * points})").alias("edges"),
            (F.expr(f"approx_top_k(key, {min(buckets, tracked)}, {tracked})") if keys else F.array()).alias("top"),
        )
        .collect()
    )
    total, counts = sum(r["rows"] for r in found), Counter()
    for r in found:
        counts.update({item: n for item, n in r["top"]})
    heavy = [key for key, n in counts.items() if n * buckets > total]
    weighted = sorted((x, r["rows"] / points) for r in found for x in r["edges"] or ())
    splits, held = [], 0.0
    for x, weight in weighted:
        if held >= total / buckets and len(splits) < buckets - 1:
            splits.append(x)
            held = 0.0
        held += weight
    return heavy, [-math.inf, *sorted({x for x in splits if math.isfinite(x)}), math.inf]


def order_splits(df: DataFrame, order: str, buckets: int) -> list[float]:
    """Edges that cut ``order`` into about ``buckets`` equal parts."""
    return frequent_keys_and_splits(df, [], order, buckets)[1]


def bucketize(df: DataFrame, order: str, splits: list[float], out: str = SEG) -> DataFrame:
    """Number of the ``[splits[i], splits[i+1])`` range holding ``order``; monotone in ``order``."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0))
    tmp = "_order_as_double"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    with_tmp = df.withColumn(tmp, F.col(order).cast("double"))
    return b.transform(with_tmp).withColumn(out, F.col(out).cast("int")).drop(tmp)


def with_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    *,
    share_factor: int = 4,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``_seg`` (segment number, ascending with ``order`` within a key) and ``_heavy``.

    With no keys the whole input is one ordered sequence and every row is heavy.  Its
    segments follow the number of shuffle partitions, which is set by the size of the
    data: a segment then stays small when data grows, and partitions get even shares.
    """
    spark = df.sparkSession
    share_factor = int(spark.conf.get("tidemark.scan.shareFactor", None) or share_factor)
    fair = share_factor * parallelism(spark)
    wanted = buckets or int(spark.conf.get("tidemark.scan.buckets", None) or 0)
    if not keys:
        n_buckets = wanted or max(fair, SEGMENTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))
        return bucketize(df, order, order_splits(df, order, n_buckets)).withColumn(HEAVY, F.lit(True))
    n_buckets = wanted or fair
    heavy, splits = frequent_keys_and_splits(df, keys, order, max(fair, n_buckets))
    if not heavy:
        return df.withColumn(HEAVY, F.lit(False)).withColumn(SEG, F.lit(0))
    # fewer edges when the conf asks for fewer buckets than there can be heavy keys
    step = max(1, len(splits) // n_buckets)
    splits = [-math.inf, *splits[step:-1:step], math.inf]
    bucketed = bucketize(df.withColumn(HEAVY, _key_hash(keys).isin(heavy)), order, splits, "_bucket")
    return bucketed.withColumn(SEG, F.when(F.col(HEAVY), F.col("_bucket")).otherwise(F.lit(0))).drop("_bucket")


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` where a null matches a null, as grouping does."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[F.col(c) for c in right.columns if c not in cols]
    )
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in cols])


def running(keys: Sequence[str], order: str | Sequence[str] = "seq") -> WindowSpec:
    """Rows from the start of the row's segment up to the row itself, in arrival order."""
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys, SEG).orderBy(*orders).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def in_segment(keys: Sequence[str], order: str | Sequence[str] = "seq") -> WindowSpec:
    """The rows of the row's segment in arrival order, for ``lag`` and ``row_number``."""
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys, SEG).orderBy(*orders)


def earlier_segments(keys: Sequence[str]) -> WindowSpec:
    """Frame over a segment table: all earlier segments of the same key."""
    return Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)


def segment_prefix(
    seg_df: DataFrame,
    keys: Sequence[str],
    partials: dict[str, Column],
    combine: dict[str, Callable[[Column, WindowSpec], Column]],
) -> DataFrame:
    """Attach, to every row, aggregates over all earlier segments of its key.

    ``partials`` are aggregates computed per (key, segment) over heavy rows;
    ``combine[name](col, frame)`` folds a partial over the earlier segments.
    Prefix columns are named ``prefix_<name>`` and are null for a key's first
    segment and for light keys.
    """
    part = seg_df.where(F.col(HEAVY)).groupBy(*keys, SEG).agg(*[c.alias(n) for n, c in partials.items()])
    frame = earlier_segments(keys)
    prefix = part.select(*keys, SEG, *[fn(F.col(n), frame).alias(f"prefix_{n}") for n, fn in combine.items()])
    return join_on(seg_df, prefix, [*keys, SEG])


def global_running_max(
    df: DataFrame, values: dict[str, Column | str], order: str = "seq", keep_segments: bool = False
) -> DataFrame:
    """For each ``out: value`` pair, ``out`` = largest value over all rows with
    ``order`` up to and including the row's (nulls are ignored).

    This is the watermark of a stream read in arrival order.  It runs as
    bucketed partial maxima, a scan over the small bucket table, and a running
    maximum inside each bucket; no step sees more than one bucket of rows.
    An input that already carries ``_seg`` (from an earlier scan with
    ``keep_segments``) reuses those buckets, and with them the partitioning
    and sort order of the earlier scan.
    """
    cols = {o: (F.col(v) if isinstance(v, str) else v) for o, v in values.items()}
    tmp = {o: f"_v_{o}" for o in cols}
    base = df.select("*", *[c.alias(tmp[o]) for o, c in cols.items()])
    seg = base if SEG in df.columns else with_segments(base, [], order).drop(HEAVY)
    part = seg.groupBy(SEG).agg(*[F.max(tmp[o]).alias(f"_b_{o}") for o in cols])
    frame = Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    prefix = part.select(SEG, *[F.max(f"_b_{o}").over(frame).alias(f"_p_{o}") for o in cols])
    joined = seg.join(F.broadcast(prefix), SEG, "left")
    run = running([], order)
    keep = [c for c in df.columns if c != SEG] + ([SEG] if keep_segments else [])
    return joined.select(*keep, *[F.greatest(F.max(tmp[o]).over(run), F.col(f"_p_{o}")).alias(o) for o in cols])
