"""Exact quantiles of whole groups without sorting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 4096


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """``(group, rows, p<percent>...)`` per group, and one row with a null group for all rows.

    A percentile is the smallest ``value`` (an integer) that at least that share of the
    group's rows do not exceed, so it occurs in the data.  Null values do not count.

    Each pass counts rows in ``CELLS`` equal parts of the range that holds the answer
    and goes on with the part that its rank falls into; 64-bit values need six passes.
    What is sought travels through the driver, a row per group and percentile, so use
    this for up to some thousand groups.
    """
    spark, kind = df.sparkSession, df.schema[group].dataType.simpleString()
    rows = df.where(F.col(value).isNotNull()).select(F.explode(F.array_distinct(F.array(F.col(group), F.lit(None).cast(kind)))).alias("g"), F.col(value).cast("long").alias("v"))
    if dict(df.dtypes)[value] not in ("int", "bigint", "smallint", "tinyint"):
        raise TypeError(f"{value} must be an integer")
    ranges = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(F.col(group).alias("g"))
    bounds = [F.min(F.col(value).cast("long")).alias("low"), F.max(F.col(value).cast("long")).alias("high"), F.count(F.lit(1)).alias("n")]
    every = df.where(F.col(value).isNotNull()).agg(*bounds).where("n > 0").select(F.lit(None).cast(kind).alias("g"), "low", "high", "n")
    totals = {r["g"]: r for r in ranges.agg(*bounds).union(every).collect()}
    sought = {(g, p): (r["low"], r["high"], -(-p * r["n"] // 100) or 1) for g, r in totals.items() for p in percents}  # range and rank in it
    while any(low < high for low, high, _ in sought.values()):
        open_ = {k: (low, high, rank, (high - low) // CELLS + 1) for k, (low, high, rank) in sought.items() if low < high}
        targets = spark.createDataFrame([(g, p, low, high, width) for (g, p), (low, high, _, width) in open_.items()], f"g {kind}, p int, low long, high long, width long")
        inside = rows.alias("r").join(F.broadcast(targets).alias("t"), F.expr("r.g <=> t.g and r.v between t.low and t.high"))
        counts = inside.groupBy("t.g", "p", F.expr("(v - low) div width").alias("cell")).agg(F.count(F.lit(1)).alias("n"))
        cells = counts.groupBy("g", "p").agg(F.array_sort(F.collect_list(F.struct("cell", "n"))).alias("cells"))
        ranked = spark.createDataFrame([(g, p, rank) for (g, p), (_, _, rank, _) in open_.items()], f"g {kind}, p int, rank long")
        met = cells.alias("c").join(F.broadcast(ranked).alias("k"), F.expr("c.g <=> k.g and c.p = k.p"))
        walk = F.aggregate(
            "cells",
            F.struct(F.col("rank").alias("left"), F.lit(-1).cast("long").alias("cell")),
            lambda at, c: F.when(at["cell"] >= 0, at)
            .when(at["left"] <= c["n"], F.struct(at["left"].alias("left"), c["cell"].alias("cell")))
            .otherwise(F.struct((at["left"] - c["n"]).alias("left"), F.lit(-1).cast("long").alias("cell"))),
        )
        for g, p, (left, cell) in met.select("c.g", "c.p", walk.alias("at")).collect():
            low, high, _, width = open_[g, p]
            sought[g, p] = (low + cell * width, min(high, low + (cell + 1) * width - 1), left)
    out = [(g, r["n"], *(sought[g, p][0] for p in percents)) for g, r in totals.items()]
    return spark.createDataFrame(out, f"{group} {kind}, rows long, " + ", ".join(f"p{p} long" for p in percents))
