"""Data placement before a keyed step or a write.

Each function returns the rows with a ``partition`` column holding the index
of the Spark partition that actually holds the row, read with
``spark_partition_id()`` after the placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id().cast("int"))


def by_key(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys share a partition."""
    placed = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return _tag(placed)


def by_rule(df: DataFrame, partitions: int, rule: Column) -> DataFrame:
    """Place each row in partition ``rule mod partitions`` (made non-negative)."""
    target = F.pmod(rule, F.lit(partitions)).cast("int")
    return _tag(df.repartitionById(partitions, target))


def random_spread(df: DataFrame, partitions: int, seed_cols: list[str], seed: int = 17) -> DataFrame:
    """Spread rows uniformly at random; the placement hashes row content, so a
    retried task places every row where it went the first time."""
    salt = F.xxhash64(*[F.col(c) for c in seed_cols], F.lit(seed))
    return _tag(df.repartitionById(partitions, F.pmod(salt, F.lit(partitions)).cast("int")))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows in turn into partitions of equal size.

    Each task sorts its rows first, by text columns before others, so a retried task
    deals them the same way, and neighbours that look alike make the shuffle small.
    """
    fields = sorted((f for f in df.schema if "map<" not in f.dataType.simpleString()), key=lambda f: f.dataType.typeName() != "string")
    ordered = df.sortWithinPartitions(*[F.col(f"`{f.name}`") for f in fields])
    turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(partitions)).cast("int")
    return _tag(ordered.withColumn("_turn", turn).repartitionById(partitions, F.col("_turn")).drop("_turn"))


def compact(df: DataFrame, partitions: int) -> DataFrame:
    """Merge into at most ``partitions`` partitions without a shuffle."""
    return _tag(df.coalesce(partitions))


def copy_to_all(df: DataFrame, partitions: int) -> DataFrame:
    """Copy every row into every partition."""
    copies = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    return _tag(copies.repartitionById(partitions, F.col("_copy").cast("int")).drop("_copy"))


def gather(df: DataFrame) -> DataFrame:
    """All rows in one partition; meant for a small final result only."""
    return _tag(df.repartition(1))
