"""Row-level transforms: projection, filtering, expansion, routing, merging and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row out per row in."""
    return df.select(*cols)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a null never matches."""
    return df.where(F.col(column) == F.lit(value))


def expand_by_key(df: DataFrame, key: str, rules: dict[object, Sequence[Column]], carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Zero to many text values per row: a row whose ``key`` equals a rule's key
    gives one output per expression of that rule, numbered by ``pos``; other
    rows give nothing."""
    arr = None
    for k, exprs in rules.items():
        values = F.array(*[e.cast("string") for e in exprs])
        arr = F.when(F.col(key) == F.lit(k), values) if arr is None else arr.when(F.col(key) == F.lit(k), values)
    chosen = df.where(F.col(key).isin(list(rules))).select(*carry, arr.alias("_vals"))
    return chosen.select(*carry, F.posexplode("_vals").alias("pos", "value")).withColumn("pos", F.col("pos").cast("int"))


def route(df: DataFrame, column: str, routes: dict[object, str], default: str = "main") -> DataFrame:
    """Add ``route``: the route of the first matching value, else ``default``.

    Every row gets exactly one route, so the routes partition the input.
    """
    expr = None
    for value, name in routes.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("route", expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def union_tagged(parts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Merge same-shaped inputs, keeping every row and tagging its ``source``."""
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias("source"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def co_map(left: DataFrame, left_map: Column, right: DataFrame, right_map: Column, name: str = "line") -> DataFrame:
    """Merge two differently shaped inputs, each through its own mapping, into one column."""
    return left.select(left_map.alias(name)).unionByName(right.select(right_map.alias(name)))


def keep_first_copy(df: DataFrame, copy_key: Sequence[str], order: str = "seq") -> DataFrame:
    """Drop redelivered copies: rows equal on ``copy_key`` (nulls equal nulls)
    keep only the one with the smallest ``order``.

    A hash aggregate keeps the smallest ``(order, row)`` per copy key, combined
    map-side before the shuffle.  The copy key includes the event time, so a
    hot sensor spreads over many groups.
    """
    rest = [c for c in df.columns if c not in copy_key and c != order]
    first = [F.min_by(c, order).alias(c) for c in rest]
    return df.groupBy(*copy_key).agg(F.min(order).alias(order), *first).select(*df.columns)
