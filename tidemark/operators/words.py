"""Word counting over text lines.

Tokens come from splitting at every space, keeping leading and inner empty
tokens and dropping trailing ones.  Words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import split_drop_trailing


def tokens(lines: DataFrame, text: str = "value", carry: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``carry`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*carry, F.posexplode(split_drop_trailing(text)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each distinct token; partial counts are combined before the shuffle."""
    return tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, n: int = 100, text: str = "value") -> DataFrame:
    """The ``n`` most frequent words; ties go to the word first in code-point order.

    ``orderBy().limit()`` plans as a per-partition top-n merged at the end, so
    no task sees more than ``n`` rows of every other task.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_counts(lines, text).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), "word", "count"
    )


def running_word_counts(lines: DataFrame, order: Sequence[str] = ("file", "line_no"), text: str = "value", block: int = 2000) -> DataFrame:
    """At each token occurrence, the count of its word so far in arrival order.

    Arrival order is ``order`` (a file and a line number) then ``pos``.  Every
    ``block`` lines of a file number their own occurrences of a word; counts per word
    and block are summed over earlier blocks in a small table.  So even a word on
    every line of one large file is spread over many tasks.
    """
    file, line = order
    toks = tokens(lines, text, carry=order).withColumn("_block", F.floor(F.col(line) / block))
    within = F.row_number().over(Window.partitionBy("word", file, "_block").orderBy(line, "pos"))
    part = toks.groupBy("word", file, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("word").orderBy(file, "_block").rowsBetween(Window.unboundedPreceding, -1))
    prefix = part.select("word", file, "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        toks.withColumn("_within", within)
        .join(prefix, ["word", file, "_block"], "inner")
        .select(*order, "pos", "word", (F.col("_before") + F.col("_within")).cast("bigint").alias("count"))
    )
