"""Document fingerprints from the words that follow common words.

Common words (the anchors) are spread over running text, so what follows them
samples all of it.  Each anchor gives one signature, itself with the next three
words that are not anchors.  The start of a text, whatever its first word, and the bar
between table cells count as anchors too, so texts without common words have signatures.  A
fingerprint is the set of a text's signatures, and two are compared by Jaccard
similarity.  ``similar_documents`` searches a corpus for near copies: only sets of
compatible length that share a rare signature are compared.  Everything here is
column expressions, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.llm.shared import written
from tidemark.operators.scan import SEG, bucketize, order_splits

#: Common English, German, French and Spanish words.
ANCHORS = """
    the of and to in a is that for it on with as by be this or are was from at an
    der die und das den von zu ist mit des ein eine nicht auch sich auf dem im
    le la les de et un une en que du est dans pour par sur au pas qui
    el los las y del se con su no al lo como |
""".split()

CHAIN = 3
MARK = "\x01"  # joins an anchor with the word after it
KNOWN_COUNTS = 100_000  # the most frequent signatures, which are looked up last
SPLIT_ROWS = 2_000  # index entries of one signature that one task pairs with as many others


def with_signatures(docs: DataFrame, text_col: str, out: str, anchors: list[str] = ANCHORS) -> DataFrame:
    """``docs`` with the distinct signatures of ``text_col``, ascending 32-bit hashes, as column ``out``.

    A null text, or one without a word, has none.
    """
    words, content = f"_{out}_words", f"_{out}_content"
    before = lambda i: F.get(F.col(words), i - 1)
    after = lambda i, k: F.get(F.col(content), i + k)
    spotted = lambda w, i: F.when(before(i).isin(anchors), F.concat(before(i), F.lit(MARK), w)).when(i == 0, F.concat(F.lit(MARK), w)).otherwise(w)
    # One step per column: each is used several times by the next and must not be worked out again.
    return (
        docs.withColumn(words, F.split(F.trim(F.lower(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[^\p{L}\p{N}|]+", " "))), " "))
        .withColumn(content, F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | ~w.isin(anchors), spotted(w, i)))))
        .withColumn(out, F.transform(content, lambda w, i: F.when(F.contains(w, F.lit(MARK)) & (w != MARK), F.xxhash64(w, *[after(i, k) for k in range(1, CHAIN)]).bitwiseAND(0xFFFFFFFF))))
        .withColumn(out, F.sort_array(F.array_distinct(F.array_compact(out))))
        .drop(words, content)
    )


def with_likeness(docs: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``docs`` with the Jaccard similarity of two signature sets as column ``out``; 1 if both are empty."""
    total = F.size(a) + F.size(b) - F.col(out)
    return docs.withColumn(out, F.size(F.array_intersect(a, b))).withColumn(out, F.when(total == 0, 1.0).otherwise(F.col(out) / total))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def _rare_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Of every set the rarest signatures, so many that two similar sets have one of them in common, with their places."""
    entries = sets.select("set", "size", F.explode("spots").alias("spot"))
    common = entries.groupBy("spot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(F.desc("n"), "spot").limit(KNOWN_COUNTS)
    rare_first = Window.partitionBy("set").orderBy(F.coalesce("n", F.lit(0)), "spot")
    entries = entries.join(F.broadcast(common), "spot", "left").withColumn("place", F.row_number().over(rare_first))
    return entries.where(f"place <= size - (size * {percent} + 99) div 100 + 1").drop("n")


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets that share a rare signature and can still reach the similarity by length and place.

    Sets are dealt out by length, so that a set only meets its own and the next
    longer part.  The entries of a frequent signature are cut into shares, and
    every two shares meet in a group of their own.
    """
    part = lambda size: F.floor(F.log(size) / log(max(100 / percent, 1.1)))
    crowded = entries.groupBy("spot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SPLIT_ROWS)
    crowded = crowded.select("spot", F.ceil(F.col("n") / SPLIT_ROWS).alias("shares"))
    entries = entries.join(F.broadcast(crowded), "spot", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    own, every = F.pmod(F.xxhash64("set"), "shares"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    shorter = entries.withColumn("part", F.explode(F.sequence(part(F.col("size")), part(F.expr(f"size * 100 div {percent}")))))
    x = shorter.withColumn("row", own).withColumn("column", every).alias("x")
    y = entries.withColumn("part", part(F.col("size"))).withColumn("column", own).withColumn("row", every).alias("y")
    most = "least(x.size - x.place, y.size - y.place) + 1"  # signatures in common, if this is the first
    pairs = x.join(
        y,
        F.expr(
            "x.spot = y.spot and x.part = y.part and x.row = y.row and x.column = y.column"
            " and (x.size < y.size or x.size = y.size and x.set < y.set)"
            f" and ({most}) * {100 + percent} >= (x.size + y.size) * {percent}"
        ),
    )
    return pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 50) -> DataFrame:
    """Near copies ``(a, b, likeness)``, ``a < b``: ids whose signature sets have a Jaccard similarity of ``percent`` / 100 or more.

    No such pair is missed.  Documents with equal sets stand for each other: the
    one with the smallest id is paired with each of them and, for all of them,
    with other near copies.  Documents without an id or a signature are in no pair.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # Filtered only once written: a filter further up would work every signature out many times over.
    rows = written(with_signatures(rows, "text", "spots").select("id", "spots"), "signatures").where(F.size("spots") > 0)
    rows = rows.withColumn("set", F.xxhash64("spots"))
    sets = written(rows.groupBy("set", "spots").agg(F.min("id").alias("id")).withColumn("size", F.size("spots").cast("long")), "signature-sets")
    pairs = written(_candidates(written(_rare_signatures(sets, percent), "rare-signatures"), percent), "candidates")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("id").alias(f"id_{side}"), F.col("spots").alias(f"of_{side}")), side)
    pairs = with_likeness(pairs, "of_a", "of_b", "likeness").where(F.col("likeness") >= percent / 100)
    near = pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "likeness")
    equal = rows.select("set", F.col("id").alias("b")).join(sets.select("set", F.col("id").alias("a")), "set").select("a", "b", F.lit(1.0).alias("likeness"))
    return near.union(equal).where("a <> b").groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def in_ranges(docs: DataFrame, order: str, tie: str) -> tuple[DataFrame, WindowSpec]:
    """``docs`` dealt out by ranges of ``order``, and a window in which every row's follower stands behind it.

    Each range also has a copy of the next one's first row, marked by ``guard``,
    and the last range that of the very first, so no task sorts more than a
    range.  Take ``lead`` over the window, then drop the guards.  Equal values are
    ordered by ``tie``; rows without a number in ``order`` come last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = bucketize(docs, order, order_splits(docs, order, ranges))
    place = F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("at"), F.col(tie).alias("tie"))
    firsts = rows.groupBy(SEG).agg(F.min(place).alias("first"))
    by_range = Window.orderBy(SEG)  # one row per range
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(F.col(SEG).alias("to"), F.coalesce(F.lead("first").over(by_range), F.first("first").over(whole)).alias("first"))
    guards = rows.join(firsts, F.col(order).eqNullSafe(F.col("first.at")) & F.col(tie).eqNullSafe(F.col("first.tie")))
    guards = guards.dropDuplicates(["to"]).withColumn(SEG, F.col("to")).select(*rows.columns, F.lit(True).alias("guard"))
    follow = Window.partitionBy(SEG).orderBy("guard", F.col(order).asc_nulls_last(), tie)
    return rows.withColumn("guard", F.lit(False)).union(guards), follow
