"""Lineage cuts in the shared folder, and connected components of link tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

ID_SLOTS = 1 << 26  # bits for hashed ids; 8 MB for any number of ids
SHUFFLE_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the folder in ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs only its own tasks, and
    Spark may delete the shuffle files behind them as soon as they are complete.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEAN_UP, "false")
    spark.conf.set(SHUFFLE_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def likely_rows(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose id is in the one column of ``ids``, and a few others that share a hash slot with one.

    Every task gets a bitmap of bounded size, so a join that follows shuffles
    little more than it needs, however many ids there are.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_SLOTS))
    asked = ids.select(slot(ids.columns[0]).alias("_slot"))
    bits = asked.groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(slot(id_col)), "_bit": F.bitmap_bit_position(slot(id_col))})
    found = placed.join(F.broadcast(bits), "_bucket")
    return found.where("conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10) & shiftleft(1, int(_bit % 8)) <> 0").select(*rows.columns)


def with_small_texts(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with ``text_col`` as zstd-compressed bytes, half the size that a shuffle makes of plain text.

    The column also stores the length in front; ``plain_texts`` undoes it.
    """

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            raw = [None if t is None else t.encode() for t in batch.column(text_col).to_pylist()]
            small = [None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in raw]
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(small, pa.binary()))

    return df.mapInArrow(squeeze, df.withColumn(text_col, F.lit(None).cast("binary")).schema)


def plain_texts(batches: Iterator[pa.RecordBatch], text_col: str, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches of ``with_small_texts`` with their texts back, in batches of at most ``rows``."""
    codec = pa.Codec("zstd")
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            texts = [None if t is None else codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True) for t in batch.column(text_col).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(texts, pa.binary()).cast(pa.string()))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``(a, b)`` links; the smallest node names a component.

    Each pass gives every node a new random rank, folds it into the neighbour
    (or itself) of lowest rank and carries the links over to what is left.  A
    constant share of the nodes disappears in each pass whatever the shape of
    the links, so long chains and huge stars both end after a logarithmic
    number of passes.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = None
    turn = 0
    while not links.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(turn), F.col(c))
        lowest = both(links).groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        fold = written(
            lowest.select(F.col("a").alias("from"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to")),
            "folds",
        )
        left = links.join(fold, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        left = left.join(fold, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        links = written(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if nodes is None:
            nodes = fold.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            moved = nodes.join(fold, F.col("root") == F.col("from"), "left")
            nodes = written(moved.select("node", F.coalesce("to", "root").alias("root")), "nodes")
        turn += 1
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(names, "root").select("node", "component")
