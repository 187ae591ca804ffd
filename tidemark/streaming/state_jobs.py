"""Stateful stream jobs built on micro-batches and a replay-safe keyed table.

* sensor state upsert: one row per sensor with counts, sums, maximum and the
  latest reading, merged with each micro-batch's changes;
* running word counts: per-word counts carried across micro-batches, so each
  occurrence gets its count so far;
* jump alerts: each sensor's last level carried across micro-batches.

Every micro-batch reads only the state rows of the keys it touches, joins
them, and writes the changed keys' new state; outputs of a batch go to a
folder named after the batch id, and a replayed batch is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import running, words
from tidemark.streaming.keyed_table import KeyedTable, committed, read_committed

SENSOR_STATE_COLUMNS = ["id", "readings", "levels", "sum_vc", "max_vc", "last_seq", "last_ts", "last_vc"]


def sensor_changes(batch: DataFrame) -> DataFrame:
    """Per sensor aggregates of one batch of readings."""
    last = F.max_by(F.struct("seq", "ts", "vc"), "seq")
    return batch.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("vc").alias("levels"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
        F.max("vc").alias("max_vc"),
        last.alias("_last"),
    ).select(
        "id",
        "readings",
        "levels",
        "sum_vc",
        "max_vc",
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.vc").alias("last_vc"),
    )


def merge_sensor_state(old: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New state rows for the sensors in ``changes``."""
    if old is None:
        return changes
    o = old.select(*[F.col(c).alias(f"o_{c}") if c != "id" else F.col(c) for c in SENSOR_STATE_COLUMNS])
    j = changes.join(o, "id", "left")
    newer = F.col("o_last_seq").isNull() | (F.col("last_seq") > F.col("o_last_seq"))

    def add(c: str):
        return F.coalesce(F.col(f"o_{c}"), F.lit(0)) + F.col(c)

    def add_nullable(c: str):
        return F.when(F.col(f"o_{c}").isNull(), F.col(c)).when(F.col(c).isNull(), F.col(f"o_{c}")).otherwise(
            F.col(f"o_{c}") + F.col(c)
        )

    return j.select(
        "id",
        add("readings").cast("bigint").alias("readings"),
        add("levels").cast("bigint").alias("levels"),
        add_nullable("sum_vc").cast("bigint").alias("sum_vc"),
        F.greatest(F.col("o_max_vc"), F.col("max_vc")).alias("max_vc"),
        F.when(newer, F.col("last_seq")).otherwise(F.col("o_last_seq")).alias("last_seq"),
        F.when(newer, F.col("last_ts")).otherwise(F.col("o_last_ts")).alias("last_ts"),
        F.when(newer, F.col("last_vc")).otherwise(F.col("o_last_vc")).alias("last_vc"),
    )


def upsert_sensor_state(readings_stream: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep ``state_dir`` as a current-state table with one row per sensor."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = KeyedTable(spark, state_dir, ["id"], SENSOR_STATE_COLUMNS)
        if table.applied(batch_id):
            return
        changes = sensor_changes(batch)
        old = table.current(before=batch_id, of=changes)
        table.apply(merge_sensor_state(old, changes), batch_id)

    return (
        readings_stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def sensor_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedTable(spark, state_dir, ["id"], SENSOR_STATE_COLUMNS).current()


# --- running word counts ------------------------------------------------------

WORD_OUT = ["file", "line_no", "pos", "word", "count"]
WORD_SCHEMA = "file string, line_no int, pos int, word string, count bigint"


def count_words_stream(lines_stream: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Each token occurrence with its word's count so far; per-word totals
    survive across micro-batches and restarts.  Lines must arrive in
    (file, line_no) order across micro-batches."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = KeyedTable(spark, state_dir, ["word"], ["word", "total"])
        out_batch = f"{out_dir}/batch={batch_id}"
        if table.applied(batch_id):
            return
        counted = words.running_word_counts(batch)
        old = table.current(before=batch_id, of=counted)
        if old is not None:
            counted = counted.join(old.withColumnRenamed("total", "_prior"), "word", "left")
        else:
            counted = counted.withColumn("_prior", F.lit(0).cast("bigint"))
        counted = counted.withColumn("count", (F.coalesce(F.col("_prior"), F.lit(0)) + F.col("count")).cast("bigint"))
        counted = counted.select(*WORD_OUT)
        if not committed(spark, out_batch):
            counted.write.mode("errorifexists").parquet(f"{out_batch}/attempt={uuid.uuid4().hex}")
        totals = read_committed(spark, out_batch, WORD_SCHEMA).groupBy("word").agg(F.max("count").alias("total"))
        table.apply(totals, batch_id)

    return (
        lines_stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


# --- jump alerts ----------------------------------------------------------------

ALERT_OUT = ["seq", "id", "vc", "prev_vc"]
ALERT_SCHEMA = "seq bigint, id string, vc int, prev_vc int"


def jump_alerts_stream(
    readings_stream: DataFrame,
    out_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    threshold: int = 10,
    ttl_s: float | None = None,
) -> StreamingQuery:
    """Jump alerts written per micro-batch; each sensor's last level (and its
    arrival time, for ``ttl_s``) is kept in a keyed table so that the first
    reading of a batch compares with the previous batch.  A sensor's readings
    must arrive in ``seq`` order across micro-batches."""
    cols = ["seq", "id", "ts", "vc"] + (["pt"] if ttl_s is not None else [])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = KeyedTable(spark, state_dir, ["id"], ["id", "last_seq", "last_vc", "last_pt"])
        out_batch = f"{out_dir}/batch={batch_id}"
        if table.applied(batch_id):
            return
        levels = batch.where(F.col("vc").isNotNull()).select(*cols)
        old = table.current(before=batch_id, of=levels)
        if old is not None:
            carried = old.select(
                F.col("last_seq").alias("seq"),
                "id",
                F.lit(None).cast("bigint").alias("ts"),
                F.col("last_vc").alias("vc"),
                *([F.col("last_pt").alias("pt")] if ttl_s is not None else []),
            )
            seeded = levels.unionByName(carried)
        else:
            seeded = levels
        alerts = running.jump_alerts(seeded, threshold, ttl_s=ttl_s)
        # A carried row comes first for its sensor, so it never alerts itself.
        fresh = alerts.select(*ALERT_OUT)
        if not committed(spark, out_batch):
            fresh.write.mode("errorifexists").parquet(f"{out_batch}/attempt={uuid.uuid4().hex}")
        pt = F.col("pt") if ttl_s is not None else F.lit(None).cast("timestamp")
        last = levels.groupBy("id").agg(F.max_by(F.struct("seq", "vc", pt.alias("pt")), "seq").alias("_l")).select(
            "id", F.col("_l.seq").alias("last_seq"), F.col("_l.vc").alias("last_vc"), F.col("_l.pt").alias("last_pt")
        )
        table.apply(last, batch_id)

    return (
        readings_stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
