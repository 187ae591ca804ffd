"""Revisioned window report with allowed lateness, as a stream.

The stream form of :func:`tidemark.operators.lateness.late_window_report`.
Each micro-batch

1. continues the watermark clock: the largest event time so far is kept in a
   one-row keyed table and every row of the batch gets ``M(r)``, the maximum
   over all earlier arrivals, from the segmented scan;
2. classes rows as on-time, refire or late; late rows are written, unchanged,
   to the late table;
3. emits revision 0 for every window the clock closed in this batch (if it has
   on-time rows) and one cumulative revision per refire row;
4. writes the new state of the touched and closed windows.  A window that the
   clock has moved ``delay + lateness`` past can never change again and is
   marked finished, so the open-window state stays bounded by the lateness
   horizon.

Outputs and state of a batch go to folders named after the batch id and a
replayed batch is skipped, so a stop and restart gives the same tables.
:func:`flush` closes the windows still open when the input ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import event_time, window_start_s
from tidemark.operators.lateness import LATE, ON_TIME, REFIRE, lateness_class
from tidemark.operators.scan import global_running_max
from tidemark.sources.tables import READINGS_SCHEMA
from tidemark.streaming.keyed_table import KeyedTable, committed, read_committed

WINDOW_STATE = ["id", "start", "n0", "nref", "closed", "finished"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
EMISSION_SCHEMA = "id string, window_start timestamp, window_end timestamp, revision int, row_count bigint"


def _tables(spark: SparkSession, state_dir: str) -> tuple[KeyedTable, KeyedTable]:
    clock = KeyedTable(spark, f"{state_dir}/clock", ["k"], ["k", "max_ts"])
    wins = KeyedTable(spark, f"{state_dir}/windows", ["id", "start"], WINDOW_STATE, retire=F.col("finished"))
    return clock, wins


@contextmanager
def _open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let a task write up to ``count`` partitions side by side; without it, the task first sorts all its rows by partition."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, count)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def _write_once(df: DataFrame, folder: str, *parts: str) -> None:
    if not committed(df.sparkSession, folder):
        df.write.mode("errorifexists").partitionBy(*parts).parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _emissions(rows: DataFrame, size_s: int) -> DataFrame:
    return rows.select(
        "id",
        event_time("start").alias("window_start"),
        event_time(F.col("start") + F.lit(size_s)).alias("window_end"),
        F.col("revision").cast("int").alias("revision"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def process_batch(
    batch: DataFrame, batch_id: int, out_dir: str, state_dir: str, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3
) -> None:
    spark = batch.sparkSession
    clock, wins = _tables(spark, state_dir)
    # the clock is written last, so a batch whose clock entry committed is complete
    if clock.applied(batch_id):
        return
    prev = clock.current(before=batch_id)
    m_prev = prev.first()["max_ts"] if prev is not None else None
    scanned = global_running_max(batch, {"_m": "ts"})
    m = F.greatest(F.col("_m"), F.lit(m_prev).cast("bigint")) if m_prev is not None else F.col("_m")
    tagged = scanned.withColumn("max_ts", m).withColumn(
        "_class", lateness_class(F.col("max_ts"), F.col("ts"), size_s, delay_s, lateness_s)
    )
    tagged = tagged.withColumn("start", window_start_s("ts", size_s))
    # Written once, split by class: the steps below read only the part they need.
    with _open_files(spark, len((ON_TIME, REFIRE, LATE))):
        _write_once(tagged, f"{state_dir}/tagged/batch={batch_id}", "_class")
    tagged = read_committed(spark, f"{state_dir}/tagged/batch={batch_id}", tagged.schema)
    try:
        _write_once(tagged.where(F.col("_class") == LATE).select(*batch.columns), f"{out_dir}/late/batch={batch_id}")
        m_end = tagged.agg(F.max("max_ts")).first()[0]
        if m_end is None:
            m_end = m_prev
        counted = tagged.where(F.col("_class") != LATE)
        touched = counted.groupBy("id", "start").agg(
            F.sum(F.when(F.col("_class") == ON_TIME, 1).otherwise(0)).alias("b0"),
            F.sum(F.when(F.col("_class") == REFIRE, 1).otherwise(0)).alias("bref"),
        )
        old = wins.current(before=batch_id)
        if old is None:
            old = spark.createDataFrame([], "id string, start bigint, n0 bigint, nref bigint, closed boolean, finished boolean")
        old = old.where(~F.col("finished"))
        merged = old.join(touched, ["id", "start"], "full_outer").select(
            "id",
            "start",
            (F.coalesce("n0", F.lit(0)) + F.coalesce("b0", F.lit(0))).alias("n0"),
            F.coalesce("nref", F.lit(0)).alias("nref_before"),
            F.coalesce("bref", F.lit(0)).alias("bref"),
            F.coalesce("closed", F.lit(False)).alias("was_closed"),
        )
        end = F.col("start") + F.lit(size_s)
        closes = (~F.col("was_closed")) & (F.lit(m_end) >= end + F.lit(delay_s))
        first_emit = merged.where(closes & (F.col("n0") > 0)).select(
            "id", "start", F.lit(0).alias("revision"), F.col("n0").alias("row_count")
        )
        k = F.row_number().over(Window.partitionBy("id", "start").orderBy("seq"))
        refire_emit = (
            counted.where(F.col("_class") == REFIRE)
            .select("id", "start", "seq")
            .join(merged.select("id", "start", "n0", "nref_before"), ["id", "start"])
            .withColumn("_k", F.col("nref_before") + k)
            .select(
                "id",
                "start",
                (F.col("_k") - F.when(F.col("n0") > 0, 0).otherwise(1)).alias("revision"),
                (F.col("n0") + F.col("_k")).alias("row_count"),
            )
        )
        _write_once(_emissions(first_emit.unionByName(refire_emit), size_s), f"{out_dir}/emissions/batch={batch_id}")
        new_state = merged.select(
            "id",
            "start",
            F.col("n0").cast("bigint").alias("n0"),
            (F.col("nref_before") + F.col("bref")).cast("bigint").alias("nref"),
            (F.col("was_closed") | closes).alias("closed"),
            (F.lit(m_end) >= end + F.lit(delay_s + lateness_s)).alias("finished"),
        )
        wins.apply(new_state, batch_id)
        if m_end is not None:
            clock.apply(spark.createDataFrame([(0, int(m_end))], "k int, max_ts bigint"), batch_id)
        elif prev is not None:
            clock.apply(prev, batch_id)
    finally:
        tagged.unpersist()


def start(
    readings: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3
) -> StreamingQuery:
    """Start the report on a stream of readings arriving in ``seq`` order."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out_dir, state_dir, size_s, delay_s, lateness_s)

    return (
        readings.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def flush(spark: SparkSession, out_dir: str, state_dir: str, size_s: int = 10) -> None:
    """End of input: emit revision 0 for windows that never closed but have on-time rows."""
    _, wins = _tables(spark, state_dir)
    cur = wins.current()
    if cur is None:
        return
    pending = cur.where(~F.col("closed") & (F.col("n0") > 0)).select(
        "id", "start", F.lit(0).alias("revision"), F.col("n0").alias("row_count")
    )
    _write_once(_emissions(pending, size_s), f"{out_dir}/emissions/batch=end")


def emissions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, f"{out_dir}/emissions/batch=*", EMISSION_SCHEMA)


def late_rows(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return read_committed(spark, f"{out_dir}/late/batch=*", T.StructType([READINGS_SCHEMA[c] for c in columns]))


AUDIT = ["seq", "id", "ts", "max_ts", "lag", "class"]


def start_audit(
    readings: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str, size_s: int = 10, delay_s: int = 2, lateness_s: int = 3
) -> StreamingQuery:
    """Tag every reading of a stream with its lag behind the newest event time
    and its lateness class, continuing the watermark clock across micro-batches."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock, _ = _tables(spark, state_dir)
        if clock.applied(batch_id):
            return
        prev = clock.current(before=batch_id)
        m_prev = prev.first()["max_ts"] if prev is not None else None
        scanned = global_running_max(batch.select("seq", "id", "ts"), {"_m": "ts"})
        m = F.greatest(F.col("_m"), F.lit(m_prev).cast("bigint")) if m_prev is not None else F.col("_m")
        tagged = scanned.withColumn("max_ts", m).select(
            "seq",
            "id",
            "ts",
            "max_ts",
            (F.col("max_ts") - F.col("ts")).alias("lag"),
            lateness_class(F.col("max_ts"), F.col("ts"), size_s, delay_s, lateness_s).alias("class"),
        )
        _write_once(tagged, f"{out_dir}/batch={batch_id}")
        m_end = read_committed(spark, f"{out_dir}/batch={batch_id}", tagged.schema).agg(F.max("max_ts")).first()[0]
        if m_end is not None:
            clock.apply(spark.createDataFrame([(0, int(m_end))], "k int, max_ts bigint"), batch_id)

    return (
        readings.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
