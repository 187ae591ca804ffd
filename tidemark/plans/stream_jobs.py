"""Jobs that run as checkpointed streams over a table's files.

Each job starts its stream with an ``availableNow`` trigger, waits until the
available input is processed, and returns the table it wrote.  Outputs and
checkpoints go to ``run_dir``; a job started again with the same folder goes on
where it stopped.  Without one they go to a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import gateways
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import gating, ingest, joins, late_report, running_state, state_jobs, windows
from tidemark.streaming.keyed_table import read_committed
from tidemark.streaming.runner import run_available

TOPIC = "sensor-levels"


def landed_reading_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed reading lines parsed into readings; bad lines go to the reject side."""
    run = run_dir or new_run_dir(spark, "landed_reading_ingest")
    lines = stream_table(spark, base_dir, "reading_lines")
    run_available(ingest.ingest_landed_lines(lines, f"{run}/out", f"{run}/checkpoint"))
    return ingest.accepted(spark, f"{run}/out", ["file", "line_no", "landed_at", "id", "ts", "vc"])


def ingest_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed lines per file and reason."""
    return ingest.reject_summary(read_table(spark, base_dir, "reading_lines"))


def topic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor-levels topic landed as decoded text records."""
    run = new_run_dir(spark, "topic_ingest")
    records = stream_table(spark, base_dir, "topic_records")
    run_available(ingest.ingest_topic(records, TOPIC, f"{run}/out", f"{run}/checkpoint"))
    return ingest.accepted(spark, f"{run}/out", ["partition", "offset", "timestamp", "key", "value"])


def topic_reading_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The sensor-levels topic parsed into readings; bad payloads go to the reject side."""
    run = run_dir or new_run_dir(spark, "topic_reading_ingest")
    records = stream_table(spark, base_dir, "topic_records")
    run_available(ingest.ingest_topic_readings(records, TOPIC, f"{run}/out", f"{run}/checkpoint"))
    return ingest.accepted(spark, f"{run}/out", ["partition", "offset", "timestamp", "id", "ts", "vc"])


def text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the note files, once, exactly as stored."""
    return read_table(spark, base_dir, "text_lines").select("file", "line_no", "value")


def sensor_state_upsert(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """A current-state table per sensor, merged with every micro-batch of readings."""
    run = run_dir or new_run_dir(spark, "sensor_state_upsert")
    readings = stream_table(spark, base_dir, "readings")
    run_available(state_jobs.upsert_sensor_state(readings, f"{run}/state", f"{run}/checkpoint"))
    return state_jobs.sensor_state(spark, f"{run}/state")


def streaming_word_count(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running word counts over a stream of note lines, kept across micro-batches."""
    run = run_dir or new_run_dir(spark, "streaming_word_count")
    lines = stream_table(spark, base_dir, "text_lines")
    run_available(state_jobs.count_words_stream(lines, f"{run}/out", f"{run}/state", f"{run}/checkpoint"))
    return read_committed(spark, f"{run}/out/batch=*", state_jobs.WORD_SCHEMA)


def jump_alert(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts from a stream of readings, with each sensor's last level kept across micro-batches."""
    run = run_dir or new_run_dir(spark, "jump_alert")
    readings = stream_table(spark, base_dir, "readings")
    run_available(state_jobs.jump_alerts_stream(readings, f"{run}/out", f"{run}/state", f"{run}/checkpoint"))
    return read_committed(spark, f"{run}/out/batch=*", state_jobs.ALERT_SCHEMA)


def history_join(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Inspections paired with registrations of the same sensor as a stream-stream join:
    each pair is emitted once, when the later of its two rows arrives."""
    reg = stream_table(spark, base_dir, "registrations").where(F.col("sensor_no").isNotNull())
    ins = stream_table(spark, base_dir, "inspections").where(F.col("sensor_no").isNotNull()).select(
        "inspection_id", "sensor_no", "inspector", "outcome", "inspected_at"
    )
    pairs = reg.join(ins, "sensor_no", "inner").select(
        "sensor_no", "sensor_id", "site", "registered_at", "inspection_id", "inspector", "outcome", "inspected_at"
    )
    return _appended(pairs, run_dir or new_run_dir(spark, "history_join"))


def start_late_report(spark: SparkSession, base_dir: str, run: str) -> StreamingQuery:
    return late_report.start(stream_table(spark, base_dir, "readings"), f"{run}/out", f"{run}/state", f"{run}/checkpoint")


def late_window_report(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Revisioned 10 s window counts (2 s delay, 3 s lateness) from a stream of
    readings, with late readings written to their own table; windows still
    open when the input ends are closed by a final flush."""
    run = run_dir or new_run_dir(spark, "late_window_report")
    run_available(start_late_report(spark, base_dir, run))
    late_report.flush(spark, f"{run}/out", f"{run}/state")
    return late_report.emissions(spark, f"{run}/out")


def _appended(rows: DataFrame, run: str) -> DataFrame:
    """The rows of a stream after its available input, each written once."""
    query = rows.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out")
    run_available(query)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{run}/out")


def watermarked_window_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per sensor, 10 s event-time window counts from a stream, each written once its window has closed."""
    readings = stream_table(spark, base_dir, "readings")
    return _appended(windows.event_window_counts(readings, 10, 0), run_dir or new_run_dir(spark, "watermarked_window_stream"))


def watermarked_window_join_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Level and rain readings of the same sensor and 5 s event-time window, joined while both arrive as streams."""
    levels = stream_table(spark, base_dir, "readings").select("id", F.col("seq").alias("reading_seq"), F.col("ts").alias("reading_ts"), "vc")
    rain = stream_table(spark, base_dir, "rainfall").select("id", F.col("seq").alias("rain_seq"), F.col("ts").alias("rain_ts"), "mm")
    pairs = joins.window_join(levels, rain, "id", "reading_ts", "rain_ts", 5, 0)
    rows = pairs.select(F.col("_lw.start").alias("window_start"), "id", "reading_seq", "rain_seq", "reading_ts", "rain_ts", "vc", "mm")
    return _appended(rows, run_dir or new_run_dir(spark, "watermarked_window_join_stream"))


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keyed processors need the RocksDB state store."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(provider, before)


def running_levels_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running sum, maximum and mean level per sensor from a stream, remembered across micro-batches."""
    with _rocksdb_state(spark):
        levels = running_state.running_levels(stream_table(spark, base_dir, "readings"))
        rows = levels.select("seq", "id", "sum_vc", "max_vc", "avg_vc")
        return _appended(rows, run_dir or new_run_dir(spark, "running_levels_stream"))


STATUS_PARTITIONS = 4  # of the gateway status topic


def gateway_gated_readings(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Readings that arrived while their gateway last reported up, from two streams; the others are set aside."""
    run = run_dir or new_run_dir(spark, "gateway_gated_readings")
    messages = gateways.status_messages(stream_table(spark, base_dir, "topic_records"))
    with _rocksdb_state(spark):
        run_available(gating.start_gate(stream_table(spark, base_dir, "readings"), messages, run, STATUS_PARTITIONS))
        gating.close_gate(spark, run)
    return gating.gate_output(spark, run, gating.PASSED)
