"""Checkpointed ingest of landed reading lines and of a message topic.

Each ingest writes **one** Parquet table through Spark's file sink,
partitioned by ``kind`` (``accepted`` or ``rejected``).  The file sink commits
every micro-batch in its metadata log together with the source offsets, so a
stop and restart resumes after the last committed batch with no loss and no
repeats, and every input row lands in exactly one of the two partitions.
Read the two outputs with :func:`accepted` and :func:`rejected`, which go
through the sink's log and never see files of an unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parsing import parse_reading
from tidemark.functions.text import decode_utf8_per_byte
from tidemark.streaming.runner import run_available

ACCEPTED, REJECTED = "accepted", "rejected"


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(file, line_no, landed_at, value)`` with parsed ``id, ts, vc``,
    the reject ``reason`` and ``kind``.  Works on tables and streams."""
    p = lines.withColumn("_p", parse_reading("value"))
    return p.select(
        "file",
        "line_no",
        "landed_at",
        "value",
        F.col("_p.id").alias("id"),
        F.col("_p.ts").alias("ts"),
        F.col("_p.vc").alias("vc"),
        F.col("_p.reason").alias("reason"),
        F.when(F.col("_p.reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("kind"),
    )


def reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and first failing rule."""
    parsed = parse_landed_lines(lines).where(F.col("kind") == REJECTED)
    return parsed.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("line_count"))


def start_sink(parsed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def ingest_landed_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the landed-line ingest on a stream of lines."""
    return start_sink(parse_landed_lines(lines), out_dir, checkpoint_dir, available_now)


SINK_TYPES = {
    "file": "string", "line_no": "int", "landed_at": "timestamp", "partition": "int", "offset": "bigint", "timestamp": "timestamp",
    "key": "string", "value": "string", "id": "string", "ts": "bigint", "vc": "int", "reason": "string",
}


def _landed(spark: SparkSession, out_dir: str, columns: list[str], kind: str) -> DataFrame:
    """Types are given, as a sink that got no rows has no file to tell them."""
    schema = ", ".join(f"{c} {SINK_TYPES[c]}" for c in columns)
    return spark.read.schema(f"{schema}, kind string").parquet(out_dir).where(F.col("kind") == kind).select(*columns)


def accepted(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return _landed(spark, out_dir, columns, ACCEPTED)


def rejected(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return _landed(spark, out_dir, columns, REJECTED)


# --- message topic -------------------------------------------------------------

KAFKA_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def kafka_stream(spark: SparkSession, servers: str, topic: str, group_id: str | None = None) -> DataFrame:
    """A Kafka topic from its earliest offsets, with the Kafka source's columns.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(*KAFKA_COLUMNS)


def kafka_batch(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", ending: str = "latest"
) -> DataFrame:
    """A Kafka topic between two offset specs as a batch DataFrame (needs the Kafka connector)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
        .select(*KAFKA_COLUMNS)
    )


def decode_topic(records: DataFrame, topic: str, dedupe: bool = False) -> DataFrame:
    """Records of ``topic`` with key and value decoded from UTF-8; each byte
    outside a well-formed sequence becomes one U+FFFD.

    ``dedupe`` drops repeated (partition, offset) pairs, for stored record
    folders that may hold copies; a broker never delivers one offset twice.
    The de-duplication state grows with the number of records.
    """
    r = records.where(F.col("topic") == F.lit(topic))
    if dedupe:
        r = r.dropDuplicates(["partition", "offset"])
    return r.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8_per_byte("key").alias("key"),
        decode_utf8_per_byte("value").alias("value"),
    )


def ingest_topic(records: DataFrame, topic: str, out_dir: str, checkpoint_dir: str, dedupe: bool = False) -> StreamingQuery:
    """Land a topic as a table of decoded text records."""
    decoded = decode_topic(records, topic, dedupe).withColumn("kind", F.lit(ACCEPTED))
    return start_sink(decoded, out_dir, checkpoint_dir)


def parse_topic_readings(records: DataFrame, topic: str, dedupe: bool = False) -> DataFrame:
    decoded = decode_topic(records, topic, dedupe)
    p = decoded.withColumn("_p", parse_reading("value"))
    return p.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        F.col("_p.id").alias("id"),
        F.col("_p.ts").alias("ts"),
        F.col("_p.vc").alias("vc"),
        F.col("_p.reason").alias("reason"),
        F.when(F.col("_p.reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("kind"),
    )


def ingest_topic_readings(
    records: DataFrame, topic: str, out_dir: str, checkpoint_dir: str, dedupe: bool = False
) -> StreamingQuery:
    """Parse a topic of ``id,ts,vc`` payloads into readings and rejects."""
    return start_sink(parse_topic_readings(records, topic, dedupe), out_dir, checkpoint_dir)


__all__ = [
    "accepted",
    "ingest_landed_lines",
    "ingest_topic",
    "ingest_topic_readings",
    "kafka_stream",
    "parse_landed_lines",
    "reject_summary",
    "rejected",
    "run_available",
]
