"""A gate on one stream that messages of another stream open and close.

Readings pass only while their gateway last reported ``up``.  Readings and status
messages arrive as separate streams, and either may run ahead, so a reading waits
until no message from before it can still come.  Watermarks say when that is: one
follows the readings and one each lane of the message topic.  A topic keeps order
only within a partition, so there should be as many lanes as partitions.

The messages of a feed are copied to each of its ``parts``, which split its readings,
so one busy feed is no single task; set ``parts`` before the first run, as the state keeps it.

Readings and messages travel and wait in blocks, each an Arrow table of one part of a
feed, so the state is asked once per block and not once per reading.

A stop leaves the readings that still wait in the query's state.  :func:`close_gate`
decides them by the messages known so far and writes them as a table of their own,
which the next call replaces.  Results therefore do not depend on where the streams
were cut or stopped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.asof import with_latest
from tidemark.streaming.keyed_table import committed_attempts

PASSED, HELD = "passed", "held"
BLOCK_ROWS = 10_000  # most rows of one block
PACKED_ROWS = 400_000  # rows that a task gathers before it sends them on in blocks
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WAITING = "feed int, us long, seq long, id string, ts long, vc int"
_MESSAGE = "feed int, us long, partition int, offset long, up boolean"
_BLOCK = "feed int, part int, is_message boolean, us long, data binary"


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _blocks(rows: DataFrame, is_message: bool) -> DataFrame:
    """``rows`` in blocks of one feed and part, each with the time of its earliest row (0 if a row has none)."""

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.append_column("_row", pa.array(np.arange(table.num_rows)))
        groups = table.select(["feed", "part", "_row"]).group_by(["feed", "part"], use_threads=False).aggregate([("_row", "list")])
        table, found = table.drop_columns(["part", "_row"]), []
        for feed, part, places in zip(*(groups.column(c).to_pylist() for c in ("feed", "part")), groups.column("_row_list"), strict=True):
            for at in range(0, len(places.values), BLOCK_ROWS):
                some = table.take(places.values[at : at + BLOCK_ROWS])
                found.append((feed, part, is_message, pc.min(some["us"].fill_null(0)).as_py(), _packed(some)))
        kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=["feed", "part", "is_message", "us", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= PACKED_ROWS:
                yield from block(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from block(pa.Table.from_batches(held))

    return rows.mapInArrow(pack, _BLOCK)


def _rows(blocks: DataFrame, schema: str) -> DataFrame:
    """The rows in the blocks of column ``data``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                yield from _unpacked(data.as_buffer()).to_batches()

    return blocks.select("data").mapInArrow(unpack, schema)


class _Gate(StatefulProcessor):
    """Holds the readings of one part of a feed and the messages that may decide them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "us long, number long", "data binary")  # by the time of the earliest reading
        self.messages = handle.getValueState("messages", "data binary")
        self.first = handle.getValueState("first", "us long, number long")  # time of the earliest waiting reading, blocks so far

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first, number = self.first.get() if self.first.exists() else (None, 0)
        messages = []
        for pdf in rows:
            for is_message, us, data in zip(pdf["is_message"], pdf["us"].tolist(), pdf["data"], strict=True):
                if is_message:
                    messages.append(_unpacked(data))
                else:
                    self.waiting.updateValue((us, number), (data,))
                    first, number = us if first is None else min(first, us), number + 1
        if messages:
            self._keep(messages, first, timerValues)
        self._wake(first, number)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        _, number = self.first.get() if self.first.exists() else (None, 0)
        blocks = sorted(tuple(k) for k in self.waiting.keys())
        rest = [us for us, _ in blocks if us >= until]
        messages = self._known()
        times = messages["us"].to_numpy() if messages else np.empty(0, np.int64)
        up = np.append(messages["up"].to_numpy() if messages else [], False).astype(bool)  # the extra one is for readings without a message
        for place in blocks[: len(blocks) - len(rest)]:
            table = _unpacked(self.waiting.getValue(place)[0])
            self.waiting.removeKey(place)
            us = table["us"].fill_null(-1).to_numpy()
            later = table.filter(pa.array(us >= until))
            if len(later):
                rest.append(pc.min(later["us"]).as_py())
                self.waiting.updateValue((rest[-1], place[1]), (_packed(later),))
            ready, us = table.filter(pa.array(us < until)), us[us < until]
            if len(ready):
                last = np.searchsorted(times, us, "right") - 1
                status = pa.array(np.append(times, 0)[last], pa.int64(), mask=last < 0)
                ready = ready.append_column("status_us", status).append_column("up", pa.array(up[last]))
                yield ready.select(["seq", "id", "ts", "vc", "us", "feed", "status_us", "up"]).to_pandas(types_mapper=pd.ArrowDtype)
        if messages:
            self._keep([], min(rest, default=None), timerValues)
        self._wake(min(rest, default=None), number)

    def _wake(self, us: int | None, number: int) -> None:
        """Wait for the watermark to pass the earliest waiting reading."""
        self.first.update((us, number))
        if us is not None:
            at = us // 1000 + 1
            timers = list(self.handle.listTimers())
            if not timers or at < min(timers):
                self.handle.registerTimer(at)

    def _known(self) -> pa.Table | None:
        return _unpacked(self.messages.get()[0]) if self.messages.exists() else None

    def _keep(self, new: list[pa.Table], first: int | None, timerValues) -> None:
        """Store messages, without those that a later one replaces for every reading still to come."""
        before = self._known()
        known = pa.concat_tables([*([before] if before else []), *new])
        if new:
            known = known.sort_by([(c, "ascending") for c in ("us", "partition", "offset", "up")])
        until = timerValues.getCurrentWatermarkInMs() * 1000
        until = until if first is None else min(until, first)
        old = int(np.searchsorted(known["us"].to_numpy(), until, "right"))
        if new or old > 1:
            self.messages.update((_packed(known.slice(max(0, old - 1))),))

    def close(self) -> None:
        pass


def gated(readings: DataFrame, messages: DataFrame, lanes: int = 4, parts: int = 4) -> DataFrame:
    """Every reading of a stream with ``status_at``, the time of its feed's latest message, and whether it was ``up``.

    ``readings`` arrive in the order of ``pt``.  ``messages`` are those of
    :func:`tidemark.operators.gateways.status_messages`, each topic partition in order.
    """
    part = F.pmod("seq", F.lit(parts)).cast("int").alias("part")
    rows = _blocks(readings.withWatermark("pt", "0 seconds").select("feed", part, F.unix_micros("pt").alias("us"), "seq", "id", "ts", "vc"), False)
    # Lanes share one shuffle, so the topic is read once.  Filters on a watermark's own column stay above it, and so above the shuffle.
    shared = messages.repartition("partition", "offset")
    for lane in range(lanes):
        own = F.when(F.col("partition") % lanes == lane, F.coalesce("timestamp", F.timestamp_seconds(F.lit(0))))
        told = shared.withColumn("_lane_time", own).withWatermark("_lane_time", "0 seconds").where("_lane_time is not null")
        told = told.select(
            F.col("gateway").alias("feed"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.unix_micros("timestamp").alias("us"),
            "partition", "offset", (F.col("status") == "up").alias("up"),
        )
        rows = rows.unionByName(_blocks(told, True))
    out = rows.groupBy("feed", "part").transformWithStateInPandas(
        _Gate(), "seq long, id string, ts long, vc int, us long, feed int, status_us long, up boolean", "Append", "EventTime"
    )
    return _decided(out)


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select(
        "seq", "id", "ts", "vc", F.timestamp_micros("us").alias("pt"), "feed",
        F.timestamp_micros("status_us").alias("status_at"), F.when(F.col("up"), PASSED).otherwise(HELD).alias("kind"),
    )


def start_gate(readings: DataFrame, messages: DataFrame, run_dir: str, lanes: int = 4) -> StreamingQuery:
    """Write decided readings to a table split into those that passed and those held back."""
    writer = gated(readings, messages, lanes).writeStream.format("parquet").partitionBy("kind")
    spark = readings.sparkSession
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "32m")  # a row may be a whole block
    try:
        return writer.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start(f"{run_dir}/decided")
    finally:
        spark.conf.set(BATCH_BYTES, before)


def close_gate(spark: SparkSession, run_dir: str) -> None:
    """Decide the readings that wait in the state of a stopped query by the messages known so far, and write them."""
    state = lambda name, value: spark.read.format("statestore").option("stateVarName", name).load(f"{run_dir}/checkpoint").select(f"{value}.data")
    known = _rows(state("messages", "value"), _MESSAGE).groupBy("feed", F.col("us").alias("status_us")).agg(F.max_by("up", F.struct("partition", "offset")).alias("up"))
    known = known.withColumn("_us", F.col("status_us"))
    late = with_latest(_rows(state("waiting", "user_map_value"), _WAITING), known, "feed", "us", "_us", ["status_us", "up"])
    _decided(late).write.mode("errorifexists").parquet(f"{run_dir}/waiting/until={time.time_ns()}/attempt={uuid.uuid4().hex}")


def gate_output(spark: SparkSession, run_dir: str, kind: str) -> DataFrame:
    """The readings that ``passed`` or were ``held``, each once, with ``status_at``."""
    schema = "seq long, id string, ts long, vc int, pt timestamp, feed int, status_at timestamp, kind string"
    rows = spark.read.schema(schema).parquet(f"{run_dir}/decided")
    latest = sorted(committed_attempts(spark, f"{run_dir}/waiting/until=*"))[-1:]
    for path in latest:
        rows = rows.unionByName(spark.read.schema(schema).parquet(path))
    return rows.where(F.col("kind") == kind).drop("kind")
