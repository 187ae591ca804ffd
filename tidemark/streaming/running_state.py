"""Running aggregates, count windows and timers per sensor on a stream, with keyed state.

``transformWithStateInPandas`` keeps each sensor's state in the state store,
checkpointed with the query: a small row of count, sum, maximum and first
reading time for the running levels; the last ``size - 1`` levels for count
windows; a product, the top ``k``, the history list or the level-count map
for the running folds; and event-time timers.  Within a micro-batch a sensor's rows are sorted by ``seq`` and the
running values are computed with vectorised cumulative sums seeded from the
state, so every input row with a level gets one output row, as on tables.
A sensor's ``seq`` must not go back between micro-batches.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STATE = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("best", T.IntegerType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("best_seq", T.LongType()),
        T.StructField("best_ts", T.LongType()),
    ]
)

OUTPUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("sum_vc", T.LongType()),
        T.StructField("max_vc", T.IntegerType()),
        T.StructField("avg_vc", T.DoubleType()),
        T.StructField("best_seq", T.LongType()),
        T.StructField("best_ts", T.LongType()),
    ]
)


class RunningLevels(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["vc"].notna()].sort_values("seq")
        if pdf.empty:
            return
        n0, total0, best0, first0, bseq0, bts0 = (0, 0, None, None, None, None)
        if self.acc.exists():
            n0, total0, best0, first0, bseq0, bts0 = self.acc.get()
        vc = pdf["vc"].astype("int64").to_numpy()
        seqs = pdf["seq"].to_numpy()
        tss = pdf["ts"].to_numpy()
        sums = total0 + np.cumsum(vc)
        counts = n0 + np.arange(1, len(vc) + 1)
        maxes = np.maximum.accumulate(vc)
        if best0 is not None:
            maxes = np.maximum(maxes, best0)
        # the chosen row changes only where a level beats every earlier one
        before = np.concatenate([[best0 if best0 is not None else np.iinfo("int64").min], maxes[:-1]])
        rises = vc > before
        idx = np.where(rises, np.arange(len(vc)), -1)
        idx = np.maximum.accumulate(idx)
        best_seq = np.where(idx >= 0, seqs[np.maximum(idx, 0)], bseq0 if bseq0 is not None else 0)
        best_ts = np.where(idx >= 0, tss[np.maximum(idx, 0)], bts0 if bts0 is not None else 0)
        first_ts = first0 if first0 is not None else int(pdf["ts"].iloc[0])
        self.acc.update(
            (int(counts[-1]), int(sums[-1]), int(maxes[-1]), int(first_ts), int(best_seq[-1]), int(best_ts[-1]))
        )
        yield pd.DataFrame(
            {
                "seq": pdf["seq"].to_numpy(),
                "id": pdf["id"].to_numpy(),
                "ts": pdf["ts"].to_numpy(),
                "first_ts": np.full(len(vc), first_ts, dtype="int64"),
                "sum_vc": sums,
                "max_vc": maxes.astype("int32"),
                "avg_vc": sums / counts,
                "best_seq": best_seq.astype("int64"),
                "best_ts": best_ts.astype("int64"),
            }
        )

    def close(self) -> None:
        pass


def running_levels(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per reading with a level: running sum, maximum and mean of the sensor,
    the time of its first reading, and the earliest reading holding the
    maximum (``best_seq``, ``best_ts``), carried across micro-batches."""
    return readings.select("seq", key, "ts", "vc").groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningLevels(), outputStructType=OUTPUT, outputMode="Append", timeMode="None"
    )


COUNT_STATE = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("tail", T.ArrayType(T.IntegerType()))]
)

COUNT_OUTPUT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("row_count", T.IntegerType()),
        T.StructField("vcs", T.ArrayType(T.IntegerType())),
    ]
)


class CountWindows(StatefulProcessor):
    """Count windows over a sensor's levels: every ``slide`` rows, the last
    ``size`` rows (``slide == size`` gives tumbling blocks with the incomplete
    tail held back).  State is the row count and the last ``size - 1`` levels."""

    def __init__(self, size: int, slide: int):
        self.size = size
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("count_window", COUNT_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["vc"].notna()].sort_values("seq")
        n, tail = 0, []
        if self.acc.exists():
            n, tail = self.acc.get()
            tail = list(tail)
        out = []
        for v in pdf["vc"].astype("int64").tolist():
            n += 1
            tail.append(int(v))
            if len(tail) > self.size:
                tail.pop(0)
            if n % self.slide == 0 and (self.slide != self.size or len(tail) == self.size):
                out.append((key[0], n // self.slide, len(tail), list(tail)))
        keep = self.size - 1 if self.slide != self.size else (n % self.size)
        self.acc.update((n, tail[len(tail) - keep :] if keep else []))
        if out:
            yield pd.DataFrame(out, columns=["id", "window_no", "row_count", "vcs"])

    def close(self) -> None:
        pass


def count_windows(readings: DataFrame, size: int, slide: int | None = None, key: str = "id") -> DataFrame:
    """Stream form of :func:`tidemark.operators.running.count_windows`."""
    proc = CountWindows(size, slide or size)
    out = readings.select("seq", key, "vc").groupBy(key).transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=COUNT_OUTPUT, outputMode="Append", timeMode="None"
    )
    return out if slide else out.drop("row_count")


TIMER_OUTPUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("timer_at", T.TimestampType())])


class FixedTimer(StatefulProcessor):
    """Every row registers an event-time timer at the absolute time ``at_ms``
    for its key; equal registrations merge, so each key's timer fires once,
    when the watermark passes it."""

    def __init__(self, at_ms: int):
        self.at_ms = at_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.fired = handle.getValueState("fired", "fired boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        if not self.fired.exists() and self.at_ms not in list(self.handle.listTimers()):
            self.handle.registerTimer(self.at_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.fired.update((True,))
        at = pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms", tz="UTC")
        yield pd.DataFrame({"id": [key[0]], "timer_at": [at]})

    def close(self) -> None:
        pass


def event_timers(readings: DataFrame, at_ms: int, delay_s: int = 0, key: str = "id") -> DataFrame:
    """Stream form of :func:`tidemark.operators.timers.fired_timers` with keyed
    event-time timers.  Rows behind the watermark are dropped before the
    processor sees them, as Spark does for event-time state."""
    from pyspark.sql import functions as F

    stamped = readings.select(key, F.timestamp_seconds("ts").alias("et")).withWatermark("et", f"{delay_s} seconds")
    return stamped.groupBy(key).transformWithStateInPandas(
        statefulProcessor=FixedTimer(at_ms), outputStructType=TIMER_OUTPUT, outputMode="Append", timeMode="EventTime"
    )


FOLD_OUTPUTS = {
    "product": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()), T.StructField("product", T.DoubleType())]
    ),
    "top_k": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("top", T.ArrayType(T.IntegerType())),
        ]
    ),
    "history": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("history", T.ArrayType(T.IntegerType())),
        ]
    ),
    "histogram": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("vc", T.IntegerType()),
            T.StructField("count", T.LongType()),
        ]
    ),
}


class RunningFold(StatefulProcessor):
    """Running product, top-k, full history or level histogram per sensor.

    State: value state for the product (with a zero flag) and the top ``k``;
    list state for the history; map state (level to count) for the histogram.
    """

    def __init__(self, kind: str, k: int = 3):
        self.kind = kind
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        if self.kind == "product":
            self.state = handle.getValueState(
                "product", T.StructType([T.StructField("p", T.DoubleType()), T.StructField("zero", T.BooleanType())])
            )
        elif self.kind == "top_k":
            self.state = handle.getValueState("top", T.StructType([T.StructField("top", T.ArrayType(T.IntegerType()))]))
        elif self.kind == "history":
            self.state = handle.getListState("history", T.StructType([T.StructField("vc", T.IntegerType())]))
        else:
            self.state = handle.getMapState(
                "histogram",
                T.StructType([T.StructField("vc", T.IntegerType())]),
                T.StructType([T.StructField("count", T.LongType())]),
            )

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["vc"].notna()].sort_values("seq")
        if pdf.empty:
            return
        seqs = pdf["seq"].to_numpy()
        vals = [int(v) for v in pdf["vc"].tolist()]
        sensor = key[0]
        if self.kind == "product":
            p, zero = (1.0, False)
            if self.state.exists():
                p, zero = self.state.get()
            out = []
            for v in vals:
                zero = zero or v == 0
                p = p * float(v) if v != 0 else p
                out.append(0.0 if zero else p)
            self.state.update((p, zero))
            yield pd.DataFrame({"seq": seqs, "id": sensor, "product": out})
        elif self.kind == "top_k":
            top = list(self.state.get()[0]) if self.state.exists() else []
            heap = [int(x) for x in top]
            heapq.heapify(heap)
            out = []
            for v in vals:
                if len(heap) < self.k:
                    heapq.heappush(heap, v)
                elif v > heap[0]:
                    heapq.heapreplace(heap, v)
                out.append(sorted(heap, reverse=True))
            self.state.update((out[-1],))
            yield pd.DataFrame({"seq": seqs, "id": sensor, "top": out})
        elif self.kind == "history":
            earlier = [r[0] for r in self.state.get()] if self.state.exists() else []
            out = [earlier + vals[: i + 1] for i in range(len(vals))]
            self.state.appendList([(v,) for v in vals])
            yield pd.DataFrame({"seq": seqs, "id": sensor, "history": out})
        else:
            counts: dict[int, int] = {}
            if self.state.exists():
                for level, cnt in self.state.iterator():
                    counts[level[0]] = cnt[0]
            rows_out = []
            for s, v in zip(seqs.tolist(), vals):
                counts[v] = counts.get(v, 0) + 1
                rows_out.extend((s, sensor, level, cnt) for level, cnt in counts.items())
                self.state.updateValue((v,), (counts[v],))
            yield pd.DataFrame(rows_out, columns=["seq", "id", "vc", "count"])

    def close(self) -> None:
        pass


def running_fold(readings: DataFrame, kind: str, k: int = 3, key: str = "id") -> DataFrame:
    """Stream forms of the running product, top-k, history and histogram.

    ``kind`` is one of ``product``, ``top_k``, ``history``, ``histogram``; the
    output columns match the table operators in :mod:`tidemark.operators.running`.
    """
    return readings.select("seq", key, "vc").groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningFold(kind, k),
        outputStructType=FOLD_OUTPUTS[kind],
        outputMode="Append",
        timeMode="None",
    )
