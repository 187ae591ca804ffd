"""Streams: checkpointed ingest across restarts, replay safety and state across micro-batches.

Landing folders are built by the tests from small rows; each file gets an
explicit modification time so the stream reads files in a known order.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators import words
from tidemark.sources.tables import READINGS_SCHEMA, READING_LINES_SCHEMA, TEXT_LINES_SCHEMA, TOPIC_RECORDS_SCHEMA, stream_folder
from tidemark.streaming import ingest, state_jobs
from tidemark.streaming.keyed_table import KeyedTable
from tidemark.streaming.runner import run_available


def land(spark, folder, rows, schema, order):
    """Write ``rows`` as one Parquet file in ``folder`` with modification time ``order``."""
    tmp = os.path.join(folder, f"_tmp-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    final = os.path.join(folder, f"file-{order:04d}.parquet")
    os.rename(os.path.join(tmp, part), final)
    os.utime(final, (1_700_000_000 + order, 1_700_000_000 + order))
    return final


@pytest.fixture
def workdir(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path


def test_landed_ingest_resumes_without_loss_or_repeats(spark, workdir):
    import datetime as dt

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up landed lines, some deliberately malformed
    batches = [
        [("f1", 1, at, "s1,1,1"), ("f1", 2, at, "bad"), ("f1", 3, at, "s2,2,2")],
        [("f2", 1, at, "s1,3,x"), ("f2", 2, at, "s3,4,4")],
        [("f1", 1, at, "s1,1,1"), ("f1", 2, at, "bad")],
    ]
    landing, out, ck = str(workdir / "landing"), str(workdir / "out"), str(workdir / "ck")
    land(spark, landing, batches[0], READING_LINES_SCHEMA, 1)

    def lines():
        return stream_folder(spark, landing, READING_LINES_SCHEMA, 1)

    run_available(ingest.ingest_landed_lines(lines(), out, ck))
    land(spark, landing, batches[1], READING_LINES_SCHEMA, 2)
    land(spark, landing, batches[2], READING_LINES_SCHEMA, 3)
    run_available(ingest.ingest_landed_lines(lines(), out, ck))
    run_available(ingest.ingest_landed_lines(lines(), out, ck))
    acc = ingest.accepted(spark, out, ["file", "line_no", "id", "ts", "vc"]).collect()
    rej = ingest.rejected(spark, out, ["file", "line_no", "value", "reason"]).collect()
    assert len(acc) + len(rej) == 7
    assert sorted((r["file"], r["line_no"]) for r in acc) == [("f1", 1), ("f1", 1), ("f1", 3), ("f2", 2)]
    assert sorted(r["reason"] for r in rej) == ["bad_vc", "too_few_fields", "too_few_fields"]


def test_topic_ingest_restart_keeps_offsets_unique(spark, workdir):
    import datetime as dt

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    # made-up topic records; one payload holds an invalid UTF-8 byte on purpose
    def rec(p, o, v):
        return ("sensor-levels", p, o, at, bytearray(b"k"), bytearray(v))

    other = ("gateway-status", 0, 0, at, None, bytearray(b"gw01 up"))
    landing, out, ck = str(workdir / "landing"), str(workdir / "out"), str(workdir / "ck")
    land(spark, landing, [rec(0, 0, b"s1,1,1"), rec(0, 1, b"s1,\xff2,1"), other], TOPIC_RECORDS_SCHEMA, 1)

    def stream():
        return stream_folder(spark, landing, TOPIC_RECORDS_SCHEMA, 1)

    run_available(ingest.ingest_topic(stream(), "sensor-levels", out, ck))
    land(spark, landing, [rec(1, 0, b"s2,5,5"), rec(0, 2, b"s1,1,1")], TOPIC_RECORDS_SCHEMA, 2)
    run_available(ingest.ingest_topic(stream(), "sensor-levels", out, ck))
    got = ingest.accepted(spark, out, ["partition", "offset", "key", "value"]).collect()
    assert sorted((r["partition"], r["offset"]) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert {r["value"] for r in got} == {"s1,1,1", "s1,�2,1", "s2,5,5"}


def _readings_batches(spark):
    rows = [
        (1, "a", 1, 5),
        (2, "b", 1, None),
        (3, "a", 2, 30),
        (4, "a", 3, 31),
        (5, "b", 2, 7),
        (6, "a", 4, 10),
        (7, "c", 5, 50),
        (8, "b", 6, 40),
    ]
    import datetime as dt

    full = [(s, i, t, v, dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=dt.timezone.utc), 0) for s, i, t, v in rows]
    return [full[:3], full[3:6], full[6:]]


def test_sensor_state_upsert_across_batches_and_replay(spark, workdir):
    landing, state, ck = str(workdir / "landing"), str(workdir / "state"), str(workdir / "ck")
    parts = _readings_batches(spark)
    for i, p in enumerate(parts):
        land(spark, landing, p, READINGS_SCHEMA, i + 1)
    run_available(state_jobs.upsert_sensor_state(stream_folder(spark, landing, READINGS_SCHEMA, 1), state, ck))
    got = {r["id"]: tuple(r) for r in state_jobs.sensor_state(spark, state).collect()}
    all_rows = spark.createDataFrame([r for p in parts for r in p], READINGS_SCHEMA)
    expected = {r["id"]: tuple(r) for r in state_jobs.sensor_changes(all_rows).collect()}
    assert got == expected
    table = KeyedTable(spark, state, ["id"], state_jobs.SENSOR_STATE_COLUMNS)
    before = sorted(map(tuple, table.current().collect()))
    replay = state_jobs.sensor_changes(spark.createDataFrame(parts[0], READINGS_SCHEMA))
    assert table.apply(replay, 0) is False
    assert sorted(map(tuple, table.current().collect())) == before


def test_word_counts_carry_across_batches(spark, workdir):
    landing, out, st, ck = (str(workdir / n) for n in ("landing", "out", "state", "ck"))
    rows = [("n1", 1, "a b a"), ("n1", 2, ""), ("n2", 1, " b  a "), ("n3", 1, "a"), ("n3", 2, "   ")]
    for i, chunk in enumerate([rows[:2], rows[2:3], rows[3:]]):
        land(spark, landing, chunk, TEXT_LINES_SCHEMA, i + 1)
    run_available(state_jobs.count_words_stream(stream_folder(spark, landing, TEXT_LINES_SCHEMA, 1), out, st, ck))
    got = sorted(map(tuple, spark.read.parquet(out).select(*state_jobs.WORD_OUT).collect()))
    expected = sorted(map(tuple, words.running_word_counts(spark.createDataFrame(rows, TEXT_LINES_SCHEMA)).collect()))
    assert got == expected
    assert max(r[4] for r in got if r[3] == "a") == 4


def test_stream_stream_join_emits_each_pair_once(spark, workdir):
    import datetime as dt

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    left_dir, right_dir = workdir / "l", workdir / "r"
    left_dir.mkdir()
    right_dir.mkdir()
    ls, rs = "key int, a string", "key int, b string"
    land(spark, str(left_dir), [(1, "a1"), (2, "a2")], ls, 1)
    land(spark, str(right_dir), [(1, "b1")], rs, 1)

    def run():
        left = spark.readStream.schema(ls).parquet(str(left_dir))
        right = spark.readStream.schema(rs).parquet(str(right_dir))
        q = (
            left.join(right, "key")
            .writeStream.format("parquet")
            .option("checkpointLocation", str(workdir / "ck"))
            .trigger(availableNow=True)
            .start(str(workdir / "out"))
        )
        run_available(q)

    run()
    land(spark, str(left_dir), [(1, "a3")], ls, 2)
    land(spark, str(right_dir), [(2, "b2"), (1, "b3")], rs, 2)
    run()
    got = sorted(map(tuple, spark.read.parquet(str(workdir / "out")).select("key", "a", "b").collect()))
    assert got == [(1, "a1", "b1"), (1, "a1", "b3"), (1, "a3", "b1"), (1, "a3", "b3"), (2, "a2", "b2")]
    assert at is not None


def test_late_window_report_stream_matches_table(spark, workdir):
    import datetime as dt
    import random

    from tidemark.operators import lateness
    from tidemark.streaming import late_report

    rnd = random.Random(11)
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, t = [], 100
    for seq in range(240):
        t += rnd.choice([0, 1, 1, 2])
        ts = t - rnd.choice([0, 0, 0, 1, 3, 6, 9, 20])
        rows.append((seq, f"k{rnd.randrange(3)}", ts, rnd.choice([1, 2, None]), at, 0))
    landing, out, st, ck = (str(workdir / n) for n in ("landing", "out", "state", "ck"))

    def stream():
        return stream_folder(spark, landing, READINGS_SCHEMA, 1)

    # two files, stop, two more files, restart on the same checkpoint
    for i in range(2):
        land(spark, landing, rows[i * 60 : (i + 1) * 60], READINGS_SCHEMA, i + 1)
    run_available(late_report.start(stream(), out, st, ck))
    for i in range(2, 4):
        land(spark, landing, rows[i * 60 : (i + 1) * 60], READINGS_SCHEMA, i + 1)
    run_available(late_report.start(stream(), out, st, ck))
    late_report.flush(spark, out, st)
    got = sorted(map(tuple, late_report.emissions(spark, out).collect()))
    table = spark.createDataFrame(rows, READINGS_SCHEMA)
    emissions, late = lateness.late_window_report(table, 10, 2, 3)
    assert got == sorted(map(tuple, emissions.collect()))
    got_late = sorted(r["seq"] for r in late_report.late_rows(spark, out, ["seq"]).collect())
    assert got_late == sorted(r["seq"] for r in late.collect())
    assert len(got_late) > 0


def test_stream_joins_match_table_joins(spark, workdir):
    from tidemark.operators import joins as tjoins
    from tidemark.streaming import joins as sjoins

    ls, rs = "id string, lseq long, lts long", "id string, rseq long, rts long"
    left_rows = [("a", i, t) for i, t in enumerate([1, 2, 3, 4, 7, 11, 15])]
    right_rows = [("a", i, t) for i, t in enumerate([1, 2, 5, 6, 9, 12, 14])] + [("b", 99, 3)]
    ld, rd = workdir / "l", workdir / "r"
    ld.mkdir()
    rd.mkdir()
    land(spark, str(ld), left_rows[:4], ls, 1)
    land(spark, str(rd), right_rows[:3], rs, 1)
    land(spark, str(ld), left_rows[4:], ls, 2)
    land(spark, str(rd), right_rows[3:], rs, 2)

    def run(make, name):
        left = spark.readStream.schema(ls).option("maxFilesPerTrigger", "1").parquet(str(ld))
        right = spark.readStream.schema(rs).option("maxFilesPerTrigger", "1").parquet(str(rd))
        q = (
            make(left, right)
            .select("lseq", "rseq")
            .writeStream.format("parquet")
            .option("checkpointLocation", str(workdir / f"ck-{name}"))
            .trigger(availableNow=True)
            .start(str(workdir / f"out-{name}"))
        )
        run_available(q)
        return sorted(map(tuple, spark.read.parquet(str(workdir / f"out-{name}")).collect()))

    lt, rt = spark.createDataFrame(left_rows, ls), spark.createDataFrame(right_rows, rs)
    got_w = run(lambda l, r: sjoins.window_join(l, r, "id", "lts", "rts", 5, 30), "w")
    exp_w = sorted(map(tuple, tjoins.window_join(lt, rt, "id", "lts", "rts", 5).select("lseq", "rseq").collect()))
    assert got_w == exp_w and got_w
    got_i = run(lambda l, r: sjoins.interval_join(l, r, "id", "lts", "rts", -2, 1, 30), "i")
    exp_i = sorted(map(tuple, tjoins.interval_join(lt, rt, "id", "lts", "rts", -2, 1).select("lseq", "rseq").collect()))
    assert got_i == exp_i and got_i


def test_keyed_table_snapshots_keep_current_rows(spark, workdir):
    table = KeyedTable(spark, str(workdir / "kt"), ["k"], ["k", "v", "done"], compact_every=2, retire=F.col("done"))
    schema = "k string, v int, done boolean"
    updates = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False)],
        [("b", 2, True), ("c", 1, False)],
        [("c", 2, False)],
        [("a", 3, False)],
    ]
    for i, rows in enumerate(updates):
        assert table.apply(spark.createDataFrame(rows, schema), i)
    assert not table.apply(spark.createDataFrame(updates[0], schema), 0)
    got = sorted(map(tuple, table.current().collect()))
    # b was retired by the snapshot at batch 2 (finished rows leave the state)
    assert got == [("a", 3, False), ("c", 2, False)]
    assert table._latest_snapshot()[0] == 4


def test_lateness_audit_stream_continues_clock(spark, workdir):
    import datetime as dt

    from tidemark.operators import lateness
    from tidemark.streaming import late_report

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ts = [1, 12, 6, 15, 16, 3, 30, 22, 41, 29]
    rows = [(i, "k", t, 1, at, 0) for i, t in enumerate(ts)]
    landing, out, st, ck = (str(workdir / n) for n in ("landing", "out", "state", "ck"))
    for i, chunk in enumerate([rows[:3], rows[3:7], rows[7:]]):
        land(spark, landing, chunk, READINGS_SCHEMA, i + 1)
    run_available(late_report.start_audit(stream_folder(spark, landing, READINGS_SCHEMA, 1), out, st, ck))
    got = sorted(map(tuple, spark.read.parquet(out).select(*late_report.AUDIT).collect()))
    expected = sorted(map(tuple, lateness.lateness_audit(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()))
    assert got == expected


def test_late_window_report_replay_after_partial_batch(spark, workdir, monkeypatch):
    import datetime as dt

    from tidemark.streaming import late_report
    from tidemark.streaming.keyed_table import KeyedTable as Table

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ts = [1, 12, 6, 15, 16, 3, 30, 22, 41, 29, 33, 50]
    rows = [(i, "k", t, 1, at, 0) for i, t in enumerate(ts)]
    first, second = spark.createDataFrame(rows[:6], READINGS_SCHEMA), spark.createDataFrame(rows[6:], READINGS_SCHEMA)

    def run_clean(root):
        late_report.process_batch(first, 0, f"{root}/out", f"{root}/state")
        late_report.process_batch(second, 1, f"{root}/out", f"{root}/state")
        late_report.flush(spark, f"{root}/out", f"{root}/state")
        return sorted(map(tuple, late_report.emissions(spark, f"{root}/out").collect()))

    clean = run_clean(str(workdir / "clean"))
    root = str(workdir / "crash")
    late_report.process_batch(first, 0, f"{root}/out", f"{root}/state")
    real_apply = Table.apply

    def failing_apply(self, rows, batch_id):
        if self.root.endswith("clock") and batch_id == 1:
            raise RuntimeError("simulated driver loss before the clock commit")
        return real_apply(self, rows, batch_id)

    monkeypatch.setattr(Table, "apply", failing_apply)
    with pytest.raises(RuntimeError):
        late_report.process_batch(second, 1, f"{root}/out", f"{root}/state")
    monkeypatch.setattr(Table, "apply", real_apply)
    late_report.process_batch(second, 1, f"{root}/out", f"{root}/state")
    late_report.process_batch(second, 1, f"{root}/out", f"{root}/state")
    late_report.flush(spark, f"{root}/out", f"{root}/state")
    assert sorted(map(tuple, late_report.emissions(spark, f"{root}/out").collect())) == clean


def test_late_window_report_writes_classes_side_by_side(spark, workdir, monkeypatch):
    """Otherwise each task sorts all its readings by class, only to write them."""
    import datetime as dt

    from pyspark.sql import DataFrameWriter

    from tidemark.streaming import late_report

    setting, partition_by, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.partitionBy, {}

    def recorded(writer, *cols):
        seen[cols] = int(spark.conf.get(setting))
        return partition_by(writer, *cols)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", recorded)
    before, at = spark.conf.get(setting), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, "k", ts, None if i else 1, at, 0) for i, ts in enumerate([1, 12, 6, 15, 3])]
    late_report.process_batch(spark.createDataFrame(rows, READINGS_SCHEMA), 0, str(workdir / "out"), str(workdir / "state"))
    assert seen[("_class",)] >= 3 and spark.conf.get(setting) == before
    assert [r["seq"] for r in late_report.late_rows(spark, str(workdir / "out"), ["seq"]).collect()] == [4]


def test_event_timers_fire_once_per_key(spark, workdir):
    import datetime as dt

    from tidemark.streaming.running_state import event_timers

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, k, t, 1, at, 0) for i, (k, t) in enumerate([("s1", 1), ("s1", 2), ("s1", 3), ("s2", 2), ("s1", 4), ("s3", 3), ("s3", 9)])]
    landing = str(workdir / "landing")
    land(spark, landing, rows[:4], READINGS_SCHEMA, 1)
    land(spark, landing, rows[4:], READINGS_SCHEMA, 2)
    land(spark, landing, [(99, "s4", 100, 1, at, 0)], READINGS_SCHEMA, 3)
    q = (
        event_timers(stream_folder(spark, landing, READINGS_SCHEMA, 1), 5000)
        .writeStream.format("memory")
        .queryName("fired_timers")
        .outputMode("append")
        .option("checkpointLocation", str(workdir / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    got = sorted((r["id"], int(r["timer_at"].timestamp())) for r in spark.table("fired_timers").collect())
    assert [g for g in got if g[0] != "s4"] == [("s1", 5), ("s2", 5), ("s3", 5)]
