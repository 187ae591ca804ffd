"""Text-file lines, generated rows and stream forms of windows."""

import os

from tidemark.sources.tables import READINGS_SCHEMA
from tidemark.sources.text_files import read_text_lines
from tidemark.streaming import windows as swin
from tidemark.streaming.runner import run_available


def test_read_text_lines_keeps_lines_exactly(spark, tmp_path):
    folder = tmp_path / "notes"
    folder.mkdir()
    (folder / "a.txt").write_bytes("first\n\n  spaced \t\nlast\r\n".encode())
    (folder / "b.txt").write_bytes("café é\nno newline".encode())
    (folder / "c.txt").write_bytes(b"")
    (folder / "d.txt").write_bytes(b"x\n\n")
    got = sorted((os.path.basename(r["file"]), r["line_no"], r["value"]) for r in read_text_lines(spark, str(folder)).collect())
    assert got == [
        ("a.txt", 1, "first"),
        ("a.txt", 2, ""),
        ("a.txt", 3, "  spaced \t"),
        ("a.txt", 4, "last\r"),
        ("b.txt", 1, "café é"),
        ("b.txt", 2, "no newline"),
        ("d.txt", 1, "x"),
        ("d.txt", 2, ""),
    ]


def _land(spark, folder, rows, order):
    import uuid

    tmp = os.path.join(folder, f"_t{uuid.uuid4().hex}")
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    dst = os.path.join(folder, f"f{order}.parquet")
    os.rename(os.path.join(tmp, part), dst)
    os.utime(dst, (1_700_000_000 + order, 1_700_000_000 + order))


def _rows(items):
    import datetime as dt

    out = []
    for seq, (rid, ts, vc) in enumerate(items):
        out.append((seq, rid, ts, vc, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 0))
    return out


def test_stream_windows_close_with_watermark(spark, tmp_path):
    land = tmp_path / "in"
    land.mkdir()
    _land(spark, str(land), _rows([("a", 1, 1), ("a", 2, 1), ("b", 9, 2)]), 1)
    _land(spark, str(land), _rows([("a", 12, 1), ("a", 3, 1)]), 2)
    _land(spark, str(land), _rows([("a", 40, 1)]), 3)
    stream = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(land))
    q = (
        swin.event_window_counts(stream, 10, 2)
        .writeStream.format("memory")
        .queryName("closed_windows")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    got = sorted((r["id"], int(r["window_start"].timestamp()), r["row_count"]) for r in spark.table("closed_windows").collect())
    # [10, 20) closes only when the watermark passes 20, which the row at 40 does in a later batch
    assert ("a", 0, 3) in got and ("b", 0, 1) in got
    assert all(w != 40 for _, w, _ in got)


def test_stream_top_levels_chain(spark, tmp_path):
    land = tmp_path / "in"
    land.mkdir()
    _land(spark, str(land), _rows([("s", 1, 1), ("s", 2, 2), ("s", 3, 2), ("s", 4, 3)]), 1)
    _land(spark, str(land), _rows([("s", 100, 9)]), 2)
    _land(spark, str(land), _rows([("s", 200, 9)]), 3)
    stream = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(land))
    q = (
        swin.sliding_top_levels(stream, 10, 5, 3, 2)
        .writeStream.format("memory")
        .queryName("stream_top")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    got = sorted((int(r["window_start"].timestamp()), r["rank"], r["vc"], r["count"]) for r in spark.table("stream_top").collect())
    assert (0, 1, 2, 2) in got and (0, 2, 1, 1) in got
    assert (-5, 1, 2, 2) in got


def test_landed_text_files_ingest_across_restarts(spark, tmp_path):
    from tidemark.sources.text_files import landed_text_stream
    from tidemark.streaming import ingest

    land = tmp_path / "inbox"
    land.mkdir()
    # made-up landed files; some lines are deliberately malformed
    (land / "a.txt").write_bytes("\ufeffs1,1,1\ns1,x,2\ns2,3,3\r\n".encode())
    os.utime(land / "a.txt", (1_700_000_001, 1_700_000_001))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_available(ingest.ingest_landed_lines(landed_text_stream(spark, str(land)), out, ck))
    (land / "b.txt").write_bytes(b"s3,4,4\n\ns4,5,5,extra\n")
    os.utime(land / "b.txt", (1_700_000_002, 1_700_000_002))
    run_available(ingest.ingest_landed_lines(landed_text_stream(spark, str(land)), out, ck))
    acc = sorted(
        (os.path.basename(r["file"]), r["line_no"], r["id"], r["ts"], r["vc"])
        for r in ingest.accepted(spark, out, ["file", "line_no", "id", "ts", "vc"]).collect()
    )
    rej = sorted(
        (os.path.basename(r["file"]), r["line_no"], r["reason"])
        for r in ingest.rejected(spark, out, ["file", "line_no", "reason"]).collect()
    )
    assert acc == [("a.txt", 1, "s1", 1, 1), ("b.txt", 1, "s3", 4, 4), ("b.txt", 3, "s4", 5, 5)]
    assert rej == [("a.txt", 2, "bad_ts"), ("a.txt", 3, "bad_vc"), ("b.txt", 2, "too_few_fields")]


def test_silent_feed_does_not_stall_windows_under_max_policy(spark, tmp_path):
    busy, quiet = tmp_path / "busy", tmp_path / "quiet"
    busy.mkdir()
    quiet.mkdir()
    _land(spark, str(busy), _rows([("a", 1, 1)]), 1)
    _land(spark, str(quiet), _rows([("a", 2, 1)]), 1)
    _land(spark, str(busy), _rows([("a", 25, 1)]), 2)
    _land(spark, str(busy), _rows([("a", 26, 1)]), 3)

    def run(policy, name):
        spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", policy)
        feeds = [
            spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(d))
            for d in (busy, quiet)
        ]
        q = (
            swin.multi_feed_window_counts(feeds, 10, 0)
            .writeStream.format("memory")
            .queryName(name)
            .outputMode("append")
            .option("checkpointLocation", str(tmp_path / f"ck-{name}"))
            .trigger(availableNow=True)
            .start()
        )
        run_available(q)
        return sorted((int(r["window_start"].timestamp()), r["row_count"]) for r in spark.table(name).collect())

    try:
        assert run("max", "feeds_max") == [(0, 2)]
        assert run("min", "feeds_min") == []
    finally:
        spark.conf.unset("spark.sql.streaming.multipleWatermarkPolicy")


def test_stream_sessions_with_row_gaps(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    land = tmp_path / "in"
    land.mkdir()
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def rows(items):
        return [(i, "a", g, 1, base + dt.timedelta(seconds=t), 0) for i, (t, g) in items]

    # ts holds each row's gap in milliseconds, as the dynamic sessions use it
    _land(spark, str(land), rows([(0, (0, 5000)), (1, (1, 1000)), (2, (4, 1000))]), 1)
    _land(spark, str(land), rows([(3, (100, 1000))]), 2)
    _land(spark, str(land), rows([(4, (200, 1000))]), 3)
    stream = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(land))
    gap = F.expr("make_interval(0, 0, 0, 0, 0, 0, ts / 1000)")
    q = (
        swin.arrival_sessions(stream, gap)
        .writeStream.format("memory")
        .queryName("row_gap_sessions")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    got = sorted((r["session_start"], r["session_end"], r["row_count"]) for r in spark.table("row_gap_sessions").collect())
    naive = base.replace(tzinfo=None)
    assert got[0] == (naive, naive + dt.timedelta(seconds=5), 3)


def test_table_operators_run_on_streams(spark, tmp_path):
    from tidemark.operators import windows, words
    from tidemark.sources.tables import TEXT_LINES_SCHEMA

    notes = tmp_path / "notes"
    notes.mkdir()
    spark.createDataFrame([("n", 1, "a b a"), ("n", 2, " b ")], TEXT_LINES_SCHEMA).write.parquet(str(notes / "p1"))
    lines = spark.readStream.schema(TEXT_LINES_SCHEMA).parquet(str(notes / "p1"))
    q = words.word_counts(lines).writeStream.format("memory").queryName("stream_words").outputMode("complete")
    run_available(q.trigger(availableNow=True).start())
    assert sorted(map(tuple, spark.table("stream_words").collect())) == [("", 1), ("a", 2), ("b", 2)]

    land = tmp_path / "in"
    land.mkdir()
    _land(spark, str(land), _rows([("a", 1, 1), ("a", 2, 1), ("b", 3, 1)]), 1)
    stream = spark.readStream.schema(READINGS_SCHEMA).parquet(str(land))
    counts = windows.window_counts(stream, "id", "pt", "10 seconds", "2 seconds")
    q = counts.writeStream.format("memory").queryName("stream_arrival").outputMode("update")
    run_available(q.trigger(availableNow=True).start())
    got = {(r["id"], r["row_count"]) for r in spark.table("stream_arrival").collect()}
    assert got == {("a", 2), ("b", 1)}
