"""Windows, sessions, joins and top-N on small tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import readings
from tidemark.operators import joins, lateness, topn, windows

# Made-up readings ``id,ts,level`` in arrival order.
LINES = "dam,1,9 dam,3,4 weir,4,2 dam,6,6 dam,8,1 weir,9,5 dam,11,8 dam,14,3 weir,15,7 lock,16,10"
TOP_LINES = "dam,1,6 dam,2,4 weir,4,6 dam,6,4 weir,8,9 dam,11,9 lock,12,6 dam,18,2 dam,3,6"


def _sec(t: dt.datetime) -> int:
    return int(t.timestamp())


def one_window(df):
    """All rows in one arrival window, as in the window-function samples."""
    return df.withColumn("pt", F.lit(dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc)))


def test_window_reduce_sum_and_first_ts(spark):
    out = windows.window_reduce(one_window(readings(spark, LINES)), "id", "pt", "20 seconds")
    assert sorted((r["id"], r["ts"], r["vc"]) for r in out.collect()) == [("dam", 1, 31), ("lock", 16, 10), ("weir", 4, 14)]


def test_window_sum_text_and_counts(spark):
    df = one_window(readings(spark, LINES))
    text = {r["id"]: r["result"] for r in windows.window_sum_text(df, "id", "pt", "20 seconds").collect()}
    assert text == {"dam": "31", "weir": "14", "lock": "10"}
    both = {r["id"]: (r["sum_vc"], r["row_count"]) for r in windows.window_sum_count(df, "id", "pt", "20 seconds").collect()}
    assert both == {"dam": (31, 6), "weir": (14, 3), "lock": (10, 1)}
    contents = {r["id"]: r["row_count"] for r in windows.window_contents(df, "id", "pt", "20 seconds").collect()}
    assert contents == {"dam": 6, "weir": 3, "lock": 1}


def test_tumbling_event_window_counts(spark):
    df = readings(spark, LINES).withColumn("et", F.timestamp_seconds("ts"))
    out = windows.window_counts(df, "id", "et", "10 seconds")
    got = sorted((r["id"], _sec(r["window_start"]), r["row_count"]) for r in out.collect())
    assert got == [("dam", 0, 4), ("dam", 10, 2), ("lock", 10, 1), ("weir", 0, 2), ("weir", 10, 1)]


def test_fixed_gap_sessions_touching_rows_merge(spark):
    df = readings(spark, "a,0,1 a,2,1 a,5,1").withColumn("pt", F.timestamp_seconds("ts"))
    out = windows.fixed_gap_sessions(df, "id", "pt", 2.0, [F.count("*").alias("row_count")])
    got = sorted((_sec(r["session_start"]), _sec(r["session_end"]), r["row_count"]) for r in out.collect())
    assert got == [(0, 4, 2), (5, 7, 1)]


def test_dynamic_gap_sessions_use_running_max_end(spark):
    df = spark.createDataFrame([("a", 0, 5000), ("a", 1, 1000), ("a", 4, 1000)], "id string, t long, gap_ms long")
    df = df.withColumn("pt", F.timestamp_seconds("t"))
    out = windows.dynamic_gap_sessions(df, "id", "pt", F.col("gap_ms") * 1000, [F.count("*").alias("row_count")])
    got = [(_sec(r["session_start"]), _sec(r["session_end"]), r["row_count"]) for r in out.collect()]
    assert got == [(0, 5, 3)]


def test_sessions_stitch_across_segments(spark, segmented):
    times = [0, 1, 2, 3, 10, 11, 12, 30, 31, 32, 33, 34, 35, 36, 50]
    df = spark.createDataFrame([("a", t) for t in times], "id string, t long").withColumn("pt", F.timestamp_seconds("t"))
    out = windows.fixed_gap_sessions(df, "id", "pt", 2.0, [F.count("*").alias("row_count")])
    got = sorted((_sec(r["session_start"]), r["row_count"]) for r in out.collect())
    assert got == [(0, 4), (10, 3), (30, 7), (50, 1)]


def test_window_join_pairs_in_same_window(spark):
    left = spark.createDataFrame([("dam", 2), ("dam", 7), ("weir", 4), ("lock", 9)], "key string, lts long")
    right = spark.createDataFrame(
        [("dam", 0, 1), ("dam", 4, 2), ("dam", 5, 3), ("weir", 5, 4), ("lock", 8, 5), ("gate", 1, 6)], "key string, rts long, v int"
    )
    out = joins.window_join(left, right, "key", "lts", "rts", 5)
    assert sorted((r["key"], r["lts"], r["rts"]) for r in out.collect()) == [
        ("dam", 2, 0),
        ("dam", 2, 4),
        ("dam", 7, 5),
        ("lock", 9, 8),
    ]


def test_interval_join_bounds_inclusive(spark):
    left = spark.createDataFrame([("a", t) for t in (1, 2, 3, 4)], "key string, lts long")
    right = spark.createDataFrame([("a", t, t) for t in range(1, 7)], "key string, rts long, v int")
    out = joins.interval_join(left, right, "key", "lts", "rts", -2, 1)
    got = {}
    for r in out.collect():
        got.setdefault(r["lts"], set()).add(r["rts"])
    assert got == {1: {1, 2}, 2: {1, 2, 3}, 3: {1, 2, 3, 4}, 4: {2, 3, 4, 5}}
    assert out.count() == 13


def test_history_join_pairs_all(spark):
    left = spark.createDataFrame([(7, "north"), (7, "south"), (8, "east"), (9, "west")], "key int, a string")
    right = spark.createDataFrame([(7, "calibrated", "ok"), (8, "cleaned", "ok"), (8, "moved", "late"), (5, "lost", "none")], "key int, b string, c string")
    out = joins.history_join(left, right, "key")
    assert out.count() == 4
    assert out.where("key = 8").count() == 2


def test_sliding_top_levels_leave_out_the_late_row(spark):
    out = topn.sliding_top_levels(readings(spark, TOP_LINES), 10, 5, 3, 2)
    got = sorted((_sec(r["window_start"]), r["rank"], r["vc"], r["count"]) for r in out.collect())
    assert got == [
        (-5, 1, 6, 2),
        (-5, 2, 4, 1),
        (0, 1, 4, 2),
        (0, 2, 6, 2),
        (5, 1, 9, 2),
        (5, 2, 4, 1),
        (10, 1, 2, 1),
        (10, 2, 6, 1),
        (15, 1, 2, 1),
    ]


def test_lateness_classes_edge_case(spark):
    df = readings(spark, "k,1,1 k,12,1 k,6,1 k,15,1 k,16,1 k,3,1").withColumn("pt", F.timestamp_seconds("ts"))
    audit = {r["ts"]: r["class"] for r in lateness.lateness_audit(df, 10, 2, 3).collect()}
    assert audit[1] == "on_time" and audit[6] == "refire" and audit[3] == "late"
    emissions, late = lateness.late_window_report(df, 10, 2, 3)
    first = sorted((_sec(r["window_start"]), r["revision"], r["row_count"]) for r in emissions.collect())
    assert (0, 0, 1) in first and (0, 1, 2) in first
    assert [r["ts"] for r in late.collect()] == [3]


def test_lateness_classes_partition_input(spark, segmented):
    import random

    rnd = random.Random(3)
    items = " ".join(f"k{rnd.randrange(3)},{rnd.randrange(200)},1" for _ in range(300))
    df = readings(spark, items)
    audit = lateness.lateness_audit(df, 10, 2, 3)
    classes = {r["class"]: r["n"] for r in audit.groupBy("class").agg(F.count("*").alias("n")).collect()}
    assert sum(classes.values()) == 300
    brute = []
    mx = None
    for r in df.orderBy("seq").collect():
        mx = r["ts"] if mx is None else max(mx, r["ts"])
        brute.append(mx)
    assert [r["max_ts"] for r in audit.orderBy("seq").collect()] == brute


def test_idle_feed_stops_holding_watermark(spark):
    rows = [(0, "a", 1, 1, 0), (1, "a", 2, 1, 1), (2, "a", 25, 1, 0), (3, "a", 3, 1, 0)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int, feed int")
    df = df.withColumn("pt", F.timestamp_seconds(F.col("seq") * 10))
    out = lateness.idle_input_windows(df, [0, 1], 10, 5)
    got = sorted((_sec(r["window_start"]), r["row_count"]) for r in out.collect())
    assert got == [(0, 2), (20, 1)]


@pytest.mark.parametrize("delays", [[0, 1, 2, 5, 30]])
def test_threshold_sweep_never_rises(spark, delays):
    df = readings(spark, "k,1,1 k,12,1 k,6,1 k,15,1 k,16,1 k,3,1")
    rows = sorted((r["delay_s"], r["late_rows"]) for r in lateness.lateness_threshold_sweep(df, delays, 10).collect())
    counts = [c for _, c in rows]
    assert counts == sorted(counts, reverse=True)


def test_apply_per_window(spark):
    import pandas as pd

    df = one_window(readings(spark, LINES))

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [pdf["id"].iloc[0]], "spread": [int(pdf["vc"].max() - pdf["vc"].min())]})

    out = windows.apply_per_window(df, "id", "pt", "20 seconds", spread, "id string, spread int")
    assert sorted(map(tuple, out.collect())) == [("dam", 8), ("lock", 0), ("weir", 5)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_segmented_match_plain(spark, seed):
    import random

    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(300):
        t += rnd.choice([0, 1, 1, 2, 3, 5, 9])
        rows.append((i, rnd.choice(["hot", "hot", "hot", "a", "b"]), t, rnd.choice([0, 500, 2500, 8000])))
    df = spark.createDataFrame(rows, "seq long, id string, t long, gap_ms long").withColumn("pt", F.timestamp_seconds("t"))

    def both():
        fixed = windows.fixed_gap_sessions(df, "id", "pt", 2.0, [F.count("*").alias("n"), F.sum("seq").alias("s")])
        dyn = windows.dynamic_gap_sessions(df, "id", "pt", F.col("gap_ms") * 1000, [F.count("*").alias("n")])
        return sorted(map(tuple, fixed.collect())), sorted(map(tuple, dyn.collect()))

    plain = both()
    spark.conf.set("tidemark.scan.shareFactor", "1000")
    spark.conf.set("tidemark.scan.buckets", "11")
    try:
        seg = both()
    finally:
        for k in ("shareFactor", "buckets"):
            spark.conf.unset(f"tidemark.scan.{k}")
    assert plain == seg


def test_sliding_top_levels_with_uneven_slide(spark):
    import random

    rnd = random.Random(5)
    items = " ".join(f"s,{t},{rnd.randrange(4)}" for t in sorted(rnd.randrange(60) for _ in range(80)))
    df = readings(spark, items)
    out = topn.sliding_top_levels(df, 10, 4, 1000, 2)
    got = sorted((_sec(r["window_start"]), r["rank"], r["vc"], r["count"]) for r in out.collect())
    counts = {}
    for r in df.collect():
        for start in range(r["ts"] - r["ts"] % 4 - 8, r["ts"] + 1, 4):
            if start <= r["ts"] < start + 10:
                counts.setdefault(start, {}).setdefault(r["vc"], 0)
                counts[start][r["vc"]] += 1
    expected = []
    for start, per in counts.items():
        ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        expected += [(start, i + 1, vc, c) for i, (vc, c) in enumerate(ranked)]
    assert got == sorted(expected)
