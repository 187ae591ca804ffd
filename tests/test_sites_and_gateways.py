"""As-of, interval and run operators against plain Python on made-up rows, with keys cut into segments."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators.asof import with_latest
from tidemark.operators.gateways import status_messages, status_periods
from tidemark.operators.intervals import interval_extremes, interval_totals
from tidemark.operators.runs import number_runs, waves
from tidemark.operators.sites import inspection_followups, site_daily_levels, storm_response
from tidemark.plans import stream_jobs
from tidemark.sources.tables import READINGS_SCHEMA, TOPIC_RECORDS_SCHEMA, stream_table
from tidemark.streaming import gating
from tidemark.streaming.runner import run_available

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds):
    return DAY + timedelta(seconds=seconds)


def epoch(seconds):
    return int(DAY.timestamp()) + seconds


@pytest.fixture(scope="module")
def points():
    """Rows ``(id, t, v)`` of a busy key, a quiet one and none, with ties and repeats."""
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(-50, 900), rng.randrange(6)) for _ in range(400)]
    return rows + rows[:20]


def test_latest_row_before_each_row(spark, segmented, points):
    rng = random.Random(6)
    right = [(rng.choice(["a", "b", "c", None]), rng.randrange(900), rng.choice("xyz")) for _ in range(40)]
    right += [("a", 500, "z"), ("a", 500, "x")]
    left = spark.createDataFrame(points, "id string, t long, v int")
    found = with_latest(left, spark.createDataFrame(right, "id string, since long, name string"), "id", "t", "since", ["name"])

    def latest(key, t):
        seen = [r for r in right if key is not None and r[0] == key and r[1] <= t]
        last = max((r[1] for r in seen), default=None)
        return min((r[2] for r in seen if r[1] == last), default=None)

    assert sorted(map(tuple, found.collect()), key=str) == sorted([(k, t, v, latest(k, t)) for k, t, v in points], key=str)


def test_interval_aggregates_match_single_rows(spark, points):
    rng = random.Random(7)
    spans = {(rng.choice(["a", "b", "c", None]), low := rng.randrange(-60, 900), low + rng.choice([0, 1, 7, 64, 300, 1000])) for _ in range(80)}
    rows = spark.createDataFrame(points, "id string, t long, v int")
    intervals = spark.createDataFrame([*spans, ("a", 880, None)], "id string, low long, high long")
    inside = lambda k, low, high: [(t, v) for key, t, v in points if k is not None and key == k and low <= t and (high is None or t < high)]

    found = interval_totals(rows, intervals, "id", "t", "low", "high", {"n": F.lit(1), "total": F.col("v")}, 100)
    want = {(k, a, z, len(inside(k, a, z)), sum(v for _, v in inside(k, a, z))) for k, a, z in [*spans, ("a", 880, None)]}
    assert {tuple(r) for r in found.collect()} == want

    found = interval_extremes(rows, intervals.where("high is not null"), "id", "t", "v", "low", "high", fan=4, levels=3)
    want = set()
    for k, a, z in spans:
        some = inside(k, a, z + 1)
        want.add((k, a, z, min(some, default=None), min(some, key=lambda r: (-r[1], r[0]), default=None)))
    assert {(r.id, r.low, r.high, r.first and tuple(r.first), r.peak and tuple(r.peak)) for r in found.collect()} == want


def test_runs_go_on_across_segments(spark, segmented):
    values = "aabbbbabccccccccccccccaab" * 4
    rows = spark.createDataFrame([(k, i, v) for k in "xy" for i, v in enumerate(values)], "id string, t long, v string")
    want, number = [], 0
    for i, v in enumerate(values):
        number += not i or values[i - 1] != v
        want.append((i, number))
    for key in "xy":
        found = number_runs(rows, "id", ["t"], "v").where(F.col("id") == key)
        assert [(r.t, r.run) for r in found.orderBy("t").collect()] == want


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([1, 3, 5, 5, 5, 4, 2, 2, 3, 3, 1], [(0, 1, 2, 5, 4, 6, 2), (7, 2, 8, 3, 9, 10, 1)]),
        ([1, 3, 2, 2, 1, 5, 5], []),  # no plateau on top, no rise before it, no fall after it
        ([4], []),
        ([2, 2, 3, 3, 4, 4, 1], [(3, 3, 4, 4, 5, 6, 1)]),
    ],
)
def test_waves_rise_hold_and_fall(spark, segmented, levels, expected):
    rows = [("s", t, v) for t, v in enumerate(levels)] + [("s", 0, 0), ("other", 5, 9)]
    found = waves(spark.createDataFrame(rows[::-1], "id string, ts long, vc int"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == expected


def test_waves_of_many_sensors_are_grouped_without_sorting(spark, capsys):
    levels = [1, 3, 3, 2]
    rows = spark.createDataFrame([(f"s{k}", t, v) for k in range(200) for t, v in enumerate(levels)], "id string, ts long, vc int")
    found = waves(rows)
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 1, 1, 3, 2, 3, 2)} and found.count() == 200
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_levels_belong_to_the_site_of_their_time(spark):
    readings = [("s1", epoch(10), 4), ("s1", epoch(10), 4), ("s1", epoch(20), 8), ("s2", epoch(30), 6), ("s1", epoch(5), 1), ("s2", epoch(31), 32767)]
    readings = spark.createDataFrame(readings, "id string, ts long, vc int").withColumn("feed", F.lit(1))
    stood = [("s1", "Old Mill ", at(10)), ("s1", "weir", at(20)), ("s1", "Lock", at(20)), ("s2", "OLD MILL", at(0))]
    found = site_daily_levels(readings, spark.createDataFrame(stood, "sensor_id string, site string, registered_at timestamp"))
    assert {(r.site, r.readings, r.sensors, r.min_vc, r.max_vc, r.avg_vc) for r in found.collect()} == {
        (None, 1, 1, 1, 1, 1.0),
        ("old mill", 2, 2, 4, 6, 5.0),
        ("lock", 1, 1, 8, 8, 8.0),
    }


def test_levels_around_a_fault(spark):
    checks = [(1, 7, "\tFault\n", at(86_400)), (2, 7, "ok", at(0)), (3, None, "fault", at(0)), (4, -1, "FAULT", at(0))]
    checks = spark.createDataFrame(checks, "inspection_id long, sensor_no long, outcome string, inspected_at timestamp")
    readings = [(0, 10), (86_399, 20), (86_400, 5), (172_799, None), (172_799, 32767), (172_800, 99), (-1, 99)]
    readings = spark.createDataFrame([("ws000000007", epoch(t), v) for t, v in readings], "id string, ts long, vc int")
    found = sorted(tuple(r)[:1] + tuple(r)[3:] for r in inspection_followups(checks, readings).collect())
    assert found == [(1, 2, 2, 15.0, 3, 1, 5.0), (3, 0, 0, None, 0, 0, None), (4, 0, 0, None, 0, 0, None)]


def test_storms_and_the_water_after_them(spark):
    rain = [(0, 2), (10, 3), (10, 3), (5, 999), (7, 0), (21, 1), (8, None)]  # 21 is 11 s after 10
    rain = spark.createDataFrame([("g", epoch(t), mm) for t, mm in rain] + [("dry", epoch(0), 0)], "id string, ts long, mm int")
    levels = [(3, 5), (3, 4), (400, 9), (300, 9), (610, 7), (611, 50), (612, 32767)]
    levels = spark.createDataFrame([("g", epoch(t), v) for t, v in levels], "id string, ts long, vc int")
    found = storm_response(rain, levels).orderBy("storm_start").collect()
    assert [tuple(r)[3:] for r in found] == [(5, 4, 9, 300), (1, 9, 50, 590)]
    assert [(r.storm_start.second, r.storm_end.second) for r in found] == [(0, 10), (21, 21)]


def record(partition, offset, seconds, text):
    return ("gateway-status", partition, offset, at(seconds), None, text.encode())


def test_equal_neighbours_are_one_period(spark):
    told = [record(0, 0, 10, "gw01 up"), record(1, 0, 10, "gw01 UP"), record(0, 1, 20, "gw01 down"), record(0, 2, 30, "gw01 up "), record(0, 3, 40, "gw01 up")]
    told += [record(0, 4, 15, "gw1 down"), ("other", 0, 9, at(15), None, b"gw01 down")]
    records = spark.createDataFrame(told, TOPIC_RECORDS_SCHEMA)
    arrivals = spark.createDataFrame([(1, at(t)) for t in (9, 10, 19, 20, 41, 900_000)] + [(2, at(12))], "feed int, pt timestamp")
    found = status_periods(records, arrivals).orderBy("period_no").collect()
    assert [(r.period_no, r.status, r.messages, r.readings) for r in found] == [(1, "up", 2, 2), (2, "down", 1, 1), (3, "up", 1, 2)]
    assert found[-1].period_end is None
    assert status_messages(records).count() == 4


def test_gate_gives_the_same_readings_however_the_streams_are_cut(spark, tmp_path):
    """Readings run ahead of the messages, and one topic partition lags behind the others, when the first run stops."""
    rng = random.Random(8)
    readings = [(i, f"s{i % 5}", i, rng.choice([None, 3]), at(i), i % 3) for i in range(200)]
    told = [record(feed % 2, i, t, f"gw0{feed} {rng.choice(['up', 'down'])}") for i, (t, feed) in enumerate(sorted((rng.randrange(5, 200), rng.randrange(2)) for _ in range(30)))]
    want = []
    for seq, *_, pt, feed in readings:
        before = [(r[3], r[1], r[2], r[5]) for r in told if r[5].startswith(b"gw0%d" % feed) and r[3] <= pt]
        if before and max(before)[3].endswith(b"up"):
            want.append((seq, max(before)[0].timestamp()))
    base, run = tmp_path / "in", str(tmp_path / "run")
    cuts = [(readings[:150], [r for r in told if r[1] == 0]), (readings[150:], [r for r in told if r[1] == 1])]
    for some, messages in cuts:
        spark.createDataFrame(some, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(str(base / "readings.parquet"))
        spark.createDataFrame(messages, TOPIC_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(str(base / "topic_records.parquet"))
        found = stream_jobs.gateway_gated_readings(spark, str(base), run).collect()
    assert sorted((r.seq, r.status_at.astimezone(timezone.utc).timestamp()) for r in found) == want


def test_readings_wait_for_the_slowest_lane_of_messages(spark, tmp_path):
    """Messages are read once for all lanes, and each lane still has a watermark of its own."""
    base, run = tmp_path / "in", str(tmp_path / "run")
    readings = [(i, "s", i, 3, at(i), 0) for i in range(100)]
    told = [record(partition, i, t, f"gw00 {status}") for i, (partition, t, status) in enumerate([(0, 90, "up"), (1, 10, "up"), (1, 50, "down")])]
    told += [("gateway-status", 0, 9, at(95), None, b"not a message")]
    spark.createDataFrame(readings, READINGS_SCHEMA).coalesce(1).write.parquet(str(base / "readings.parquet"))
    spark.createDataFrame(told, TOPIC_RECORDS_SCHEMA).coalesce(1).write.parquet(str(base / "topic_records.parquet"))
    arriving, messages = stream_table(spark, str(base), "readings"), status_messages(stream_table(spark, str(base), "topic_records"))
    query = run_available(gating.start_gate(arriving, messages, run, 2))
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(readings) + len(told)
    decided = spark.read.parquet(f"{run}/decided").collect()
    assert sorted((r.seq, r.kind) for r in decided) == [(i, "held" if i < 10 else "passed") for i in range(50)]


def test_waiting_readings_are_kept_in_blocks(spark, tmp_path):
    """Without messages all readings wait, and the state has one entry per part of a feed, not one per reading."""
    base, run = tmp_path / "in", str(tmp_path / "run")
    readings = [(i, f"s{i % 5}", i, 3, at(i), i % 2) for i in range(2000)] + [(2000, "s0", 1, 3, None, 0), (2001, "s0", 1, 3, at(5), None)]
    spark.createDataFrame(readings, READINGS_SCHEMA).coalesce(1).write.parquet(str(base / "readings.parquet"))
    spark.createDataFrame([], TOPIC_RECORDS_SCHEMA).coalesce(1).write.parquet(str(base / "topic_records.parquet"))
    assert stream_jobs.gateway_gated_readings(spark, str(base), run).count() == 0
    state = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{run}/checkpoint")
    assert state.count() <= 9
    held = gating.gate_output(spark, run, gating.HELD).collect()
    assert sorted((r.seq, r.id, r.ts, r.vc, r.feed) for r in held) == [(*r[:4], r[5]) for r in readings]
