"""Archive, rollup, quantiles and series against plain Python on made-up rows."""

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators import archive, lateness, quantiles, series
from tidemark.operators.gaps import silences
from tidemark.operators.quality import current_registry, delivery_delay, rain_quality, reading_quality
from tidemark.operators.topn import keyed_top_levels, top_keys_per_window
from tidemark.sources.tables import READING_LINES_SCHEMA, TOPIC_RECORDS_SCHEMA

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds):
    return DAY + timedelta(seconds=seconds)


def test_percentiles_occur_in_the_data(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([rng.randrange(-5, 5), rng.randrange(-(10**15), 10**15)])) for _ in range(997)] + [(3, -7), (4, None)]
    found = quantiles.exact_percentiles(spark.createDataFrame(rows, "feed int, v long"), "feed", "v", (1, 50, 99, 100))
    want = {}
    for g in (1, 2, 3, None):
        values = sorted(v for f, v in rows if v is not None and (g is None or f == g))
        want[g] = (len(values), *(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 99, 100)))
    assert {r.feed: tuple(r)[1:] for r in found.collect()} == want


def test_archive_knows_both_routes(spark):
    lines = [("a", 1, at(9), "﻿s1,5,3"), ("a", 2, at(9), "s1,+5,03,x,,"), ("b", 1, at(4), "s1, 5,3"), ("b", 2, at(4), "s2,1,2147483648")]
    told = [("levels", 0, 0, at(2), None, b"s1,5,3"), ("other", 0, 0, at(1), None, b"s1,5,3"), ("levels", 0, 1, at(3), None, b"s\xff,5,3"), ("levels", 0, 2, at(3), None, b"")]
    rows = archive.received(spark.createDataFrame(lines, READING_LINES_SCHEMA), spark.createDataFrame(told, TOPIC_RECORDS_SCHEMA), "levels")
    found = {tuple(r)[:5]: r.first_seen.second for r in archive.archived(rows).collect()}
    assert found == {("s1", 5, 3, 2, 1): 2, ("s�", 5, 3, 0, 1): 3}
    assert {(r.route, r.place, r.reason) for r in archive.rejects(rows).collect()} == {("file", "b:1", "bad_ts"), ("file", "b:2", "bad_vc"), ("topic", "0:2", "too_few_fields")}


def test_levels_are_carried_to_every_full_hour(spark, segmented):
    rows = spark.createDataFrame([("s", 3600, 4), ("s", 3600, 9), ("s", 10_900, 2), ("late", 99_999, 1)], "id string, ts long, vc int")
    found = series.last_levels(rows, start=0, hours=5).orderBy("hour").collect()
    assert [(r.id, r.vc, r.age_s) for r in found] == [("s", 9, 0), ("s", 9, 3600), ("s", 9, 7200), ("s", 2, 3500)]


def test_watermarks_drop_what_comes_after_the_window_closed(spark):
    """Event times arrive as 3, 12, 9, 21, 11: the newest time so far is 3, 12, 12, 21, 21."""
    rows = spark.createDataFrame([(i, "s", t) for i, t in enumerate([3, 12, 9, 21, 11])], "seq long, id string, ts long")
    counts = lambda delay: {r.window_start.second: r.row_count for r in lateness.watermarked_window_counts(rows, 10, delay).collect()}
    assert counts(0) == {0: 1, 10: 1, 20: 1}  # 9 comes after 12, 11 after 21
    assert counts(2) == {0: 1, 10: 2, 20: 1}  # at 21 the watermark is 19, so 11 still counts
    assert counts(3) == {0: 2, 10: 2, 20: 1}


def test_silences_and_top_lists(spark):
    pts = spark.createDataFrame([(1, at(0)), (1, at(5)), (1, at(9)), (2, at(1)), (1, at(20))], "feed int, pt timestamp")
    assert sorted((r.silence_start.second, r.silence_end.second, r.seconds) for r in silences(pts, "feed", "pt", 5.0).collect()) == [(0, 5, 5.0), (9, 20, 11.0)]
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 7), ("a", 4, 6), ("b", 9, 1), ("b", 3700, 1), ("c", 3, None)]
    rows = spark.createDataFrame(rows, "id string, ts long, vc int").withColumn("seq", F.monotonically_increasing_id())
    top = keyed_top_levels(rows, 3600, 2).collect()
    assert {(r.id, r["rank"], r.vc, r["count"]) for r in top if r.id == "a"} >= {("a", 1, 5, 2)}
    assert len([r for r in top if r.id == "a"]) == 2
    first = [r for r in top_keys_per_window(rows, 3600, 1).collect()]
    assert sorted(r.id for r in first) == ["a", "b"]


def test_quality_of_readings_rain_and_registry(spark):
    day = int(DAY.timestamp())
    rows = [("s", day, 1, 0), ("s", day, 1, 0), ("s", day, None, 0), ("s", day + 1, 32767, 0), ("s", 60, 2, 0)]
    found = reading_quality(spark.createDataFrame(rows, "id string, ts long, vc int, feed int")).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 0, 0, 1, 0), (4, 1, 1, 0, 1)]
    rain = rain_quality(spark.createDataFrame([("s", day, 3), ("s", day, 999), ("s", day, None), ("s", day, 4)], "id string, ts long, mm int")).collect()
    assert [tuple(r)[2:] for r in rain] == [(4, 1, 1, 7)]
    reg = [(1, "ws1", "Mill  ", "Aare", at(0)), (1, "ws1", "WEIR", None, at(5)), (2, "ws2", "Lock", None, at(1))]
    latest = current_registry(spark.createDataFrame(reg, "sensor_no long, sensor_id string, site string, river string, registered_at timestamp")).collect()
    assert {(r.sensor_no, r.site_key, r.registrations) for r in latest} == {(1, "weir", 2), (2, "lock", 1)}
    sent = spark.createDataFrame([(1, day, at(10)), (1, day, at(100)), (1, 5, at(3))], "feed int, ts long, pt timestamp")
    assert [tuple(r)[2:] for r in delivery_delay(sent, 60).collect()] == [(3, 1, 55.0, 100.0, 1)]
