import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_reading
from tidemark.functions.text import split_drop_trailing
from tidemark.operators.scan import bucketize, global_running_max, order_splits
from tidemark.plans import stream_jobs
from tidemark.sources.tables import READINGS_SCHEMA
from tidemark.streaming.runner import run_available


@pytest.fixture
def folder_uri(spark, tmp_path):
    """Readings of three sensors over several files of a folder, addressed by URI; made up for the test."""
    rows = spark.range(0, 300).select(
        F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id") % 3).alias("id"), F.col("id").alias("ts"),
        ((F.col("id") * 7) % 40).cast("int").alias("vc"), F.timestamp_seconds(F.col("id") + 1_000_000).alias("pt"), F.lit(0).alias("feed"),
    )
    rows.repartitionByRange(4, "seq").write.parquet(str(tmp_path / "readings.parquet"))
    return f"file://{tmp_path}"


def test_stream_reads_every_file_of_a_folder_uri(spark, folder_uri):
    state = stream_jobs.sensor_state_upsert(spark, folder_uri)
    assert {r["id"]: r["readings"] for r in state.collect()} == {"s0": 100, "s1": 100, "s2": 100}


@pytest.mark.parametrize("job", ["jump_alert", "late_window_report", "sensor_state_upsert"])
def test_restart_with_an_uncommitted_attempt_gives_the_same_table(spark, folder_uri, tmp_path, job):
    run, run_job = str(tmp_path / "run"), getattr(stream_jobs, job)
    first = sorted(map(str, run_job(spark, folder_uri, run).collect()))
    for folder, names, _ in list(os.walk(f"{run}/out")):
        for name in [n for n in names if n.startswith("attempt=")]:
            shutil.copytree(f"{folder}/{name}", f"{folder}/attempt=lost", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert first and sorted(map(str, run_job(spark, folder_uri, run).collect())) == first


def test_bucket_edges_follow_uneven_values(spark):
    values = spark.range(0, 10_000).select(F.when(F.col("id") < 9_000, F.col("id")).otherwise(F.col("id") * 1_000_000).alias("seq"))
    sizes = [r["count"] for r in bucketize(values, "seq", order_splits(values, "seq", 8)).groupBy("_seg").count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 1_400


def test_segments_of_a_scan_over_all_rows_follow_the_shuffle_partitions(spark):
    setting, rows = "spark.sql.shuffle.partitions", spark.range(0, 20_000, 1, 4).select(F.col("id").alias("seq"), (F.col("id") * 7 % 20_011).alias("ts"))
    before = spark.conf.get(setting)
    spark.conf.set(setting, 40)
    try:
        scanned = global_running_max(rows, {"newest": "ts"}, keep_segments=True).collect()
    finally:
        spark.conf.set(setting, before)
    newest = 0
    for r in sorted(scanned):
        newest = max(newest, r["ts"])
        assert r["newest"] == newest
    assert max(Counter(r["_seg"] for r in scanned).values()) < 20_000 / 100


@pytest.mark.parametrize(("line", "reason"), [("s1,1,2,\r", None), ("s1,1,\r", "bad_vc"), ("s1,1,,", "too_few_fields")])
def test_only_commas_at_the_very_end_are_dropped(spark, line, reason):
    assert spark.createDataFrame([(line,)], "value string").select(parse_reading("value").alias("r")).first()["r"]["reason"] == reason


def test_only_spaces_at_the_very_end_are_dropped(spark):
    df = spark.createDataFrame([("a b  \r",), ("a b  ",)], "value string")
    assert [r[0] for r in df.select(split_drop_trailing("value")).collect()] == [["a", "b", "", "\r"], ["a", "b"]]


def test_streams_have_no_time_limit_of_their_own():
    class Query:
        def awaitTermination(self, *limit):
            assert limit == ()

        def exception(self):
            return None

    assert run_available(Query())
