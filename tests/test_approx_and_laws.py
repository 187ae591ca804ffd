"""Jobs without exact reference SQL: error bounds, placement laws and brute-force checks."""

import codecs
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs, stream_jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


codecs.register_error("one_each", lambda e: ("\ufffd", e.start + 1))  # one mark for each bad byte


def _readings(base):
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(base, "readings.parquet")).to_pandas()


def test_approx_distinct_within_five_percent(spark, base):
    r = _readings(base)
    r["h"] = r["ts"] - r["ts"] % 3600
    exact = r.groupby("h")["id"].nunique().to_dict()
    got = {int(x["window_start"].timestamp()): x["sensors"] for x in jobs.approx_distinct_sensors(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_quantile_rank_error(spark, base):
    r = _readings(base).dropna(subset=["vc"])
    r["day"] = r["ts"] // 86400
    groups = {(k[0], k[1]): sorted(g["vc"].astype(int)) for k, g in r.groupby(["id", "day"])}
    out = jobs.approx_level_quantiles(spark, base).collect()
    assert len(out) == len(groups)
    for row in out:
        vals = groups[(row["id"], (row["day"].toordinal() - 719163))]
        n = len(vals)
        assert row["readings"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - q * n) <= max(1, 0.01 * n) for p in positions)


def _tokens(base):
    import pyarrow.parquet as pq

    lines = pq.read_table(os.path.join(base, "text_lines.parquet")).column("value").to_pylist()
    out = []
    for line in lines:
        if line == "":
            out.append("")
            continue
        toks = line.split(" ")
        while toks and toks[-1] == "":
            toks.pop()
        out.extend(toks)
    return out


def test_heavy_words_bounds(spark, base):
    toks = _tokens(base)
    n = len(toks)
    share = {w: c / n for w, c in Counter(toks).items()}
    got = {r["word"]: r["share"] for r in jobs.approx_heavy_words(spark, base).collect()}
    assert all(w in got for w, s in share.items() if s >= 0.001)
    assert all(share.get(w, 0) >= 0.0009 for w in got)
    assert all(abs(got[w] - share[w]) <= 0.1 * share[w] for w in got)


def test_heavy_words_bounded_counters_on_skewed_input(spark):
    from tidemark.operators.approx import heavy_hitters

    # made-up word stream: one hot word, a tail of rare ones
    words = ["hot"] * 3000 + ["warm"] * 200 + [f"w{i}" for i in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r["word"]: r["share"] for r in heavy_hitters(df, 0.005, 0.004, counters=2000).collect()}
    n = len(words)
    assert set(got) == {"hot", "warm"}
    assert got["hot"] == pytest.approx(3000 / n, rel=0.1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_reading_ingest_matches_python_parse(spark, data_dir, folder):
    import pyarrow.parquet as pq

    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} is not present")
    t = pq.read_table(os.path.join(base, "topic_records.parquet")).to_pandas()
    t = t[t.topic == "sensor-levels"]
    expected = set()
    for rec in t.itertuples():
        text = bytes(rec.value).decode("utf-8", "one_each")
        text = text[1:] if text.startswith("\ufeff") else text
        fields = text.split(",")
        while fields and fields[-1] == "":
            fields.pop()
        import re

        num = re.compile(r"[+-]?[0-9]+\Z")
        if len(fields) < 3 or fields[0] == "" or not num.match(fields[1]) or not num.match(fields[2]):
            continue
        ts, vc = int(fields[1]), int(fields[2])
        if not (-(2**63) <= ts < 2**63 and -(2**31) <= vc < 2**31):
            continue
        expected.add((rec.partition, rec.offset, fields[0], ts, vc))
    rows = stream_jobs.topic_reading_ingest(spark, base).collect()
    got = {(r["partition"], r["offset"], r["id"], r["ts"], r["vc"]) for r in rows}
    assert got == expected and len(rows) == len(got)
    decoded = {(r["partition"], r["offset"]): r["value"] for r in stream_jobs.topic_ingest(spark, base).collect()}
    assert decoded == {(r.partition, r.offset): bytes(r.value).decode("utf-8", "one_each") for r in t.itertuples()}


def test_partition_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(os.path.join(base, "readings.parquet")).count()
    by_key = jobs.partition_by_key(spark, base)
    assert by_key.count() == n
    assert by_key.groupBy("id").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    spread = jobs.partition_random(spark, base).groupBy("partition").count().collect()
    assert sorted(r["partition"] for r in spread) == [0, 1, 2, 3]
    assert all(0.2 * n <= r["count"] <= 0.3 * n for r in spread)
    even = [r["count"] for r in jobs.partition_rebalance(spark, base).groupBy("partition").count().collect()]
    assert len(even) == 4 and max(even) - min(even) <= max(1, 0.01 * n)
    compact = jobs.partition_rescale(spark, base)
    assert compact.count() == n and compact.select("partition").distinct().count() <= 2
