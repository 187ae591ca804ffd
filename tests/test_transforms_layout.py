"""Projection, routing, merging, text handling, parsing and data placement."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import readings
from tidemark.functions.parsing import parse_reading
from tidemark.functions.text import decode_utf8_per_byte, split_drop_trailing
from tidemark.operators import layout, transforms, words
from tidemark.operators.lifecycle import filter_with_lifecycle, id_equals

BASIC = "sensor_1,1,1 sensor_1,4,4 sensor_1,3,2 sensor_2,2,2 sensor_3,3,3"


def test_project_and_filter(spark):
    df = readings(spark, BASIC)
    assert [r["id"] for r in transforms.project(df, "seq", "id").orderBy("seq").collect()] == [
        "sensor_1",
        "sensor_1",
        "sensor_1",
        "sensor_2",
        "sensor_3",
    ]
    assert transforms.filter_equals(df, "id", "sensor_1").count() == 3


def test_expand_by_key(spark):
    df = readings(spark, BASIC)
    out = transforms.expand_by_key(df, "id", {"sensor_1": [F.col("ts")], "sensor_2": [F.col("ts"), F.col("vc")]})
    assert [r["value"] for r in out.orderBy("seq", "pos").collect()] == ["1", "4", "3", "2", "2"]


def test_route_partitions_rows(spark):
    lines = spark.createDataFrame([(f"s{i},{i},{i}",) for i in range(1, 7)], "value string")
    parsed = lines.select(parse_reading("value").alias("p")).select("p.*")
    routed = transforms.route(parsed, "id", {"s1": "s1", "s2": "s2"})
    counts = {r["route"]: r["n"] for r in routed.groupBy("route").agg(F.count("*").alias("n")).collect()}
    assert counts == {"s1": 1, "s2": 1, "main": 4}


def test_union_and_co_map(spark):
    ints = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 15, 16, 17, 18, 25, 26, 27, 28]], "value int")
    strs = spark.createDataFrame([(str(i),) for i in range(5, 9)], "value string").select(F.col("value").cast("int"))
    merged = transforms.union_tagged([("a", ints), ("b", strs)])
    assert merged.count() == 16 and merged.agg(F.sum("value")).first()[0] == 208
    left = spark.createDataFrame([(i,) for i in range(1, 5)], "n int")
    right = spark.createDataFrame([(str(i),) for i in range(5, 9)], "s string")
    lines = transforms.co_map(left, F.concat(F.lit("int:"), F.col("n").cast("string")), right, F.concat(F.lit("str:"), "s"))
    assert sorted(r["line"] for r in lines.collect()) == [f"int:{i}" for i in range(1, 5)] + [f"str:{i}" for i in range(5, 9)]


def test_keep_first_copy_treats_null_as_equal(spark):
    df = readings(spark, "a,1,null a,1,null a,1,2 a,1,2 b,1,2")
    out = transforms.keep_first_copy(df.withColumn("feed", F.lit(0)), ["id", "ts", "vc", "feed"])
    assert sorted(r["seq"] for r in out.collect()) == [0, 2, 4]


@pytest.mark.parametrize(
    "line, tokens",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("x\ty z", ["x\ty", "z"]), ("é é", ["é", "é"])],
)
def test_split_drop_trailing(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v string").select(split_drop_trailing("v").alias("t")).first()["t"]
    assert got == tokens


def test_word_counts_keep_empty_token(spark):
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a",)], "value string")
    got = {r["word"]: r["count"] for r in words.word_counts(lines).collect()}
    assert got == {"": 3, "a": 2, "b": 1}


def test_decode_utf8_per_byte(spark):
    # made-up byte strings for the test, including truncated and stray bytes
    cases = [b"ab\xff\xfecd", b"x\xe2\x82y", b"\xed\xa0\x80z", b"\xf0\x9f\x98\x80", b"plain", b"\xe2\x82"]
    df = spark.createDataFrame([(bytearray(c),) for c in cases], "b binary")
    got = [r[0] for r in df.select(decode_utf8_per_byte("b")).collect()]
    assert got == ["ab��cd", "x��y", "���z", "\U0001f600", "plain", "��"]


# made-up reading lines, most of them deliberately malformed
@pytest.mark.parametrize(
    "line, expected",
    [
        ("s1,1,2,extra", ("s1", 1, 2, None)),
        ("s1,1", (None, None, None, "too_few_fields")),
        ("s1,x,2", (None, None, None, "bad_ts")),
        ("s1, 1,2", (None, None, None, "bad_ts")),
        ("\ufeffs1,+7,-3", ("s1", 7, -3, None)),
        (",1,2", (None, None, None, "empty_id")),
        ("s1,1,2\r", (None, None, None, "bad_vc")),
        ("s1,1,99999999999", (None, None, None, "bad_vc")),
        ("s1,99999999999999999999,1", (None, None, None, "bad_ts")),
        ("s1,1,2,,", ("s1", 1, 2, None)),
        ("s1,,2", (None, None, None, "bad_ts")),
        ("s1;1;2", (None, None, None, "too_few_fields")),
        ("", (None, None, None, "too_few_fields")),
    ],
)
def test_parse_reading(spark, line, expected):
    r = spark.createDataFrame([(line,)], "value string").select(parse_reading("value").alias("p")).first()["p"]
    assert (r["id"], r["ts"], r["vc"], r["reason"]) == expected


def _placement(df):
    return {r["partition"]: sorted(r["vals"]) for r in df.groupBy("partition").agg(F.collect_list("v").alias("vals")).collect()}


def test_partition_by_rule(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 7)], "v string")
    out = layout.by_rule(df, 3, F.col("v").cast("int"))
    assert _placement(out) == {0: ["3", "6"], 1: ["1", "4"], 2: ["2", "5"]}


def test_partition_by_rule_negative(spark):
    df = spark.createDataFrame([(-4,), (4,)], "v int")
    assert {r["v"]: r["partition"] for r in layout.by_rule(df, 3, F.col("v")).collect()} == {-4: 2, 4: 1}


def test_placements_keep_rows(spark):
    df = readings(spark, BASIC + " sensor_2,2,2")
    for placed in (layout.random_spread(df, 2, ["seq"]), layout.rebalance(df, 2), layout.compact(df, 2), layout.by_key(df, "id")):
        assert placed.count() == 6
    assert layout.copy_to_all(df, 2).count() == 12
    assert {r["partition"] for r in layout.gather(df).collect()} == {0}
    copies = layout.copy_to_all(df, 2)
    assert {r["partition"]: r["n"] for r in copies.groupBy("partition").agg(F.count("*").alias("n")).collect()} == {0: 6, 1: 6}


def test_rebalance_shuffles_neighbours_together(spark):
    df = spark.range(4000, numPartitions=2).select((F.col("id") * 7919 % 4000).alias("seq"), F.create_map(F.lit("k"), "id").alias("tags"))
    placed = layout.rebalance(df, 4).select("seq", "partition").collect()
    parts = [[r["seq"] for r in placed if r["partition"] == p] for p in range(4)]
    assert [len(p) for p in parts] == [1000] * 4
    assert all(sum(a > b for a, b in zip(p, p[1:], strict=False)) <= 1 for p in parts)  # one ascending run from each task


def test_partition_tag_is_physical(spark):
    df = spark.range(200).withColumn("id", F.col("id") % 7)
    tagged = layout.by_key(df, "id", partitions=4)
    seen = tagged.rdd.mapPartitionsWithIndex(lambda i, rows: [(i, r["partition"]) for r in rows]).collect()
    assert all(i == p for i, p in seen)
    per_key = tagged.groupBy("id").agg(F.countDistinct("partition").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_key)


def test_random_spread_is_balanced_and_stable(spark):
    df = spark.range(4000).withColumnRenamed("id", "seq")
    a = {r["seq"]: r["partition"] for r in layout.random_spread(df, 4, ["seq"]).collect()}
    b = {r["seq"]: r["partition"] for r in layout.random_spread(df.repartition(3), 4, ["seq"]).collect()}
    assert a == b
    sizes = [sum(1 for p in a.values() if p == k) for k in range(4)]
    assert all(800 <= s <= 1200 for s in sizes)


def test_lifecycle_runs_once_per_task(spark, tmp_path):
    log = tmp_path / "lifecycle"
    log.mkdir()

    def report(event, task):
        with open(log / f"{event}-{task}", "a") as fh:
            fh.write("x")

    df = readings(spark, BASIC).repartition(3)
    out = filter_with_lifecycle(df, id_equals("sensor_1", report))
    assert out.count() == 3
    names = sorted(p.name for p in log.iterdir())
    setups = [n for n in names if n.startswith("setup")]
    teardowns = [n for n in names if n.startswith("teardown")]
    assert len(setups) == len(teardowns) >= 1
    assert all((log / n).read_text() == "x" for n in names)
