"""Property tests: laws that hold for any input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import lateness, transforms
from tidemark.operators.words import running_word_counts

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 40))),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows, parts=1):
    data = [(i, rid, ts, vc) for i, (rid, ts, vc) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, id string, ts long, vc int").repartition(parts)


@SETTINGS
@given(rows=ROWS)
def test_routes_and_lateness_classes_partition_the_input(spark, rows):
    df = _df(spark, rows, 3)
    routed = transforms.route(df, "id", {"hot": "s1", "a": "s2"})
    counts = {r["route"]: r["n"] for r in routed.groupBy("route").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == len(rows)
    classes = lateness.lateness_audit(df).groupBy("class").count().collect()
    assert sum(r["count"] for r in classes) == len(rows)


def test_a_hot_word_counts_on_across_blocks_of_lines(spark):
    lines = spark.createDataFrame([("f", i, "a b a") for i in range(7)] + [("g", 1, "a")], "file string, line_no int, value string")
    found = running_word_counts(lines, block=3).where("word = 'a'").orderBy("file", "line_no", "pos").collect()
    assert [r["count"] for r in found] == list(range(1, 16))
