"""Jobs over tables without rows, and streams with an empty micro-batch."""

import pytest

from tidemark.plans import stream_jobs
from tidemark.run import available_jobs
from tidemark.sources.tables import READINGS_SCHEMA, SCHEMAS
from tidemark.streaming.late_report import emissions

ONE_ROW_PER_DELAY = {"lateness_threshold_sweep": 10}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_empty_tables_give_an_empty_result(spark, empty_tables, name):
    assert len(available_jobs()[name](spark, empty_tables).collect()) == ONE_ROW_PER_DELAY.get(name, 0)


def test_pairs_without_a_match_give_an_empty_result(spark, tmp_path):
    reg = [(1, "ws000000001", "weir", None, None)]
    spark.createDataFrame(reg, SCHEMAS["registrations"]).write.parquet(str(tmp_path / "registrations.parquet"))
    spark.createDataFrame([(1, 2, "insp-001", "ok", None, None)], SCHEMAS["inspections"]).write.parquet(str(tmp_path / "inspections.parquet"))
    assert stream_jobs.history_join(spark, str(tmp_path)).collect() == []


def test_late_report_goes_on_after_a_batch_without_rows(spark, tmp_path):
    base, run = tmp_path / "in", str(tmp_path / "run")
    for rows in ([(1, "s", 3, 1), (2, "s", 11, 1)], [], [(3, "s", 30, 1)]):
        full = [(*r, None, 0) for r in rows]
        spark.createDataFrame(full, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(str(base / "readings.parquet"))
        # the end of input closes nothing before the last batch
        stream_jobs.run_available(stream_jobs.start_late_report(spark, str(base), run))
    assert sorted((r.window_start.second, r.revision, r.row_count) for r in emissions(spark, f"{run}/out").collect()) == [(0, 0, 1), (10, 0, 1)]
