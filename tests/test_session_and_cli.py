"""Session sizing and the command-line job list."""

from tidemark.run import available_jobs
from tidemark.session import scale_settings


def test_scale_settings_size_shuffle_partitions():
    tb = 100 * 1024**4
    conf = scale_settings(tb, 8000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts == tb // (256 * 1024**2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = scale_settings(1024, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_cli_lists_jobs_with_the_job_signature():
    jobs = available_jobs()
    for name in ("window_top_n", "late_window_report", "landed_reading_ingest", "sensor_data_quality", "running_histogram"):
        assert name in jobs
    assert all(not name.startswith("_") for name in jobs)
