"""Jobs over the sensor tables, one function per job: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, utc_day
from tidemark.operators import approx, joins, lateness, layout, running, topn, transforms, windows, words
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

HOT_ID = "ws000000000"
SECOND_ID = "ws000000001"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def _write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- watermarks and late data -------------------------------------------------


def monotonic_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, 10 s event-time window counts; the watermark trails the newest event time by 0 s."""
    return lateness.watermarked_window_counts(_readings(spark, base_dir), 10, 0)


def bounded_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, 10 s event-time window counts tolerating 2 s of disorder."""
    return lateness.watermarked_window_counts(_readings(spark, base_dir), 10, 2)


def lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's lag behind the newest event time and its lateness class."""
    return lateness.lateness_audit(_readings(spark, base_dir), 10, 2, 3)


def late_rows_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per gateway feed and lateness class."""
    return lateness.late_rows_by_feed(_readings(spark, base_dir), 10, 2, 3)


SWEEP_DELAYS = (0, 1, 2, 3, 5, 10, 30, 60, 300, 3600)


def lateness_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many readings each watermark delay would drop from 10 s windows."""
    return lateness.lateness_threshold_sweep(_readings(spark, base_dir), SWEEP_DELAYS, 10)


FEEDS = tuple(range(12))


def idle_input_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor 10 s windows over twelve feeds; a feed silent for 5 s stops holding the watermark."""
    return lateness.idle_input_windows(_readings(spark, base_dir), FEEDS, 10, 5)


def feed_silence_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of at least 5 s in which a feed delivered nothing."""
    from tidemark.operators.gaps import silences

    return silences(_readings(spark, base_dir), "feed", "pt", 5.0)


# --- top-N --------------------------------------------------------------------


def window_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two most frequent levels per 10 s event-time window sliding by 5 s (3 s delay), written to a table."""
    ranking = topn.sliding_top_levels(_readings(spark, base_dir), 10, 5, 3, 2)
    return _write_and_read(ranking, f"{new_run_dir(spark, 'window_top_n')}/ranking")


def keyed_window_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time hour, its two most frequent levels."""
    return topn.keyed_top_levels(_readings(spark, base_dir), 3600, 2)


def top_sensors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time hour, the three sensors with the most readings."""
    return topn.top_keys_per_window(_readings(spark, base_dir), 3600, 3)


# --- routing, merging, cleaning -----------------------------------------------


def routed_reading_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading routed to s1, s2 or main, written as one table partitioned by route."""
    routed = transforms.route(_readings(spark, base_dir), "id", {HOT_ID: "s1", SECOND_ID: "s2"})
    path = f"{new_run_dir(spark, 'routed_reading_sink')}/routed"
    return _write_and_read(routed, path, ["route"]).select("seq", "id", "ts", "vc", "pt", "feed", "route")


def reading_redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings without redelivered copies; the first arrival of each is kept."""
    return transforms.keep_first_copy(_readings(spark, base_dir), ["id", "ts", "vc", "feed"])


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level and rain readings merged into one stream of keyed values."""
    lv = _readings(spark, base_dir).select("seq", "id", "ts", F.col("vc").alias("value"))
    rn = read_table(spark, base_dir, "rainfall").select("seq", "id", "ts", F.col("mm").alias("value"))
    return transforms.union_tagged([("level", lv), ("rain", rn)])


def co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations and inspections mapped, each by its own rule, into text lines."""
    reg = read_table(spark, base_dir, "registrations")
    ins = read_table(spark, base_dir, "inspections")
    reg_line = F.concat(F.lit("registration:"), F.col("sensor_id"), F.lit("@"), F.col("site"))
    ins_line = F.concat(
        F.lit("inspection:"), F.col("inspection_id").cast("string"), F.lit("@"), F.coalesce(F.col("outcome"), F.lit("null"))
    )
    return transforms.co_map(reg, reg_line, ins, ins_line)


def project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return transforms.project(_readings(spark, base_dir), "seq", "id")


def filter_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of sensor ws000000001 only."""
    return transforms.filter_equals(_readings(spark, base_dir), "id", SECOND_ID)


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of two sensors expanded into zero, one or two text values."""
    rules = {HOT_ID: [F.col("ts")], SECOND_ID: [F.col("ts"), F.col("vc")]}
    return transforms.expand_by_key(_readings(spark, base_dir), "id", rules)


def udf_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the hot sensor, kept by a predicate with per-task setup and teardown."""
    from tidemark.operators.lifecycle import filter_with_lifecycle, id_equals

    return filter_with_lifecycle(_readings(spark, base_dir), id_equals(HOT_ID))


# --- joins --------------------------------------------------------------------


def _pair_columns(with_window: bool) -> list:
    cols = [F.col("id")] if not with_window else [joins.window_start_col(), F.col("id")]
    return cols + [
        F.col("reading_seq"),
        F.col("rain_seq"),
        F.col("reading_ts"),
        F.col("rain_ts"),
        F.col("vc"),
        F.col("mm"),
    ]


def _levels_and_rain(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lv = _readings(spark, base_dir).select("id", F.col("seq").alias("reading_seq"), F.col("ts").alias("reading_ts"), "vc")
    rn = read_table(spark, base_dir, "rainfall").select(
        "id", F.col("seq").alias("rain_seq"), F.col("ts").alias("rain_ts"), "mm"
    )
    return lv, rn


def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level reading paired with every rain reading of its sensor in the same 5 s window."""
    lv, rn = _levels_and_rain(spark, base_dir)
    return joins.window_join(lv, rn, "id", "reading_ts", "rain_ts", 5).select(*_pair_columns(True))


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level reading paired with every rain reading of its sensor from 2 s before to 1 s after."""
    lv, rn = _levels_and_rain(spark, base_dir)
    return joins.interval_join(lv, rn, "id", "reading_ts", "rain_ts", -2, 1).select(*_pair_columns(False))


def rain_response_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour, how many readings had rain reported from 2 s before to 1 s after."""
    lv = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    rn = read_table(spark, base_dir, "rainfall").where(F.col("mm").isNotNull()).select("id", F.col("ts").alias("rain_ts"))
    flagged = joins.any_match_within(lv, rn, "id", "ts", "rain_ts", -2, 1, "rainy")
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    return flagged.groupBy("id", start.alias("_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("rainy"), 1)).alias("rainy_readings"),
        F.avg(F.when(F.col("rainy"), F.col("vc"))).cast("double").alias("avg_vc_rainy"),
    ).select("id", event_time("_start").alias("window_start"), "readings", "rainy_readings", "avg_vc_rainy")


# --- approximate aggregates ---------------------------------------------------


def approx_distinct_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sensors per event-time hour."""
    r = _readings(spark, base_dir)
    est = approx.distinct_estimate(r, [F.window(event_time("ts"), "1 hour").alias("_w")], "id", 0.01)
    return est.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), F.col("estimate").alias("sensors")
    )


def approx_level_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's daily median and 95th-percentile level.

    The summaries keep a rank error of at most 1/1,000 of a group's count,
    ten times inside the 1% the report needs, while staying small per group.
    """
    r = _readings(spark, base_dir)
    q = approx.quantile_estimates(r, ["id", utc_day("ts").alias("day")], "vc", [0.5, 0.95], 1_000)
    return q.select("id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with a share of at least 0.1% of all note tokens, found with bounded memory per task."""
    toks = words.tokens(read_table(spark, base_dir, "text_lines"))
    return approx.heavy_hitters(toks, 0.001, 0.0009)


# --- layout -------------------------------------------------------------------


def partition_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings laid out so that every sensor's readings share a partition."""
    return layout.by_key(_readings(spark, base_dir), "id")


def partition_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations placed in partition sensor_no mod 3."""
    return layout.by_rule(read_table(spark, base_dir, "registrations"), 3, F.col("sensor_no"))


def partition_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread at random over four partitions, stable under retries."""
    return layout.random_spread(_readings(spark, base_dir), 4, ["seq"])


def partition_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skewed readings evened out over four partitions."""
    return layout.rebalance(_readings(spark, base_dir), 4)


def partition_rescale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings compacted into at most two partitions without a shuffle."""
    return layout.compact(_readings(spark, base_dir), 2)


def partition_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registration copied into each of two partitions."""
    return layout.copy_to_all(read_table(spark, base_dir, "registrations"), 2)


def partition_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """All registrations gathered into one partition."""
    return layout.gather(read_table(spark, base_dir, "registrations"))


# --- running aggregates -------------------------------------------------------


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor, with the time of the sensor's first reading."""
    return running.running_sum(_readings(spark, base_dir))


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running highest level per sensor, with the time of the sensor's first reading."""
    return running.running_max(_readings(spark, base_dir))


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each reading, the earliest reading holding the sensor's highest level so far."""
    return running.running_max_by(_readings(spark, base_dir))


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor, with the current reading's time."""
    return running.running_sum(_readings(spark, base_dir), first_ts=False)


def running_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each reading, all levels of the sensor so far."""
    return running.running_history(_readings(spark, base_dir))


def running_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each reading, the sensor's three highest levels so far."""
    return running.running_top_k(_readings(spark, base_dir), 3)


def running_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each reading, the sensor's count per level so far."""
    return running.running_histogram(_readings(spark, base_dir))


def final_level_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and level."""
    return running.final_histogram(_readings(spark, base_dir))


def running_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running product of levels per sensor."""
    return running.running_product(_readings(spark, base_dir))


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean level per sensor."""
    return running.running_avg(_readings(spark, base_dir))


def jump_alert_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts where the remembered level expires after 10 s of arrival time."""
    return running.jump_alerts(_readings(spark, base_dir), 10, ttl_s=10.0).select("seq", "id", "vc", "prev_vc")


def jump_alert_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts per sensor and UTC day of the alerting reading."""
    alerts = running.jump_alerts(_readings(spark, base_dir), 10)
    return alerts.groupBy("id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


def event_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Once per sensor, the firing of its absolute event-time timer at 5,000 ms."""
    from tidemark.operators.timers import fired_timers

    return fired_timers(_readings(spark, base_dir), "id", F.lit(5000))


def tumbling_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's readings in consecutive blocks of five."""
    return running.count_windows(_readings(spark, base_dir), 5)


def sliding_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every second reading of a sensor, its last five readings."""
    return running.count_windows(_readings(spark, base_dir), 5, 2)


# --- arrival-time windows and sessions ----------------------------------------


def arrival_window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 20 s arrival window: bounds, count and readings, written to a table."""
    report = windows.window_contents(_readings(spark, base_dir), "id", "pt", "20 seconds")
    return _write_and_read(report, f"{new_run_dir(spark, 'arrival_window_report')}/report")


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: level sum and the first arrival's time."""
    return windows.window_reduce(_readings(spark, base_dir), "id", "pt", "10 seconds")


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: the level sum as text."""
    return windows.window_sum_text(_readings(spark, base_dir), "id", "pt", "10 seconds")


def window_aggregate_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 20 s arrival window: level sum and reading count with bounds."""
    return windows.window_sum_count(_readings(spark, base_dir), "id", "pt", "20 seconds")


def sliding_arrival_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings per 10 s arrival window starting every 2 s."""
    return windows.window_counts(_readings(spark, base_dir), "id", "pt", "10 seconds", "2 seconds")


def session_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, arrival-time sessions closed by 2 s of silence."""
    return windows.fixed_gap_sessions(
        _readings(spark, base_dir), "id", "pt", 2.0, [F.count(F.lit(1)).alias("row_count")]
    )


def dynamic_session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, arrival-time sessions whose gap each reading sets (its ts as milliseconds)."""
    r = _readings(spark, base_dir).where(F.col("ts") > 0)
    gap_us = F.col("ts") * F.lit(1000)
    return windows.dynamic_gap_sessions(
        r,
        "id",
        "pt",
        gap_us,
        [F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("contents")],
    )


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly level statistics per sensor by event time."""
    return windows.level_stats(_readings(spark, base_dir), "id", 3600)


def sensor_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, event-time bursts separated by 10 s of silence, with level statistics."""
    r = _readings(spark, base_dir).withColumn("_et", event_time("ts"))
    v = F.col("vc")
    return windows.fixed_gap_sessions(
        r,
        "id",
        "_et",
        10.0,
        [
            F.count(F.lit(1)).alias("row_count"),
            F.min(v).alias("min_vc"),
            F.max(v).alias("max_vc"),
            F.avg(v).cast("double").alias("avg_vc"),
        ],
    )


# --- words --------------------------------------------------------------------


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word of the notes, written to a table."""
    counts = words.word_counts(read_table(spark, base_dir, "text_lines"))
    return _write_and_read(counts, f"{new_run_dir(spark, 'batch_word_count')}/counts")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words of the notes."""
    return words.top_words(read_table(spark, base_dir, "text_lines"), 100)


def streaming_word_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each word occurrence, the count of that word so far, in file and line order."""
    return words.running_word_counts(read_table(spark, base_dir, "text_lines"))


# --- data quality -------------------------------------------------------------


def sensor_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and day: null, saturated, reset-clock and redelivered readings."""
    from tidemark.operators.quality import reading_quality

    return reading_quality(_readings(spark, base_dir))


def rain_gauge_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rain gauge and day: null and fault readings and the valid rain total."""
    from tidemark.operators.quality import rain_quality

    return rain_quality(read_table(spark, base_dir, "rainfall"))


def current_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest registration of every sensor with a normalised site key."""
    from tidemark.operators.quality import current_registry as latest

    return latest(read_table(spark, base_dir, "registrations"))


def feed_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and arrival hour: delivery delay of readings and how many took over a minute."""
    from tidemark.operators.quality import delivery_delay

    return delivery_delay(_readings(spark, base_dir), 60)
