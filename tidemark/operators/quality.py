"""Data-quality summaries of sensor feeds and of the sensor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day

SATURATED_LEVEL = 32767  # the largest 16-bit level; a stuck or overflowing gauge reports it
RAIN_FAULT = 999  # the rain gauges' fault value
RESET_CLOCK_BEFORE = 365 * 86400  # a clock reset to the epoch stamps readings in 1970


def reading_quality(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of ``ts``: rows, null levels, saturated levels,
    reset-clock rows and redelivered copies (rows beyond the first of each
    ``(ts, vc, feed)``)."""
    return readings.groupBy("id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("null_levels"),
        F.count(F.when(F.col("vc") == SATURATED_LEVEL, 1)).alias("saturated_levels"),
        F.count(F.when(F.col("ts") < RESET_CLOCK_BEFORE, 1)).alias("reset_clock"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct("ts", "vc", "feed"))).alias("redelivered"),
    )


def rain_quality(rainfall: DataFrame) -> DataFrame:
    """Per gauge and UTC day: rows, null and fault readings, and the rain total without them."""
    valid = F.col("mm").isNotNull() & (F.col("mm") != RAIN_FAULT)
    return rainfall.groupBy("id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("mm").isNull(), 1)).alias("null_mm"),
        F.count(F.when(F.col("mm") == RAIN_FAULT, 1)).alias("fault_mm"),
        F.sum(F.when(valid, F.col("mm").cast("bigint"))).alias("total_mm"),
    )


def current_registry(registrations: DataFrame) -> DataFrame:
    """The latest registration of every sensor number, with a site key that
    ignores case and trailing spaces, and the number of registration rows."""
    latest = Window.partitionBy("sensor_no").orderBy(
        F.col("registered_at").desc(), F.col("site").desc(), F.col("river").desc_nulls_last()
    )
    per_sensor = Window.partitionBy("sensor_no")
    return (
        registrations.withColumn("_r", F.row_number().over(latest))
        .withColumn("registrations", F.count(F.lit(1)).over(per_sensor))
        .where(F.col("_r") == 1)
        .select(
            "sensor_no",
            "sensor_id",
            "site",
            F.lower(F.regexp_replace("site", " +$", "")).alias("site_key"),
            "river",
            "registered_at",
            "registrations",
        )
    )


def delivery_delay(readings: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per feed and UTC arrival hour: how long readings took from their event
    time to arrival.  Reset-clock readings are counted apart and left out of
    the delay figures, which they would swamp."""
    valid = F.col("ts") >= RESET_CLOCK_BEFORE
    delay = F.when(valid, F.unix_micros("pt") / F.lit(1_000_000.0) - F.col("ts"))
    hour = F.window("pt", "1 hour")
    return readings.groupBy("feed", hour.alias("_w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~valid, 1)).alias("reset_clock"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > F.lit(late_after_s), 1)).alias("delayed"),
    ).select(
        "feed",
        F.col("_w.start").alias("hour_start"),
        "readings",
        "reset_clock",
        "avg_delay_s",
        "max_delay_s",
        "delayed",
    )
