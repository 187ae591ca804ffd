"""What happened at the river sites: levels per site, inspections and storms with the water levels around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, utc_day
from tidemark.operators.asof import with_latest
from tidemark.operators.intervals import interval_extremes, interval_totals
from tidemark.operators.quality import RAIN_FAULT, SATURATED_LEVEL
from tidemark.operators.windows import fixed_gap_sessions

HOUR_US = 3600 * 1_000_000


def is_level() -> Column:
    """Whether a reading's level was measured: neither missing nor saturated."""
    return F.coalesce(F.col("vc") != SATURATED_LEVEL, F.lit(False))


def sensor_id(number: Column) -> Column:
    """The id of a sensor number; null for numbers that no id can hold."""
    return F.when(number.between(0, 999_999_999), F.format_string("ws%09d", number))


def site_daily_levels(readings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Measured levels per site and UTC day, each reading at the site where its sensor then stood.

    Sites are compared without case and trailing spaces.  Readings from before the
    sensor's first registration have a null site.  Redelivered copies count once.
    """
    levels = readings.where(is_level()).select("id", "ts", "vc", "feed").distinct()
    levels = levels.withColumn("_us", F.col("ts") * 1_000_000)
    stood = registrations.select(
        F.col("sensor_id").alias("id"),
        F.unix_micros("registered_at").alias("_since"),
        F.lower(F.regexp_replace("site", " +\\z", "")).alias("site"),
    )
    placed = with_latest(levels, stood, "id", "_us", "_since", ["site"])
    per_sensor = placed.groupBy("site", utc_day("ts").alias("day"), "id").agg(
        F.count(F.lit(1)).alias("n"), F.min("vc").alias("low"), F.max("vc").alias("high"), F.sum(F.col("vc").cast("long")).alias("total")
    )
    return per_sensor.groupBy("site", "day").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("sensors"),
        F.min("low").alias("min_vc"),
        F.max("high").alias("max_vc"),
        (F.sum("total") / F.sum("n")).cast("double").alias("avg_vc"),
    )


def inspection_followups(inspections: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """Each inspection that found a fault, with the sensor's readings in the ``hours`` before and after it.

    ``readings_*`` counts all readings, ``valid_*`` those with a measured level and
    ``avg_vc_*`` is their mean.  Redelivered copies count again.
    """
    at = F.unix_micros("inspected_at")
    faults = inspections.where(F.lower(F.regexp_replace("outcome", "\\A\\s+|\\s+\\z", "")) == "fault")
    faults = faults.select("inspection_id", "sensor_no", "inspected_at", sensor_id(F.col("sensor_no")).alias("_id"))
    sides = F.array(
        F.struct(F.lit("before").alias("side"), (at - hours * HOUR_US).alias("low"), at.alias("high")),
        F.struct(F.lit("after").alias("side"), at.alias("low"), (at + hours * HOUR_US).alias("high")),
    )
    spans = faults.withColumn("_s", F.explode(sides)).select("*", "_s.*").drop("_s")
    rows = readings.select(F.col("id").alias("_id"), (F.col("ts") * 1_000_000).alias("_us"), "vc")
    found = interval_totals(
        rows, spans, "_id", "_us", "low", "high",
        {"readings": F.lit(1), "valid": is_level().cast("int"), "total": F.when(is_level(), F.col("vc"))}, 6 * HOUR_US,
    )
    out = []
    for side in ("before", "after"):
        of = lambda c, s=side: F.max(F.when(F.col("side") == s, F.col(c)))
        out += [of("readings").alias(f"readings_{side}"), of("valid").alias(f"valid_{side}")]
        out.append(F.when(of("valid") > 0, of("total") / of("valid")).cast("double").alias(f"avg_vc_{side}"))
    return found.groupBy("inspection_id", "sensor_no", "inspected_at").agg(*out)


def storm_response(rainfall: DataFrame, readings: DataFrame, gap_s: int = 10, after_s: int = 600) -> DataFrame:
    """Storms at each rain gauge, with the rain that fell and how far and how soon the water rose.

    A storm is a longest run of wet rain rows, neighbours at most ``gap_s`` apart.
    Water levels count from its start until ``after_s`` after its end.
    """
    wet = rainfall.where((F.col("mm") > 0) & (F.col("mm") != RAIN_FAULT)).select("id", "ts", "mm").distinct()
    storms = fixed_gap_sessions(wet.withColumn("_at", event_time("ts")), "id", "_at", gap_s, [F.sum(F.col("mm").cast("long")).alias("total_mm"), F.max("ts").alias("_end")])
    storms = storms.select("id", F.unix_seconds("session_start").alias("_start"), "_end", (F.col("_end") + after_s).alias("_until"), "total_mm")
    found = interval_extremes(readings.where(is_level()), storms, "id", "ts", "vc", "_start", "_until")
    return found.select(
        "id",
        event_time("_start").alias("storm_start"),
        event_time("_end").alias("storm_end"),
        "total_mm",
        F.col("first.vc").alias("start_vc"),
        F.col("peak.vc").alias("peak_vc"),
        (F.col("peak.ts") - F.col("_start")).alias("peak_after_s"),
    )


def inventory(registrations: DataFrame, readings: DataFrame, rainfall: DataFrame, inspections: DataFrame) -> DataFrame:
    """Rows of each table per sensor, 0 where it has none.  Every row counts; inspections without a valid number are left out."""
    number = F.col("sensor_no").cast("string")
    inspected = F.when(F.col("sensor_no") >= 0, F.concat(F.lit("ws"), F.when(F.length(number) < 9, F.lpad(number, 9, "0")).otherwise(number)))
    ids = {
        "registrations": registrations.select("sensor_id"),
        "readings": readings.select(F.col("id").alias("sensor_id")),
        "rain_readings": rainfall.select(F.col("id").alias("sensor_id")),
        "inspections": inspections.select(inspected.alias("sensor_id")),
    }
    counts = None
    for name, rows in ids.items():
        counted = rows.where("sensor_id is not null").groupBy("sensor_id").agg(F.count(F.lit(1)).alias(name))
        counts = counted if counts is None else counts.unionByName(counted, allowMissingColumns=True)
    return counts.groupBy("sensor_id").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ids])
