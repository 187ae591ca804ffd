"""Regular series from readings that arrive whenever they do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.asof import with_latest


def last_levels(readings: DataFrame, start: int, hours: int) -> DataFrame:
    """``(id, hour, vc, age_s)``: each sensor's latest level at every full hour from ``start`` (epoch seconds).

    Of several levels at one time the highest counts.  Hours before a sensor's first
    reading have no row; after it none is missing.
    """
    clock = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(start + 3600 * (hours - 1)).cast("long"), F.lit(3600).cast("long")))
    grid = readings.select("id").distinct().select("id", clock.alias("_hour"))
    levels = readings.select("id", "ts", (-F.col("vc").cast("long")).alias("_less"))
    found = with_latest(grid, levels.withColumn("_at", F.col("ts")), "id", "_hour", "_at", ["_less", "ts"]).where("ts is not null")
    return found.select("id", event_time("_hour").alias("hour"), (-F.col("_less")).cast("int").alias("vc"), (F.col("_hour") - F.col("ts")).alias("age_s"))
