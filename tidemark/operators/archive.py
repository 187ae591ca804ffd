"""One archive of readings that arrive by two routes, files and a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_reading
from tidemark.functions.text import decode_utf8_per_byte


def received(lines: DataFrame, records: DataFrame, topic: str) -> DataFrame:
    """Rows of both routes with the parsed reading or the ``reason`` why there is none."""
    files = lines.select(F.lit("file").alias("route"), F.concat_ws(":", "file", "line_no").alias("place"), F.col("landed_at").alias("seen"), "value")
    told = records.where(F.col("topic") == topic).select(
        F.lit("topic").alias("route"), F.concat_ws(":", "partition", "offset").alias("place"), F.col("timestamp").alias("seen"), decode_utf8_per_byte("value").alias("value")
    )
    return files.union(told).withColumn("_p", parse_reading("value")).select("route", "place", "seen", "value", "_p.*")


def archived(rows: DataFrame) -> DataFrame:
    """Each different reading once, with the rows of each route that hold it and when it was first seen."""
    by = lambda route: F.count(F.when(F.col("route") == route, 1))
    return rows.where("reason is null").groupBy("id", "ts", "vc").agg(by("file").alias("file_rows"), by("topic").alias("topic_rows"), F.min("seen").alias("first_seen"))


def rejects(rows: DataFrame) -> DataFrame:
    """Rows that hold no reading, with where they came from and why."""
    return rows.where("reason is not null").select("route", "place", "seen", "value", "reason")
