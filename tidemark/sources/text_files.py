"""Text files as lines, and generated rows.

``read_text_lines`` reads every file of a folder once and numbers its lines.
Line numbers need the lines before them, so a file is the unit of work: each
file is read whole by one task, split at ``\\n`` only (a ``\\r`` stays part of
its line) and exploded with positions.  Files are many and bounded in size
(landed batches, notes), so the folder still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _numbered_lines(raw: DataFrame, with_landed_at: bool) -> DataFrame:
    files = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )
    # a final newline ends the last line rather than starting an empty one
    body = F.regexp_replace("value", "\n\\z", "")
    lines = files.select(
        "file",
        "landed_at",
        F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1)).alias("_l"),
    ).select("file", "landed_at", F.posexplode("_l").alias("_i", "value"))
    cols = ["file", (F.col("_i") + 1).cast("int").alias("line_no")]
    if with_landed_at:
        cols.append("landed_at")
    return lines.select(*cols, "value")


def read_text_lines(spark: SparkSession, folder: str, with_landed_at: bool = False) -> DataFrame:
    """``file, line_no, value`` (plus ``landed_at``, the file's modification time)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return _numbered_lines(raw, with_landed_at)


def landed_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a landing folder as a stream of ``file, line_no, landed_at, value``.

    Each file is read once, whole, when it first appears; with a checkpoint a
    restarted query continues with the files it has not seen.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _numbered_lines(reader.text(folder, wholetext=True), with_landed_at=True)


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New text files of a landing folder as a stream of lines, with the file path."""
    return spark.readStream.text(folder).select(F.col("_metadata.file_path").alias("file"), "value")
