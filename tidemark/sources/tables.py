"""Batch and stream readers for the sensor tables.

Each table is a Parquet file or folder named ``<name>.parquet`` below a base
folder.  Readers select only the columns a job needs, so Catalyst prunes the
scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("pt", T.TimestampType()),
        T.StructField("feed", T.IntegerType()),
    ]
)

RAINFALL_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("mm", T.IntegerType()),
        T.StructField("pt", T.TimestampType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

REGISTRATIONS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_no", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("river", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

INSPECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("inspection_id", T.LongType()),
        T.StructField("sensor_no", T.LongType()),
        T.StructField("inspector", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("inspected_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "rainfall": RAINFALL_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
    "inspections": INSPECTIONS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, at any URI that Spark reads, is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table as a batch DataFrame with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table as a stream: every Parquet file named ``<name>.parquet`` or below
    a ``<name>.parquet`` folder is read once, in the order files appear."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def stream_folder(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landing folder of Parquet files as a stream; each file is read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rainfall")
