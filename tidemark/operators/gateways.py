"""Status messages of the gateways: parsing, and periods of equal status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.intervals import interval_totals
from tidemark.operators.runs import number_runs

STATUS_TOPIC = "gateway-status"
_MESSAGE = r"\Agw([0-9]{2}) ([A-Za-z]+)\z"


def status_messages(records: DataFrame) -> DataFrame:
    """Valid messages of the status topic: ``gateway``, ``status`` in lower case, and their place in the topic.

    A valid message is ``gw``, two digits, a space and a status of ASCII letters.
    Works on tables and streams.
    """
    text = F.col("value").cast("string")
    return records.where((F.col("topic") == STATUS_TOPIC) & F.is_valid_utf8(text) & text.rlike(_MESSAGE)).select(
        F.regexp_extract(text, _MESSAGE, 1).cast("int").alias("gateway"),
        F.lower(F.regexp_extract(text, _MESSAGE, 2)).alias("status"),
        "timestamp",
        "partition",
        "offset",
    )


def status_periods(records: DataFrame, readings: DataFrame, bucket_s: int = 600) -> DataFrame:
    """Periods in which a gateway's messages agree, with the readings that its feed delivered meanwhile.

    A period ends where the gateway's next one starts; the last has no end.
    ``bucket_s`` is the stretch of one feed's arrivals that a task sorts at once.
    """
    messages = status_messages(records).withColumn("_us", F.unix_micros("timestamp"))
    runs = number_runs(messages, "gateway", ["_us", "partition", "offset"], "status", "period_no")
    periods = runs.groupBy("gateway", "period_no", "status").agg(F.min("_us").alias("_start"), F.count(F.lit(1)).alias("messages"))
    # each period also tells the one before it where that ends
    told = F.array(
        F.struct(F.col("period_no").alias("no"), F.struct("status", "_start", "messages").alias("own"), F.lit(None).cast("long").alias("end")),
        F.struct((F.col("period_no") - 1).alias("no"), F.lit(None).cast("struct<status:string,_start:long,messages:long>").alias("own"), F.col("_start").alias("end")),
    )
    periods = periods.select("gateway", F.explode(told).alias("_p")).groupBy("gateway", F.col("_p.no").alias("period_no"))
    periods = periods.agg(F.max("_p.own").alias("_own"), F.max("_p.end").alias("_end")).where("_own is not null")
    spans = periods.select("gateway", "period_no", "_own.*", "_end")
    arrivals = readings.select(F.col("feed").alias("gateway"), F.unix_micros("pt").alias("_us"))
    counted = interval_totals(arrivals, spans, "gateway", "_us", "_start", "_end", {"readings": F.lit(1)}, bucket_s * 1_000_000)
    return counted.select(
        "gateway",
        "period_no",
        "status",
        F.timestamp_micros("_start").alias("period_start"),
        F.timestamp_micros("_end").alias("period_end"),
        "messages",
        "readings",
    )
