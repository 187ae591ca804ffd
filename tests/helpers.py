from pyspark.sql import DataFrame, SparkSession

READING = "seq BIGINT, id STRING, ts BIGINT, vc INT"


def readings(spark: SparkSession, text: str, with_pt: bool = False) -> DataFrame:
    """Readings from ``id,ts,vc`` items separated by spaces, in arrival order."""
    rows = []
    for i, item in enumerate(text.split()):
        rid, ts, vc = item.split(",")
        rows.append((i, rid, int(ts), None if vc == "null" else int(vc)))
    df = spark.createDataFrame(rows, READING)
    if with_pt:
        from pyspark.sql import functions as F

        df = df.withColumn("pt", F.timestamp_seconds("ts")).withColumn("feed", F.lit(0))
    return df


def by_seq(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]
