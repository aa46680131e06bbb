"""A typed table of all clean points, fed by the message stream.

The table is partitioned by the UTC day of each record and holds every point
once, however often its message was sent, landed or replayed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanvox.functions import rules as R
from scanvox.functions.messages import number_of, with_message_fields
from scanvox.sources.messages import MessageSource, read_message_stream

POINT = ("timestamp timestamp, x double, y double, z double, intensity double, "
         "red double, green double, blue double, classification bigint")
#: ``message`` is a digest of the text; ``batch`` names the micro-batch that brought the row.
STORED = f"{POINT}, message string, day date, batch string"


def typed_points(messages: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Valid messages as typed points with their UTC ``day`` and a digest of their text."""
    read = with_message_fields(messages, "value", rules).where(F.col("msg_reason") == R.VALID)
    return read.select(
        "timestamp", *[F.col(f"msg_{a}").alias(a) for a in "xyz"],
        F.when(F.col("msg_intensity_present"), F.col("msg_intensity")).alias("intensity"),
        *[number_of(F.col("_msg"), c).alias(c) for c in ("red", "green", "blue")],
        F.col("msg_class").alias("classification"), F.sha2("value", 256).alias("message"),
        F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")).alias("day"))


def add_points(points: DataFrame, batch: str, store: str) -> None:
    """Add the points that the store lacks, under the name of their micro-batch.

    A batch replayed after a failure replaces its own rows, so a stop at any
    moment neither loses nor doubles a point.  Only the days that occur in the
    batch are looked up.
    """
    spark = points.sparkSession
    points = points.dropDuplicates(["timestamp", "message"])
    days = [r.day for r in points.select("day").distinct().collect()]
    stored = read_store(spark, store).where(F.col("day").isin(days) & (F.col("batch") != batch))
    new = points.join(stored.select("timestamp", "message"), ["timestamp", "message"], "left_anti")
    (new.withColumn("batch", F.lit(batch)).repartition("day", F.pmod(F.xxhash64("message"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(store))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(store)


def start_store(spark: SparkSession, source: MessageSource, store: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Keep the store up to date with the raw topic; the same ``checkpoint`` resumes after a stop.

    One stream writes to a store at a time.
    """
    spark.createDataFrame([], STORED).write.mode("append").partitionBy("day", "batch").parquet(store)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    points = typed_points(read_message_stream(spark, source))
    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, number: add_points(rows, f"{stream}-{number}", store))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()
