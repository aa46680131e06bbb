"""Raw message sources: a Kafka topic or a landing folder of message files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.operators.messages import POINT_TOPIC

#: Columns of a landed message record.
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"


@dataclass(frozen=True)
class MessageSource:
    """Where raw messages arrive.

    Either a Kafka cluster (``bootstrap_servers``), or a folder where message
    records land as Parquet files with the columns of ``MESSAGE_SCHEMA``
    (``file_pattern`` picks which files of the folder to read).
    """

    folder: str | None = None
    file_pattern: str | None = None
    bootstrap_servers: str | None = None
    topic: str = POINT_TOPIC
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    #: Spread each micro-batch over at least this many tasks (a round-robin
    #: shuffle); for landings of few large files.  Kafka sources already
    #: read one task per topic partition and leave it unset.
    min_partitions: int | None = None


def read_message_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Stream the raw topic as ``topic, partition, offset, timestamp, value``.

    Rows of other topics are dropped; timestamps play no part, so late rows
    are kept like any other.  Rate limits bound the size of each micro-batch.
    """
    if source.bootstrap_servers is not None:
        # Consumer groups are named "<topic>-cleaner-..."; a prefix rather
        # than a fixed group id, because queries sharing a group id would
        # each receive only part of the topic.
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("groupIdPrefix", f"{source.topic}-cleaner"))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        raw = reader.load().select(
            "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value")
        )
    else:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if source.file_pattern:
            reader = reader.option("pathGlobFilter", source.file_pattern)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        raw = reader.parquet(source.folder)
    raw = raw.filter(F.col("topic") == F.lit(source.topic))
    return raw.repartition(source.min_partitions) if source.min_partitions else raw
