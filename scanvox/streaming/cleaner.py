"""The streaming cleaner: tag every raw point message and deliver both branches.

Each message is validated on its own, so the stream keeps no state and needs
no shuffle: source, one projection, sinks (a landing of few large files may
ask the source to spread each micro-batch, see ``MessageSource``).  Two
sinks run as two queries, each with its own checkpoint, so each restarts
from where it stopped and writes every record exactly once (file sinks) or
at least once (Kafka):

* a topic sink: clean records to ``lidar-clean``, dirty ones to
  ``lidar-dirty``, the tagged JSON text as the message value;
* a folder sink: the tagged text as JSON lines, one folder per branch
  (``branch=clean`` and ``branch=dirty``).

``start_single_read_cleaner`` is the alternative that reads each micro-batch
once and writes both outputs from ``foreachBatch``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanvox.functions import rules as R
from scanvox.operators import messages as M
from scanvox.session import allow_repeated_json_keys
from scanvox.sinks.topics import TopicTarget
from scanvox.sources.messages import MessageSource, read_message_stream


@dataclass(frozen=True)
class CleanerOutputs:
    """Where the cleaner writes: topics, branch folders and checkpoints."""

    topics: TopicTarget
    folders: str
    checkpoints: str


def tagged_stream(spark: SparkSession, source: MessageSource, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """The raw topic with ``branch`` (clean/dirty), ``clean_reason`` and ``tagged`` text."""
    allow_repeated_json_keys(spark)
    tagged = M.tag_records(read_message_stream(spark, source), rules)
    return tagged.withColumn("branch", F.col("clean_result"))


def as_topic_records(tagged: DataFrame) -> DataFrame:
    """Unkeyed records for the output topics: ``topic`` and ``value``."""
    topic = F.when(F.col("branch") == F.lit(R.CLEAN), F.lit(M.CLEAN_TOPIC)).otherwise(F.lit(M.DIRTY_TOPIC))
    return tagged.select(topic.alias("topic"), F.col("tagged").alias("value"))


def as_lines(tagged: DataFrame) -> DataFrame:
    """One JSON line per record.

    A valid JSON text cannot hold a raw line break inside a string, so line
    breaks are white space between tokens and become spaces.
    """
    return tagged.select("branch", F.regexp_replace("tagged", "[\\r\\n]", " ").alias("value"))


def start_topic_sink(tagged: DataFrame, target: TopicTarget, checkpoint: str, available_now: bool) -> StreamingQuery:
    records = as_topic_records(tagged)
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    if target.bootstrap_servers is not None:
        return writer.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers).start()
    return writer.format("parquet").partitionBy("topic").option("path", target.folder).start()


def start_folder_sink(tagged: DataFrame, folder: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = as_lines(tagged).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.format("text").partitionBy("branch").option("path", folder).start()


def start_cleaner(
    spark: SparkSession,
    source: MessageSource,
    outputs: CleanerOutputs,
    available_now: bool = False,
    rules: R.Rules = R.DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Start the topic and folder sinks of the cleaner; returns both queries.

    With ``available_now`` each query processes what has arrived and stops;
    otherwise they run continuously with a 60-second trigger.  Restarting
    with the same ``outputs`` resumes from the checkpoints.
    """
    tagged = tagged_stream(spark, source, rules)
    return [
        start_topic_sink(tagged, outputs.topics, f"{outputs.checkpoints}/topics", available_now),
        start_folder_sink(tagged, outputs.folders, f"{outputs.checkpoints}/folders", available_now),
    ]


def write_batch(tagged: DataFrame, batch_id: int, outputs: CleanerOutputs) -> None:
    """Write one micro-batch to both outputs of the cleaner.

    Each batch goes to its own ``batch=<id>`` folders with overwrite, so a
    batch replayed after a failure replaces its earlier, possibly partial,
    output: the folders stay exactly-once.  Kafka records of a replayed
    batch may be sent twice (at-least-once, as any Kafka sink).
    """
    tagged = tagged.persist()
    try:
        records = as_topic_records(tagged)
        if outputs.topics.bootstrap_servers is not None:
            (records.write.format("kafka")
             .option("kafka.bootstrap.servers", outputs.topics.bootstrap_servers).save())
        else:
            records.write.mode("overwrite").partitionBy("topic").parquet(
                f"{outputs.topics.folder}/batch={batch_id}")
        as_lines(tagged).write.mode("overwrite").partitionBy("branch").text(f"{outputs.folders}/batch={batch_id}")
    finally:
        tagged.unpersist()


def start_single_read_cleaner(
    spark: SparkSession,
    source: MessageSource,
    outputs: CleanerOutputs,
    available_now: bool = False,
    rules: R.Rules = R.DEFAULT_RULES,
) -> StreamingQuery:
    """Run the cleaner as one query that reads the source once per micro-batch.

    Both outputs are written from ``foreachBatch`` (see ``write_batch``);
    compared with ``start_cleaner`` this halves the reads of the source,
    at the price of holding each micro-batch in executor memory while it is
    written twice.
    """
    tagged = tagged_stream(spark, source, rules)
    writer = tagged.writeStream.option("checkpointLocation", f"{outputs.checkpoints}/single").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, outputs)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``available_now`` queries to finish; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def read_branch_lines(spark: SparkSession, folders: str) -> DataFrame:
    """Lines written by the folder sink, with the branch folder they were found in."""
    return spark.read.text(folders).select("branch", F.col("value").alias("line"))
