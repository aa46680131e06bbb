"""Sending messages to topics.

With ``bootstrap_servers`` set, messages go to Kafka through Spark's Kafka
sink (the connector must be on the classpath).  Otherwise they land in a
folder laid out like a topic landing: one sub-folder per topic, holding the
message ``value`` and the ``file_name`` it came from.  Either way the write
is one distributed job; it succeeds as a whole or raises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TopicTarget:
    folder: str | None = None
    bootstrap_servers: str | None = None

    def __post_init__(self):
        if (self.folder is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of folder or bootstrap_servers")


def send(messages: DataFrame, target: TopicTarget) -> None:
    """Send unkeyed messages (columns ``topic``, ``value``, optionally ``file_name``)."""
    if target.bootstrap_servers is not None:
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target.bootstrap_servers).save())
        return
    messages.write.mode("append").partitionBy("topic").parquet(target.folder)


def landed(spark, target: TopicTarget) -> DataFrame:
    """Messages landed in a topic folder."""
    return spark.read.parquet(target.folder)
