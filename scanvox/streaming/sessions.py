"""Recording sessions of the live point topic.

The stream keeps one bit per message: a bitmap of the offsets already seen in
each stretch of a topic partition, so a message counts once however often it
is delivered, and however late.  What passes is added up by cells of time as
long as the gap between sessions.  No cell can hold the end of a session, so
sessions follow from the cells alone, and late messages need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scanvox.functions import rules as R
from scanvox.functions.messages import with_message_fields
from scanvox.sources.messages import MessageSource, read_message_stream

#: Seconds without a message that end a session.
GAP = 60
#: Offsets of one bitmap.
STRETCH = 1 << 15

CELLS = ("cell bigint, first bigint, last bigint, messages bigint, clean bigint, "
         "min_x double, max_x double, min_y double, max_y double")


def count_new(gap: int):
    """Function that adds up the messages of one stretch of offsets that were not seen before, by cells of ``gap`` seconds."""

    def run(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(STRETCH, np.uint8)
        found = pd.concat(pieces).drop_duplicates("place")
        new = found[seen[found.place] == 0]
        seen[new.place] = 1
        state.update((np.packbits(seen).tobytes(),))
        if len(new):
            yield new.assign(cell=new.micros // (gap * 1_000_000)).groupby("cell", as_index=False).agg(
                first=("micros", "min"), last=("micros", "max"), messages=("micros", "size"), clean=("clean", "sum"),
                min_x=("x", "min"), max_x=("x", "max"), min_y=("y", "min"), max_y=("y", "max"))

    return run


def session_cells(messages: DataFrame, gap: int = GAP) -> DataFrame:
    """Stream of additions to the cells of time; ``messages`` is the raw topic as a stream."""
    read = with_message_fields(messages.where(F.col("timestamp").isNotNull()))
    clean = F.col("msg_reason") == R.VALID
    rows = read.select("partition", F.floor(F.col("offset") / STRETCH).alias("stretch"), F.pmod("offset", F.lit(STRETCH)).alias("place"),
                       F.unix_micros("timestamp").alias("micros"), clean.cast("bigint").alias("clean"),
                       F.when(clean, F.col("msg_x")).alias("x"), F.when(clean, F.col("msg_y")).alias("y"))
    return rows.groupBy("partition", "stretch").applyInPandasWithState(
        count_new(gap), CELLS, "seen binary", "append", GroupStateTimeout.NoTimeout)


def start_cells(spark: SparkSession, source: MessageSource, store: str, checkpoint: str, available_now: bool = False,
                gap: int = GAP) -> StreamingQuery:
    """Keep the stored cells up to date with the raw topic; the same ``checkpoint`` resumes after a stop."""
    writer = (session_cells(read_message_stream(spark, source), gap).writeStream.format("parquet")
              .option("path", store).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """One row per cell of time that has messages, from everything added to it."""
    return spark.read.schema(CELLS).parquet(store).groupBy("cell").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"), F.sum("clean").alias("clean"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"), F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))


def sessions(cells: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions, split where a message comes more than ``gap`` seconds after the one before it.

    Numbering them takes all cells in order, which is one row a minute however
    many messages there are.
    """
    in_order = Window.orderBy("cell")
    begins = F.col("first") - F.lag("last").over(in_order) > gap * 1_000_000
    numbered = cells.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("messages").alias("messages"), F.sum("clean").alias("clean"), (F.sum("messages") - F.sum("clean")).alias("dirty"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"), F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y")).drop("session")
