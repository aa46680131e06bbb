"""Streaming jobs over the landed messages table, run until caught up.

The ``lidar_messages`` table is read as a file stream, which is how a
landing folder of message files is consumed; each job runs with an
``availableNow`` trigger and returns what its sinks wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.session import job_folder
from scanvox.sinks.topics import TopicTarget
from scanvox.sources.messages import MessageSource, read_message_stream
from scanvox.sources.tables import read_table, table_path
from scanvox.streaming import cleaner as C
from scanvox.streaming.sessions import read_cells, sessions, start_cells
from scanvox.streaming.store import read_store, start_store
from scanvox.streaming.voxel_map import read_map, start_map


def table_source(spark: SparkSession, folder: str) -> MessageSource:
    """The stored messages table, a single file or a folder of part files, as a stream source.

    A stream takes a plain path for a folder; a pattern that only this table
    matches works for both.
    """
    path = table_path(folder, "lidar_messages")
    return MessageSource(folder=f"{path[:-1]}[{path[-1]}]")


def _outputs(spark: SparkSession, name: str) -> C.CleanerOutputs:
    root = job_folder(spark, name)
    return C.CleanerOutputs(TopicTarget(folder=f"{root}/topics"), f"{root}/folders", f"{root}/checkpoints")


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw point-topic record delivered by the stream source."""
    root = job_folder(spark, "stream-source")
    q = (read_message_stream(spark, table_source(spark, folder)).writeStream.format("parquet")
         .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    C.run_until_caught_up([q])
    return spark.read.parquet(f"{root}/out").select("topic", "partition", "offset", "timestamp", "value")


def stream_clean_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed message tagged and routed to the clean or dirty branch."""
    root = job_folder(spark, "stream-split")
    tagged = C.tagged_stream(spark, table_source(spark, folder))
    q = (tagged.select("partition", "offset", "branch", "tagged").writeStream.format("parquet")
         .partitionBy("branch").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    C.run_until_caught_up([q])
    return spark.read.parquet(f"{root}/out").select("partition", "offset", "branch", "tagged")


def stream_topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Records the cleaner writes to the clean and dirty topics."""
    out = _outputs(spark, "stream-topics")
    tagged = C.tagged_stream(spark, table_source(spark, folder))
    C.run_until_caught_up([C.start_topic_sink(tagged, out.topics, f"{out.checkpoints}/topics", True)])
    return spark.read.parquet(out.topics.folder).select("topic", "value")


def stream_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the cleaner writes to its clean and dirty folders."""
    out = _outputs(spark, "stream-files")
    tagged = C.tagged_stream(spark, table_source(spark, folder))
    C.run_until_caught_up([C.start_folder_sink(tagged, out.folders, f"{out.checkpoints}/folders", True)])
    return C.read_branch_lines(spark, out.folders)


def clean_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full cleaner (topics and folders) and return the topic records."""
    out = _outputs(spark, "cleaner")
    C.run_until_caught_up(C.start_cleaner(spark, table_source(spark, folder), out, available_now=True))
    return spark.read.parquet(out.topics.folder).select("topic", "value")


def land_in_two_arrivals(spark: SparkSession, folder: str, landing: str):
    """Return two callables that each land one half of the table in ``landing``."""
    msgs = read_table(spark, folder, "lidar_messages")
    lo, hi = msgs.agg(F.min("partition"), F.max("partition")).first()
    cut = (lo + hi) // 2 if lo is not None else 0
    first = msgs.filter(F.col("partition") <= cut)
    rest = msgs.filter((F.col("partition") > cut) | F.col("partition").isNull())
    return (lambda: first.write.mode("append").parquet(landing),
            lambda: rest.write.mode("append").parquet(landing))


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Branch lines of a cleaner that stops between two arrivals and resumes from its checkpoints.

    The table lands in two parts, the lower topic partitions first; no row is
    lost or written twice.
    """
    root = job_folder(spark, "stream-restart")
    landing = f"{root}/landing"
    outputs = C.CleanerOutputs(TopicTarget(folder=f"{root}/topics"), f"{root}/folders", f"{root}/checkpoints")
    source = MessageSource(folder=landing)
    arrive_first, arrive_rest = land_in_two_arrivals(spark, folder, landing)
    arrive_first()
    C.run_until_caught_up(C.start_cleaner(spark, source, outputs, available_now=True))
    arrive_rest()
    C.run_until_caught_up(C.start_cleaner(spark, source, outputs, available_now=True))
    return C.read_branch_lines(spark, outputs.folders)


def clean_point_store(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bring the daily table of clean points up to date with the landed messages and return it.

    ``location`` names the table and keeps its checkpoint beside it; without
    one the table lies in a new job folder.
    """
    location = location or f"{job_folder(spark, 'point-store')}/points"
    C.run_until_caught_up([start_store(spark, table_source(spark, folder), location, f"{location}-checkpoint", True)])
    return read_store(spark, location).select("day", "timestamp", "x", "y", "z", "intensity", "red", "green", "blue",
                                              "classification")


def voxel_map_updates(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Bring the stored voxel map up to date with the landed PLY files, large ones too, and return it.

    ``location`` names the map and keeps its checkpoint beside it; without one
    the map lies in a new job folder.
    """
    location = location or f"{job_folder(spark, 'voxel-map')}/map"
    tables = [table_path(folder, name) for name in ("ply_files", "ply_large_files")]
    C.run_until_caught_up([start_map(spark, tables, location, f"{location}-checkpoint", True)])
    return read_map(spark, location)


def capture_sessions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Recording sessions of the landed point messages: when, how much, how much of it usable, and where.

    ``location`` keeps the counts, and its checkpoint beside it; without one
    they lie in a new job folder.
    """
    location = location or f"{job_folder(spark, 'sessions')}/cells"
    C.run_until_caught_up([start_cells(spark, table_source(spark, folder), location, f"{location}-checkpoint", True)])
    return sessions(read_cells(spark, location))
