"""Turning stored tables into topic messages.

Each Parquet table the ingest writes is routed to a topic by its name; point
tables are capped to their first rows; every row becomes one unkeyed JSON
message carrying exactly the properties its file has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import text as T
from scanvox.functions.messages import protect_nonfinite
from scanvox.operators.messages import METADATA_TOPIC, POINT_TOPIC
from scanvox.operators.ranking import first_n_per_group, global_position

#: Default number of rows published per point file.
ROW_CAP = 500_000
#: Name fragments (case-sensitive) that send a table to the metadata topic.
METADATA_MARKERS = ("metadata", "colorscale")
#: Point properties carried by a message, in order.
POINT_PROPERTIES = ("x", "y", "z", "intensity", "red", "green", "blue", "classification")


def table_name(source_file: Column) -> Column:
    """Name of the table the ingest writes for a PLY file: ``<stem>.parquet``."""
    return F.concat(T.stem(source_file), F.lit(".parquet"))


def topic_for(file_name: Column) -> Column:
    """Metadata topic for names containing a marker, point topic otherwise."""
    is_meta = F.lit(False)
    for marker in METADATA_MARKERS:
        is_meta = is_meta | file_name.contains(marker)
    return F.when(is_meta, F.lit(METADATA_TOPIC)).otherwise(F.lit(POINT_TOPIC))


def route_files(file_names: DataFrame) -> DataFrame:
    """One row per distinct ``file_name`` with its ``topic``."""
    return file_names.select("file_name").distinct().withColumn("topic", topic_for(F.col("file_name")))


def cap_rows_per_file(points: DataFrame, n: int = 0) -> DataFrame:
    """Keep the first ``n`` rows by ``vertex_index`` of each point file, or all without ``n``.

    Files routed to the metadata topic are never capped.  The cap never
    gathers a file into one task (see ``first_n_per_group``).
    """
    return first_n_per_group(points, "source_file", "vertex_index", n, capped=is_point_file())


def is_point_file() -> Column:
    """Whether the table written for ``source_file`` goes to the point topic."""
    return topic_for(table_name(F.col("source_file"))) == F.lit(POINT_TOPIC)


def _json_number(c: Column) -> Column:
    """A number as JSON text; floats are widened first so the value is exact."""
    return c.cast("double").cast("string")


def point_message(columns: list[str]) -> Column:
    """JSON object text with the point properties that are not null.

    A null means the file lacks the property, so the key is left out rather
    than written as null.  Integers may come out as ``3``; NaN and infinite
    values are written as bare ``NaN``/``Infinity`` tokens.
    """
    parts = []
    for p in POINT_PROPERTIES:
        if p in columns:
            c = F.col(p)
            text = _json_number(c) if p in ("x", "y", "z", "intensity") else c.cast("bigint").cast("string")
            parts.append(F.when(c.isNotNull(), F.concat(F.lit(f'"{p}":'), text)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def publish_messages(points: DataFrame, n: int = 0) -> DataFrame:
    """Messages for the capped point rows: topic, source_file, vertex_index, value."""
    capped = cap_rows_per_file(points, n)
    return capped.select(
        topic_for(table_name(F.col("source_file"))).alias("topic"),
        "source_file",
        "vertex_index",
        point_message(points.columns).alias("value"),
    )


def message_keys(messages: DataFrame) -> DataFrame:
    """The sorted keys of each message value, to check what each message carries."""
    keys = F.json_object_keys(protect_nonfinite(F.col("value")))
    return messages.select("topic", "source_file", F.array_sort(keys).alias("keys"))


def publish_order(points: DataFrame, n: int = 0) -> DataFrame:
    """Number the messages of the capped point rows in publishing order.

    Point topic first, then metadata; within a topic by table name (byte
    order), then source file, then ``vertex_index``.  ``seq`` runs from 0.
    """
    name = table_name(F.col("source_file"))
    keys = {
        "_topic_rank": F.when(topic_for(name) == F.lit(POINT_TOPIC), F.lit(0)).otherwise(F.lit(1)),
        "file_name": name,
    }
    numbered = global_position(points.select("source_file", "vertex_index"), "source_file", "vertex_index", keys,
                               n=n, capped=is_point_file())
    return numbered.select("file_name", "source_file", "vertex_index", "seq")


def class_message(class_id: Column, class_name: Column) -> Column:
    return F.to_json(F.struct(class_id.alias("class_id"), class_name.alias("class_name")))


def color_message(r: Column, g: Column, b: Column, position: Column) -> Column:
    return F.concat(
        F.lit('{"r":'), r.cast("string"), F.lit(',"g":'), g.cast("string"), F.lit(',"b":'), b.cast("string"),
        F.lit(',"position":'), _json_number(position), F.lit("}"),
    )
