"""Size-checked broadcasts and links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvox.operators.components import connected_components
from scanvox.sinks.workspace import Workspace

#: Most rows of a narrow table (ids and counts) that a join broadcasts.
BROADCAST_ROWS = 2_000_000
#: Most bytes, written as text, of a table with arrays that a join broadcasts.
BROADCAST_BYTES = 32 << 20


def if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a narrow table for broadcast when its counted rows are few enough."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def if_light(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast when its values, arrays included, take few bytes."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def linked_rows(space: Workspace, rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component_id, n_links)`` for every row, from links between distinct contents.

    ``rows`` has ``id`` and ``node``, null for a row that links with nothing;
    ``nodes`` has each content's smallest ``id`` and number of ``copies``;
    ``links`` has, from every task that compared a node, the rows it found
    (``links``) and the smallest node it reached (``to``).  Copies count as links.
    """
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "id", "copies").join(total, "node", "left")
             .join(connected_components(space, links.select("node", "to")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(names, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "node").join(found, "node", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``ids``; rows without an id stay."""
    ids = Workspace(df, "dropped").keep(ids)
    return df.join(if_small(ids, ids.count()), column, "left_anti")
