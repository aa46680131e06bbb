"""From the whole landing folder to tables, and from those tables to the topics.

The landing folder holds ordinary and large PLY scans, class lists and colour
scales.  Its tables are written first; checks and messages then read what was
written, so they cover what later readers of the tables will find.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.operators import lookups as L
from scanvox.operators import publish as PB
from scanvox.plans.lookups import export_class_tables, export_color_tables
from scanvox.plans.ply import column_names, quoted, report_of, scan_files, table_schema, write_point_tables
from scanvox.session import job_folder
from scanvox.sinks.topics import TopicTarget, landed, send
from scanvox.sources.tables import read_table

#: Names of the PLY number types.
TYPE_NAMES = {"i1": "char", "u1": "uchar", "i2": "short", "u2": "ushort",
              "i4": "int", "u4": "uint", "f4": "float", "f8": "double"}


def ingest_scans(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Write a table per PLY scan, large or not, under ``root/tables``; returns what was written."""
    files = read_table(spark, folder, "ply_files").unionByName(read_table(spark, folder, "ply_large_files"))
    scans = scan_files(files)
    report_of(scans).write.parquet(f"{root}/files")
    return write_point_tables(spark, scans, spark.read.parquet(f"{root}/files"), f"{root}/tables")


def read_named(spark: SparkSession, folder: str, names: list[str], schema: str) -> DataFrame:
    """Rows of the tables ``names`` in ``folder`` with their ``file_name`` and ``row_index``."""
    if not names:
        return spark.createDataFrame([], f"{schema}, file_name string, row_index bigint")
    rows = spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in names])
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return rows.select("*", F.element_at(F.split(path, "/"), -2).alias("file_name"),
                       F.col("_metadata.row_index").alias("row_index"))


def scan_tables(spark: SparkSession, tables: DataFrame, folder: str) -> list[tuple[list, DataFrame]]:
    """Properties and rows of the written scan tables, one entry per distinct header.

    Only names reach the driver, which has to list the tables' files anyway.
    """
    groups = tables.groupBy("props").agg(F.collect_list("file_name").alias("names")).collect()
    return [(json.loads(g.props), read_named(spark, folder, g.names, table_schema(g.props))) for g in groups]


def profile(name: str, is_list: bool) -> Column:
    """Number of stored values, and minimum, maximum and mean of the finite ones."""
    column = F.col(quoted(name))
    finite = lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))
    if is_list:
        values = F.filter(column.cast("array<double>"), finite)
        total = F.sum(F.aggregate(values, F.lit(0.0), lambda a, b: a + b))
        return F.struct(F.coalesce(F.sum(F.size(column)), F.lit(0)).cast("long").alias("value_count"),
                        F.min(F.array_min(values)).alias("min_value"), F.max(F.array_max(values)).alias("max_value"),
                        F.try_divide(total, F.sum(F.size(values))).alias("mean_value"))
    value = column.cast("double")
    value = F.when(finite(value), value)
    return F.struct(F.count(column).alias("value_count"), F.min(value).alias("min_value"),
                    F.max(value).alias("max_value"), F.avg(value).alias("mean_value"))


def ply_ingest_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Every header property of every written scan table, with its type and a profile of the stored values."""
    root = job_folder(spark, "ply-properties")
    tables = ingest_scans(spark, folder, root)
    names, profiles = [], []
    for props, rows in scan_tables(spark, tables, f"{root}/tables"):
        names += [(json.dumps(props), k, name, TYPE_NAMES[t] if isinstance(t, str) else f"list {TYPE_NAMES[t[2]]}")
                  for k, (name, t) in enumerate(props)]
        found = rows.groupBy("file_name").agg(
            F.count("*").alias("rows"), F.array(*[profile(name, not isinstance(t, str)) for name, (_, t) in zip(column_names(props), props, strict=True)]).alias("p"))
        profiles.append(found.select("file_name", "rows", F.posexplode("p").alias("position", "p"))
                        .select("file_name", "rows", "position", "p.*"))
    headers = spark.createDataFrame(names, "props string, position int, property string, type string")
    listed = tables.join(headers, "props")
    if not profiles:
        profiles = [spark.createDataFrame([], "file_name string, rows long, position int, value_count long, "
                                              "min_value double, max_value double, mean_value double")]
    return listed.join(reduce(DataFrame.unionByName, profiles), ["file_name", "position"], "left").select(
        "file_name", "path", "position", "property", "type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count"), "min_value", "max_value", "mean_value")


def row_message(props: list) -> Column:
    """JSON object with every header property of a scan table's row, numbers exact."""

    def text(column: Column, t: str | list) -> Column:
        if isinstance(t, list):
            return F.concat(F.lit("["), F.array_join(F.transform(column, lambda v: text(v, t[2])), ","), F.lit("]"))
        return (column.cast("double") if t[0] == "f" else column).cast("string")

    parts = [F.concat(F.lit(json.dumps(name) + ":"), text(F.col(quoted(column)), t))
             for column, (name, t) in zip(column_names(props), props, strict=True)]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def publish_ingested_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table of the landing folder, then send each of their rows as one message.

    Where several inputs write a table of one name, class lists replace scans
    and colour scales replace both.  Messages land in ``topics`` under a new job
    folder; ``report`` beside it has the rows, delivered and failed messages of
    each table.  Returns the messages as landed.
    """
    root = job_folder(spark, "publish-tables")
    scans = ingest_scans(spark, folder, root)
    lines, docs = read_table(spark, folder, "class_lines"), read_table(spark, folder, "color_scale_docs")
    export_class_tables(spark, L.class_tables(lines), lines, f"{root}/classes")
    export_color_tables(L.color_tables(docs), f"{root}/colorscales", docs)
    written = L.lookup_report(lines, docs).where("exported").select("kind", "output_file").distinct().collect()
    colors = {r.output_file for r in written if r.kind == "colorscale"}
    classes = {r.output_file for r in written if r.kind == "classes"} - colors

    scans = scans.where(~F.col("file_name").isin(*colors, *classes)) if colors or classes else scans
    parts = [rows.select("file_name", F.col("vertex_index").alias("row_no"), row_message(props).alias("value"))
             for props, rows in scan_tables(spark, scans, f"{root}/tables")]
    parts.append(read_named(spark, f"{root}/classes", sorted(classes), "class_id bigint, class_name string").select(
        "file_name", F.lit(None).cast("long").alias("row_no"),
        PB.class_message(F.col("class_id"), F.col("class_name")).alias("value")))
    steps = read_named(spark, f"{root}/colorscales", sorted(colors), "r bigint, g bigint, b bigint, position double")
    parts.append(steps.select("file_name", F.col("row_index").alias("row_no"),
                              PB.color_message(*[F.col(c) for c in ("r", "g", "b", "position")]).alias("value")))
    messages = reduce(DataFrame.unionByName, parts).withColumn("topic", PB.topic_for(F.col("file_name")))
    target = TopicTarget(folder=f"{root}/topics")
    send(messages, target)

    sent = landed(spark, target)
    rows = scans.select("file_name", F.col("vertices").alias("rows")).unionByName(
        reduce(DataFrame.unionByName, [p.select("file_name") for p in parts[-2:]]).groupBy("file_name").agg(
            F.count("*").alias("rows")))
    delivered = sent.groupBy("file_name").agg(F.count("*").alias("delivered"))
    rows.join(delivered, "file_name", "left").select(
        "file_name", "rows", F.coalesce("delivered", F.lit(0)).alias("delivered"),
        (F.col("rows") - F.coalesce("delivered", F.lit(0))).alias("failed")).write.parquet(f"{root}/report")
    return sent.select("topic", "file_name", "row_no", "value")
