"""Publishing the ingested tables as JSON messages on the two topics.

Point tables (``<stem>.parquet`` per PLY file, from ``scan_points``) go to
``lidar-stream`` capped to their first rows, unless their name marks them as
metadata; class and colour lookups go to ``lidar-metadata`` uncapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.operators import lookups as L
from scanvox.operators import publish as PB
from scanvox.operators.messages import POINT_TOPIC
from scanvox.session import job_folder
from scanvox.sinks.topics import TopicTarget, landed, send
from scanvox.sources.tables import read_table


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scan_points")


def _lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "class_lines")
    docs = read_table(spark, folder, "color_scale_docs")
    return L.lookup_report(lines, docs)


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every table the ingest writes, by its name."""
    scans = _points(spark, folder).select(PB.table_name(F.col("source_file")).alias("file_name"))
    lookups = _lookup_names(spark, folder).select(F.col("output_file").alias("file_name"))
    return PB.route_files(scans.unionByName(lookups)).select("file_name", "topic")


def cap_rows_per_file(spark: SparkSession, folder: str, n: int = PB.ROW_CAP) -> DataFrame:
    """Point rows kept for publishing: the first ``n`` of each point file."""
    return PB.cap_rows_per_file(_points(spark, folder), n).select("source_file", "vertex_index")


def publish_messages(spark: SparkSession, folder: str, n: int = PB.ROW_CAP) -> DataFrame:
    """One JSON message per kept point row, for its topic."""
    return PB.publish_messages(_points(spark, folder), n)


def union_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The keys each published point message carries; files differ in schema."""
    return PB.message_keys(publish_messages(spark, folder))


def publish_order(spark: SparkSession, folder: str, n: int = PB.ROW_CAP) -> DataFrame:
    """Published point messages numbered in publishing order."""
    return PB.publish_order(_points(spark, folder), n)


def outgoing_messages(spark: SparkSession, folder: str, n: int = PB.ROW_CAP) -> DataFrame:
    """Every message the publisher sends: topic, file_name, value."""
    scans = PB.publish_messages(_points(spark, folder), n).select(
        "topic", PB.table_name(F.col("source_file")).alias("file_name"), "value"
    )
    classes = L.class_tables(read_table(spark, folder, "class_lines")).select(
        PB.topic_for(F.col("output_file")).alias("topic"),
        F.col("output_file").alias("file_name"),
        PB.class_message(F.col("class_id"), F.col("class_name")).alias("value"),
    )
    colors = L.color_tables(read_table(spark, folder, "color_scale_docs")).select(
        PB.topic_for(F.col("output_file")).alias("topic"),
        F.col("output_file").alias("file_name"),
        PB.color_message(F.col("r"), F.col("g"), F.col("b"), F.col("position")).alias("value"),
    )
    return scans.unionByName(classes).unionByName(colors)


def publish_tables(spark: SparkSession, folder: str, target: TopicTarget, n: int = PB.ROW_CAP) -> DataFrame:
    """Send every message and return the per-file publishing report."""
    send(outgoing_messages(spark, folder, n), target)
    delivered = (
        landed(spark, target).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_delivered"))
        if target.folder is not None else None
    )
    return publish_report_of(spark, folder, n, delivered)


def publish_report_of(spark: SparkSession, folder: str, n: int, delivered: DataFrame | None) -> DataFrame:
    """Rows available, selected, delivered and failed per published file.

    For a scan table the available rows are those of every PLY file with its
    stem; a lookup's are the rows it exports (0 when it is not exported).
    Only point-topic tables are capped.  Without a delivery count (a Kafka
    write, which succeeds whole or raises) delivered equals selected.
    """
    # The cap keeps exactly min(rows, n) rows of each point file, so the
    # selected rows follow from one count per source file.
    per_file = _points(spark, folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    name = PB.table_name(F.col("source_file"))
    is_capped = (PB.topic_for(name) == F.lit(POINT_TOPIC)) & F.lit(n > 0)
    kept = F.when(is_capped, F.least(F.col("rows"), F.lit(n))).otherwise(F.col("rows"))
    scans = per_file.groupBy(name.alias("file_name")).agg(
        F.sum("rows").alias("rows_available"), F.sum(kept).alias("rows_selected")
    )
    lookups = _lookup_names(spark, folder).select(
        F.col("output_file").alias("file_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_available"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_selected"),
    ).groupBy("file_name").agg(F.sum("rows_available").alias("rows_available"),
                               F.sum("rows_selected").alias("rows_selected"))
    files = scans.unionByName(lookups).withColumn("topic", PB.topic_for(F.col("file_name")))
    if delivered is None:
        files = files.withColumn("rows_delivered", F.col("rows_selected"))
    else:
        files = files.join(delivered, "file_name", "left").withColumn(
            "rows_delivered", F.coalesce(F.col("rows_delivered"), F.lit(0)).cast("bigint")
        )
    return files.select(
        "file_name", "topic",
        F.col("rows_available").cast("bigint").alias("rows_available"),
        F.coalesce(F.col("rows_selected"), F.lit(0)).cast("bigint").alias("rows_selected"),
        "rows_delivered",
        (F.coalesce(F.col("rows_selected"), F.lit(0)) - F.col("rows_delivered")).cast("bigint").alias("rows_failed"),
    )


def publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish to a topic landing folder and report per file what was delivered."""
    return publish_tables(spark, folder, TopicTarget(folder=job_folder(spark, "topics")))


def publish_scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish everything to a topic landing folder; returns the messages as landed.

    The per-file report (rows available, selected, delivered, failed) is
    written next to the landing as ``report``.
    """
    root = job_folder(spark, "publish")
    target = TopicTarget(folder=f"{root}/topics")
    publish_tables(spark, folder, target).write.mode("overwrite").parquet(f"{root}/report")
    return landed(spark, target).select("topic", "file_name", "value")



CAP_ROWS_PER_FILE_SQL = """
WITH r AS (
  SELECT source_file, vertex_index,
    regexp_extract(source_file, '([^/]*)$', 1) AS name
  FROM scan_points),
s AS (
  SELECT *, CASE WHEN name LIKE '%.%' THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END || '.parquet' AS file_name
  FROM r),
t AS (
  SELECT *, CASE WHEN file_name LIKE '%metadata%' OR file_name LIKE '%colorscale%' THEN 'lidar-metadata'
                 ELSE 'lidar-stream' END AS topic,
    row_number() OVER (PARTITION BY source_file ORDER BY vertex_index) AS rn
  FROM s)
SELECT source_file, vertex_index FROM t WHERE topic = 'lidar-metadata' OR rn <= 500000
"""

PUBLISH_ORDER_SQL = f"""
WITH c AS ({CAP_ROWS_PER_FILE_SQL}),
n AS (
  SELECT source_file, vertex_index,
    CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%'
         THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1)
         ELSE regexp_extract(source_file, '([^/]*)$', 1) END || '.parquet' AS file_name
  FROM c)
SELECT file_name, source_file, vertex_index,
  row_number() OVER (ORDER BY CASE WHEN file_name LIKE '%metadata%' OR file_name LIKE '%colorscale%' THEN 1 ELSE 0 END,
                              file_name COLLATE "C", source_file COLLATE "C", vertex_index) - 1 AS seq
FROM n
"""

_STEM_SQL = """CASE WHEN regexp_extract({p}, '([^/]*)$', 1) LIKE '%.%'
  THEN regexp_extract(regexp_extract({p}, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1)
  ELSE regexp_extract({p}, '([^/]*)$', 1) END"""

ROUTE_FILES_SQL = f"""
WITH names AS (
  SELECT {_STEM_SQL.format(p="source_file")} || '.parquet' AS file_name FROM scan_points
  UNION SELECT {_STEM_SQL.format(p="path")} || '_metadata.parquet' FROM class_lines
  UNION SELECT {_STEM_SQL.format(p="path")} || '_colorscale.parquet' FROM color_scale_docs)
SELECT DISTINCT file_name,
  CASE WHEN file_name LIKE '%metadata%' OR file_name LIKE '%colorscale%' THEN 'lidar-metadata'
       ELSE 'lidar-stream' END AS topic
FROM names
"""

UNION_MESSAGES_SQL = f"""
WITH c AS ({CAP_ROWS_PER_FILE_SQL}),
p AS (
  SELECT DISTINCT s.source_file, s.vertex_index,
    list_sort(list_filter(['x', 'y', 'z', 'intensity', 'red', 'green', 'blue', 'classification'],
      lambda name, i: [s.x, s.y, s.z, s.intensity, s.red, s.green, s.blue, s.classification][i] IS NOT NULL)) AS keys,
    {_STEM_SQL.format(p="s.source_file")} || '.parquet' AS file_name
  FROM scan_points s)
SELECT CASE WHEN p.file_name LIKE '%metadata%' OR p.file_name LIKE '%colorscale%' THEN 'lidar-metadata'
            ELSE 'lidar-stream' END AS topic,
  c.source_file, p.keys
FROM c JOIN p ON c.source_file = p.source_file AND c.vertex_index = p.vertex_index
"""
