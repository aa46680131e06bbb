"""Jobs over raw PLY files (the ``ply_files`` table: path, modification_time, length, content)."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.functions import rules as R
from scanvox.functions import text as T
from scanvox.operators import ply
from scanvox.operators import points as P
from scanvox.operators import voxels as V
from scanvox.session import job_folder
from scanvox.sinks.files import name_tables, overwrite_and_read_back
from scanvox.sources.tables import read_table

# Spark types for PLY scalar types when a table keeps every header property;
# unsigned types widen as they do when Parquet is read.
SPARK_TYPES = {"i1": "tinyint", "u1": "smallint", "i2": "smallint", "u2": "int",
               "i4": "int", "u4": "bigint", "f4": "float", "f8": "double"}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ply_files")


def _ply_only(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").endswith(".ply"))


def ply_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vertex of every readable PLY file, with the standard properties."""
    return ply.decode_vertices(_files(spark, folder))


def scan_files(files: DataFrame) -> ply.ScanFiles:
    """The ``.ply`` files of a table of files, prepared for reports and decoding."""
    return ply.ScanFiles(_ply_only(files))


def report_of(scans: ply.ScanFiles) -> DataFrame:
    """Per file: path, stem, status (``ok``/``error``) and vertices."""
    return scans.status().select(
        "path",
        F.regexp_replace(T.file_name(F.col("path")), "\\.ply$", "").alias("stem"),
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.col("vertices").cast("bigint").alias("vertices"),
    )


def file_report(files: DataFrame) -> DataFrame:
    """The report of the ``.ply`` files of a table of files."""
    return report_of(scan_files(files))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files found, files converted, and whether the whole run succeeded."""
    report = file_report(_files(spark, folder))
    return report.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "ok").alias("converted"),
    ).withColumn("success", (F.col("files") > 0) & (F.col("converted") == F.col("files")))


def spark_type(ply_type: str | list) -> str:
    """Column type of a header property; a list becomes an array of its items."""
    return SPARK_TYPES[ply_type] if isinstance(ply_type, str) else f"array<{SPARK_TYPES[ply_type[2]]}>"


def column_names(props: list) -> list[str]:
    """Column of each header property in its table.

    A property keeps its name unless an earlier column has it, in any case, or
    it is a name that the tables use themselves; then a number is added.
    """
    taken, names = {"vertex_index", "file_name", "row_index"}, []
    for prop, _ in props:
        name, k = prop, 2
        while name.lower() in taken:
            name, k = f"{prop}_{k}", k + 1
        taken.add(name.lower())
        names.append(name)
    return names


def write_point_tables(spark: SparkSession, scans: ply.ScanFiles, report: DataFrame, out: str) -> DataFrame:
    """Write each readable file's vertices, with all its header properties, as ``<stem>.parquet``.

    Returns the written tables: ``file_name``, ``path``, ``props`` (the header's
    properties as JSON; :func:`column_names` has their columns) and
    ``vertices``.  ``vertex_index`` keeps the row order of the file.

    One pass over the contents sorts the undecoded parts of all files by
    header into ``<out>-parts``.  The files of each header are then one
    distributed write with one schema, which reads its own parts only; there
    are as many as distinct headers, a handful, and they run as concurrent
    jobs.  Of readable files sharing a stem (``report`` says which are), the
    greatest path wins.  Files without vertices get an empty table, written one
    by one; they are rare.
    """
    winners = report.filter(F.col("status") == "ok").groupBy("stem").agg(F.max("path").alias("path"))
    name = F.concat(F.col("stem"), F.lit(".parquet"))
    (scans.status().join(winners, "path").select(name.alias("file_name"), "path", "props", "vertices")
     .write.parquet(f"{out}-headers"))
    tables = spark.read.parquet(f"{out}-headers")
    parts = scans.parts().join(tables.select("path", "file_name"), "path").withColumn("header", F.md5("props"))
    parts.write.partitionBy("header").parquet(f"{out}-parts")
    stored = spark.read.schema(parts.schema).parquet(f"{out}-parts")
    groups = tables.groupBy("props").agg(
        F.collect_list(F.when(F.col("vertices") == 0, F.col("file_name"))).alias("empty"))

    def write_group(props: str, empty: list[str]) -> None:
        header = json.loads(props)
        own = stored.where(F.col("header") == F.md5(F.lit(props)))
        rows = ply.decode_parts(own.withColumn("path", F.col("file_name")), [(n, spark_type(t)) for n, t in header], column_names(header),
                                file_column="file_name")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(out))
        # A partitioned write creates no folder for a file without vertices.
        for file_name in empty:
            spark.createDataFrame([], table_schema(props)).write.mode("overwrite").parquet(f"{out}/file_name={file_name}")

    todo = [(r.props, list(r.empty)) for r in groups.collect()]
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(todo)))) as pool:
        for done in [pool.submit(write_group, props, empty) for props, empty in todo]:
            done.result()
    name_tables(spark, out, "file_name")
    return tables


def quoted(name: str) -> str:
    """A column name as Spark SQL reads it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def table_schema(props: str) -> str:
    """Schema of the table written for files whose header has ``props``."""
    header = json.loads(props)
    return ", ".join(["vertex_index bigint"] + [f"{quoted(c)} {spark_type(t)}" for c, (_, t) in zip(column_names(header), header, strict=True)])


def ingest_ply_files(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every PLY file to a table and report each file's outcome.

    Under a new job folder: ``tables/<stem>.parquet`` per file,
    ``files`` (path, stem, status, vertices) and ``summary`` (files,
    converted, success).  Returns the per-file report as written.
    """
    files = _files(spark, folder)
    root = job_folder(spark, "ply-ingest")
    scans = scan_files(files)
    report_of(scans).write.mode("overwrite").parquet(f"{root}/files")
    written = spark.read.parquet(f"{root}/files")
    write_point_tables(spark, scans, written, f"{root}/tables")
    written.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") == "ok").alias("converted")
    ).withColumn("success", (F.col("files") > 0) & (F.col("converted") == F.col("files"))).coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/summary")
    return written.select("path", "stem", "status", "vertices")


def scan_to_voxels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw PLY files all the way to the voxel table.

    Under a new job folder: ``files`` reports each file (unreadable ones
    with status ``error``); ``points`` holds every decoded vertex with its
    validation reason, partitioned into ``branch=clean`` and ``branch=dirty``
    (a missing intensity or class counts as absent); ``voxels`` holds the
    means per 0.1-unit voxel of the clean points, read from the clean
    partition only.  Returns the voxel table as read back.
    """
    root = job_folder(spark, "scan-voxels")
    files = _files(spark, folder)
    file_report(files).write.mode("overwrite").parquet(f"{root}/files")
    points = P.validate_point_table(ply.decode_vertices(files)).withColumn("branch", R.clean_result(F.col("reason")))
    points.write.mode("overwrite").partitionBy("branch").parquet(f"{root}/points")
    clean = spark.read.parquet(f"{root}/points").filter(F.col("branch") == R.CLEAN).drop("branch", "reason")
    back, _ = overwrite_and_read_back(V.voxel_means(clean), f"{root}/voxels")
    return back
