"""A stored voxel map of a survey that is kept current while scans land.

The map is stored as sums and counts per scan and voxel.  A new scan adds its
own rows and touches no others; readers merge the rows of the scans that
count.  Each micro-batch is a folder of its own that a replay overwrites, and
its scans count only once they are listed, which happens last.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanvox.functions import features as feat
from scanvox.functions import text as T
from scanvox.operators.points import VOXEL_MEANS, clean_points, with_brightness_avg
from scanvox.operators.ply import STANDARD, ScanFiles, decode_parts
from scanvox.operators.voxels import with_voxel_index

VOXEL = ("voxel_x", "voxel_y", "voxel_z")
SCANS = "stem string, path string, modification_time timestamp, batch string"
SUMS = ("path string, voxel_x int, voxel_y int, voxel_z int, points bigint, "
        + ", ".join(f"{name} struct<total: double, n: bigint>" for name, _ in VOXEL_MEANS) + ", batch string")
FILES = "path string, modification_time timestamp, length bigint, content binary"


def voxel_sums(points: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Number of points, and total and count of every mean, per scan (``path``) and voxel."""
    keyed = with_voxel_index(with_brightness_avg(points), size).dropna(subset=list(VOXEL))
    return keyed.groupBy("path", *VOXEL).agg(F.count("*").alias("points"), *[
        F.struct(F.sum(F.col(c).cast("double")).alias("total"), F.count(c).alias("n")).alias(name) for name, c in VOXEL_MEANS])


def add_scans(files: DataFrame, batch: str, store: str, size: float = feat.VOXEL_SIZE) -> None:
    """Add the readable scans among ``files``, in which a path occurs once, under the name of their micro-batch.

    Rows are written along the Z-order curve, so that the statistics of each
    stretch of a file describe a compact block of the survey.
    """
    scans = ScanFiles(files)
    points = clean_points(decode_parts(scans.parts(), list(STANDARD)))
    ordered = voxel_sums(points, size).withColumn("curve", feat.voxel_curve()).repartitionByRange("curve").sortWithinPartitions("curve")
    ordered.drop("curve").write.mode("overwrite").parquet(f"{store}/sums/batch={batch}")
    stem = F.regexp_replace(T.file_name(F.col("path")), "\\.ply$", "")
    (scans.status().where("ok").select(stem.alias("stem"), "path").join(files.select("path", "modification_time"), "path")
     .select("stem", "path", "modification_time").write.mode("overwrite").parquet(f"{store}/scans/batch={batch}"))


def current_scans(spark: SparkSession, store: str) -> DataFrame:
    """``(batch, path)`` of the latest readable scan of every name; of equally late ones the last path counts."""
    listed = spark.read.schema(SCANS).parquet(f"{store}/scans")
    latest = F.max(F.struct("modification_time", "path", "batch")).alias("latest")
    return listed.groupBy("stem").agg(latest).select("latest.batch", "latest.path")


def stored_sums(spark: SparkSession, store: str, box: tuple[tuple[float, float], ...] = (), size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Stored rows of the voxels centred in ``box``, whose parts are ``(least, greatest)`` for x, y and z.

    The bounds reach the Parquet scan, which skips whatever lies outside.
    """
    rows = spark.read.schema(SUMS).parquet(f"{store}/sums")
    for name, (least, greatest) in zip(VOXEL, box):
        rows = rows.where(F.col(name).between(math.ceil(least / size - 1e-6), math.floor(greatest / size + 1e-6)))
    return rows


def read_map(spark: SparkSession, store: str, box: tuple[tuple[float, float], ...] = (), size: float = feat.VOXEL_SIZE) -> DataFrame:
    """The voxel map, or the part of it in ``box``: points, scans and means of every occupied voxel."""
    rows = stored_sums(spark, store, box, size).join(current_scans(spark, store), ["batch", "path"], "left_semi")
    means = [F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.n")).alias(name) for name, _ in VOXEL_MEANS]
    return rows.groupBy(*VOXEL).agg(F.sum("points").alias("points"), F.count("*").alias("files"), *means).select(
        feat.voxel_id().alias("voxel_id"), "points", "files", *[name for name, _ in VOXEL_MEANS])


def start_map(spark: SparkSession, tables: list[str], store: str, checkpoint: str, available_now: bool = False,
              files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the map current with tables of PLY files; the same ``checkpoint`` resumes after a stop.

    One stream writes to a store at a time.  ``files_per_batch`` limits the
    table files that each micro-batch takes from every table.
    """
    for name, schema in (("scans", SCANS), ("sums", SUMS)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(f"{store}/{name}")
    source = spark.readStream.schema(FILES)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a plain path for a folder; a pattern that only this table matches works for a single file too.
    files = [source.parquet(f"{path[:-1]}[{path[-1]}]") for path in tables]
    landed = files[0]
    for more in files[1:]:
        landed = landed.unionByName(more)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, number: add_scans(rows, f"{stream}-{number}", store))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()
