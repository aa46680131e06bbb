"""Sensor frames of recorded drives: their points, timing and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanvox.functions import rules as R
from scanvox.operators.ply import ScanFiles, decode_parts

#: Vertices that are put in order at once; the stretches of a frame are then compared with each other.
STRETCH = 1 << 17

PROPERTIES = [("x", "double"), ("y", "double"), ("z", "double"), ("intensity", "double"), ("classification", "bigint"),
              ("sweep", "bigint"), ("gps_time", "double")]


def timed_points(files: DataFrame) -> DataFrame:
    """Vertices of the readable files whose vertices have the numbers ``sweep`` and ``gps_time``."""
    parts = ScanFiles(files).parts()
    for name in ("sweep", "gps_time"):
        parts = parts.where(F.col("props").rlike(rf'\["{name}", "[a-z]\d"\]'))
    return decode_parts(parts, PROPERTIES)


def drive_frames(points: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per ``path`` and ``sweep``: points, valid points, times, and the pause since the frame before.

    ``start_time`` and ``end_time`` are the smallest and largest finite times.
    ``in_order`` tells whether all times are finite and never step back in the
    order of the file.  ``pause`` is negative where two frames overlap, and
    null for the first frame of a file or without times.
    """
    time = F.col("gps_time")
    finite = time.isNotNull() & ~F.isnan(time) & (F.abs(time) < float("inf"))
    frame = ["path", "sweep"]
    # Frames can be as large as their file, so order is checked by stretches of the file first.
    keyed = points.select(*frame, "vertex_index", F.floor(F.col("vertex_index") / stretch).alias("stretch"),
                          (R.point_table_reason() == R.VALID).alias("valid"), F.when(finite, time).alias("time"))
    before = F.lag("time").over(Window.partitionBy(*frame, "stretch").orderBy("vertex_index"))
    pieces = keyed.withColumn("back", F.coalesce(F.col("time") < before, F.lit(False))).groupBy(*frame, "stretch").agg(
        F.count("*").alias("points"), F.count_if("valid").alias("valid_points"), F.min("time").alias("start_time"),
        F.max("time").alias("end_time"), (~F.bool_or(F.col("back") | F.col("time").isNull())).alias("in_order"))
    # Within a stretch in order, the smallest time is the first and the largest the last.
    last = F.lag("end_time").over(Window.partitionBy(*frame).orderBy("stretch"))
    frames = pieces.withColumn("in_order", F.col("in_order") & F.coalesce(F.col("start_time") >= last, F.lit(True))).groupBy(*frame).agg(
        F.sum("points").alias("points"), F.sum("valid_points").alias("valid_points"), F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"), F.bool_and("in_order").alias("in_order"))
    pause = F.col("start_time") - F.lag("end_time").over(Window.partitionBy("path").orderBy("sweep"))
    return frames.withColumn("pause", pause)
