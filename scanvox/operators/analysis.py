"""The voxel analysis of a point feature table, with its profile.

The feature table is profiled and then downsampled to one row per 0.1-unit
voxel.  Counts and statistics that a notebook would gather with many
separate actions are observed during the one job that writes the voxel
table; the brightness counts are a second, small aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scanvox.operators import points as P
from scanvox.operators import profile as prof
from scanvox.operators import voxels as V
from scanvox.sinks.files import overwrite_and_read_back


@dataclass
class VoxelAnalysis:
    voxels: DataFrame
    stage_counts: DataFrame
    distance_stats: DataFrame
    intensity_stats: DataFrame
    brightness_counts: DataFrame


def analyse(features: DataFrame, out: str) -> VoxelAnalysis:
    """Profile ``features``, write its voxel table to ``out/voxels`` and read it back.

    Row counts and the distance and intensity statistics are observed on
    the feature rows while the voxel table is written, so they cost no
    extra pass; the brightness counts are one small grouped aggregate.  The
    profile tables are written next to the voxel table (``stage_counts``,
    ``distance_stats``, ``intensity_stats``, ``brightness_counts``).
    """
    spark = features.sparkSession
    d = F.col("distance_from_origin")
    i = F.col("intensity").cast("double")
    seen = Observation("profile")
    observed = features.observe(
        seen,
        F.count(F.lit(1)).alias("loaded"),
        F.count(d).alias("filtered"),
        F.min(d).alias("min_distance"), F.max(d).alias("max_distance"),
        F.avg(d).alias("mean_distance"), F.count(d).alias("count_distance"),
        F.min(i).alias("min_intensity"), F.max(i).alias("max_intensity"), F.avg(i).alias("avg_intensity"),
    )
    projected = P.select_features(observed)
    voxels, written = overwrite_and_read_back(V.voxel_means(projected), f"{out}/voxels")
    one = seen.get
    stages = spark.createDataFrame(
        [("loaded", one["loaded"]), ("filtered", one["filtered"]), ("projected", one["loaded"]),
         ("voxels", written), ("reloaded", voxels.count())],
        "stage string, rows bigint",
    )
    dist = spark.createDataFrame(
        [(one["min_distance"], one["max_distance"], one["mean_distance"], one["count_distance"])],
        "min_distance double, max_distance double, mean_distance double, count_distance bigint",
    )
    inten = spark.createDataFrame(
        [(one["min_intensity"], one["max_intensity"], one["avg_intensity"])],
        "min_intensity double, max_intensity double, avg_intensity double",
    )
    bright = prof.brightness_counts(features)
    for name, df in (("stage_counts", stages), ("distance_stats", dist), ("intensity_stats", inten),
                     ("brightness_counts", bright)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return VoxelAnalysis(voxels, stages, dist, inten, spark.read.parquet(f"{out}/brightness_counts"))
