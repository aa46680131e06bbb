"""How the points of a cloud lie around each other: isolated points and local shape."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import features as feat
from scanvox.operators.voxels import with_voxel_index

VOXEL = ["voxel_x", "voxel_y", "voxel_z"]


def isolated_voxels(points: DataFrame, limit: int = 5) -> DataFrame:
    """Voxels that hold, together with the 26 around them, at most ``limit`` points.

    Only counts per voxel are spread to the neighbours, so a dense voxel costs
    27 small rows.
    """
    counts = points.groupBy(*VOXEL).agg(F.count("*").alias("n"))
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    spread = counts
    for axis in VOXEL:
        spread = spread.withColumn("step", F.explode(step)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    around = spread.groupBy(*VOXEL).agg(F.sum("n").alias("around"))
    return around.filter(F.col("around") <= limit).select(*VOXEL)


def split_isolated_points(points: DataFrame, size: float = 4.0, limit: int = 5) -> tuple[DataFrame, DataFrame]:
    """Points with company and isolated points, by voxels of ``size``."""
    keyed = with_voxel_index(points, size)
    lonely = isolated_voxels(keyed, limit)
    return keyed.join(lonely, VOXEL, "left_anti").drop(*VOXEL), keyed.join(lonely, VOXEL, "left_semi").drop(*VOXEL)


def eigenvalues(xx: Column, yy: Column, zz: Column, xy: Column, xz: Column, yz: Column) -> tuple[Column, Column, Column]:
    """Eigenvalues of a symmetric 3 x 3 matrix, largest first, in closed form."""
    q = (xx + yy + zz) / 3
    dx, dy, dz = xx - q, yy - q, zz - q
    p = F.sqrt((dx * dx + dy * dy + dz * dz + 2 * (xy * xy + xz * xz + yz * yz)) / 6)
    det = dx * (dy * dz - yz * yz) - xy * (xy * dz - yz * xz) + xz * (xy * yz - dy * xz)
    r = F.when(p > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(det, 2 * p * p * p)))).otherwise(1.0)
    angle = F.acos(r) / 3
    a, c = q + 2 * p * F.cos(angle), q + 2 * p * F.cos(angle + 2 * math.pi / 3)
    return a, 3 * q - a - c, c


def voxel_shape_features(points: DataFrame, size: float = 1.0) -> DataFrame:
    """Linearity, planarity and sphericity of the points of each voxel, with their number and height range.

    They come from the eigenvalues of the covariance matrix and add up to one;
    all are null when the points share one position.  Sums are taken from the
    centre of the voxel, so precision does not depend on its place, and are
    combined before the shuffle.
    """
    keyed = with_voxel_index(points, size).dropna(subset=VOXEL)
    axes = "xyz"
    local = keyed.select(*VOXEL, *axes, *[(F.col(a) - F.col(f"voxel_{a}") * size).alias(f"d{a}") for a in axes])
    pairs = ("xx", "yy", "zz", "xy", "xz", "yz")
    sums = local.groupBy(*VOXEL).agg(
        F.count("*").alias("points"), *[F.avg(f"d{a}").alias(f"m{a}") for a in axes],
        *[F.avg(F.col(f"d{p[0]}") * F.col(f"d{p[1]}")).alias(f"m{p}") for p in pairs],
        *[(F.max(a) - F.min(a)).alias(f"range_{a}") for a in axes])
    spread = sums.select("*", *[(F.col(f"m{p}") - F.col(f"m{p[0]}") * F.col(f"m{p[1]}")).alias(p) for p in pairs])
    a, b, c = eigenvalues(*[F.col(p) for p in pairs])
    valued = spread.select("*", a.alias("a"), F.greatest(b, F.lit(0.0)).alias("b"), F.greatest(c, F.lit(0.0)).alias("c"))
    apart = F.greatest(*[F.col(f"range_{a}") for a in axes]) > 0
    share = lambda x: F.when(apart, F.greatest(F.lit(0.0), F.try_divide(x, F.col("a"))))
    return valued.select(feat.voxel_id().alias("voxel_id"), "points", F.col("range_z").alias("height_range"),
                         share(F.col("a") - F.col("b")).alias("linearity"), share(F.col("b") - F.col("c")).alias("planarity"),
                         share(F.col("c")).alias("sphericity"))
