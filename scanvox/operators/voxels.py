"""Voxel keys and per-voxel downsampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import features as feat
from scanvox.operators.points import VOXEL_MEANS, with_brightness_avg


def with_voxel_index(df: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Add ``voxel_x``, ``voxel_y``, ``voxel_z``: nearest voxel centre per axis."""
    return df.withColumns({
        "voxel_x": feat.voxel_index("x", size),
        "voxel_y": feat.voxel_index("y", size),
        "voxel_z": feat.voxel_index("z", size),
    })


def with_voxel_id(df: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Add the voxel indices and ``voxel_id`` such as ``-3_12_0``."""
    if "voxel_x" not in df.columns:
        df = with_voxel_index(df, size)
    return df.withColumn("voxel_id", feat.voxel_id())


def voxel_means(df: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """One row per occupied voxel with the mean position, intensity and colour.

    Points are grouped on the three integer indices, which hash and compare
    faster than the string id; the id is built once per voxel after the
    aggregation.  The aggregate is partial on the map side, so a voxel holding
    millions of points costs one partial row per task, not a hot reducer.
    Means ignore nulls; repeated rows weigh as often as they occur.
    """
    if "brightness_avg" not in df.columns:
        df = with_brightness_avg(df)
    keyed = with_voxel_index(df, size).filter(
        F.col("voxel_x").isNotNull() & F.col("voxel_y").isNotNull() & F.col("voxel_z").isNotNull()
    )
    means = keyed.groupBy("voxel_x", "voxel_y", "voxel_z").agg(
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in VOXEL_MEANS]
    )
    return means.select(feat.voxel_id().alias("voxel_id"), *[name for name, _ in VOXEL_MEANS])


def _spread(cell: Column) -> Column:
    """Put two zero bits between the 21 low bits of ``cell``."""
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F),
                        (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
    return cell


def curve_position(x: str, y: str, z: str, size: float = feat.VOXEL_SIZE) -> Column:
    """Position of a point's cell on the Z-order curve through cells of ``size``.

    The curve covers 2^20 cells to either side of the origin on each axis;
    points beyond count as being in the outermost cell, and null as in the first.
    """
    half = 1 << 20
    cells = [F.least(F.greatest(F.floor(F.col(c) / F.lit(float(size))), F.lit(-half)), F.lit(half - 1)) + half for c in (x, y, z)]
    a, b, c = (_spread(F.coalesce(cell, F.lit(0)).cast("bigint")) for cell in cells)
    return a.bitwiseOR(F.shiftleft(b, 1)).bitwiseOR(F.shiftleft(c, 2))


def along_curve(voxels: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Voxel means in the order of a space-filling curve, cut into ranges of it.

    Neighbours in space end up in the same file and the same part of it, so
    the stored minima and maxima let a search of a small box skip the rest.
    """
    position = curve_position("mean_x", "mean_y", "mean_z", size)
    return (voxels.withColumn("__curve", position).repartitionByRange("__curve")
            .sortWithinPartitions("__curve").drop("__curve"))


def voxels_in_box(voxels: DataFrame, lower: tuple[float, float, float], upper: tuple[float, float, float]) -> DataFrame:
    """Voxels whose mean position lies in a box, its faces included."""
    for column, low, high in zip(("mean_x", "mean_y", "mean_z"), lower, upper, strict=True):
        voxels = voxels.where(F.col(column).between(float(low), float(high)))
    return voxels


def distinct_voxels(df: DataFrame, size: float = feat.VOXEL_SIZE) -> DataFrame:
    """Exact number of occupied voxels, as one row ``distinct_voxels``.

    The distinct count runs as a two-level aggregate on the integer indices
    (partial de-duplication before the shuffle).
    """
    keyed = with_voxel_index(df, size).select("voxel_x", "voxel_y", "voxel_z").dropna()
    return keyed.agg(F.count_distinct("voxel_x", "voxel_y", "voxel_z").alias("distinct_voxels"))


def approx_distinct_voxels(df: DataFrame, size: float = feat.VOXEL_SIZE, rsd: float = 0.01) -> DataFrame:
    """Estimated number of occupied voxels, as one row ``approx_voxels``.

    HyperLogLog++ sketches merge map-side, so the whole cloud costs one small
    sketch per task and no shuffle of points.  At the default relative
    standard deviation of 1 % the estimate stays well within 5 % of the exact
    count; repeated rows never change it.
    """
    keyed = with_voxel_index(df, size).select(
        F.when(
            F.col("voxel_x").isNotNull() & F.col("voxel_y").isNotNull() & F.col("voxel_z").isNotNull(),
            F.struct("voxel_x", "voxel_y", "voxel_z"),
        ).alias("voxel")
    )
    return keyed.agg(F.approx_count_distinct("voxel", rsd).cast("bigint").alias("approx_voxels"))
