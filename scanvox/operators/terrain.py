"""The ground under a point cloud and the height of every point above it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import features as feat

CELL = ["cell_x", "cell_y"]


def spread(cells: DataFrame, reach: int, value: str, combine) -> DataFrame:
    """Combine ``value`` over all cells whose indices differ by at most ``reach``, for these cells.

    The square is taken one axis after the other, so a cell costs
    2 * (2 * reach + 1) small rows and not their square.
    """
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    around = cells
    for axis in CELL:
        moved = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step"))
        around = moved.groupBy(*CELL).agg(combine(value).alias(value))
    return around.join(cells.select(*CELL), CELL, "left_semi")


def ground(points: DataFrame, size: float = 1.0, reach: int = 10) -> DataFrame:
    """``(cell_x, cell_y, ground_z)`` for every square of ``size`` that holds points.

    A morphological opening: the lowest point among the near cells takes away
    whatever stands on the ground, and the highest of these values among the
    near cells gives slopes their height back.  Points are summed up per cell
    first; the rest grows with the area of the survey, not with its density.
    """
    lows = points.select(feat.voxel_index("x", size).alias("cell_x"), feat.voxel_index("y", size).alias("cell_y"), "z").dropna()
    lows = lows.groupBy(*CELL).agg(F.min("z").alias("ground_z"))
    return spread(spread(lows, reach, "ground_z", F.min), reach, "ground_z", F.max)


def height_above_ground(points: DataFrame, size: float = 1.0, reach: int = 10) -> DataFrame:
    """Add ``ground_z`` and ``height`` to every point; both are null for points without a position."""
    cells = ground(points, size, reach)
    near = lambda axis: feat.voxel_index(axis, size)
    keyed = points.withColumns({"cell_x": near("x"), "cell_y": near("y")})
    height: Column = F.col("z") - F.col("ground_z")
    return keyed.join(cells, CELL, "left").withColumn("height", height).drop(*CELL)
