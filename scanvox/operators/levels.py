"""Levels of detail for viewers: from a coarse overview to the full cloud."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanvox.functions import features as feat
from scanvox.sinks.workspace import Workspace

#: Edge of the cubes of level 0; every further level halves it.
EDGE = 64.0
LAST = 9
#: Levels chosen cube by cube over all candidates; from here on the cubes are small enough for one task each.
COARSE = 3
#: Candidates that one task puts in levels; it sorts them once per level.
TASK_ROWS = 1 << 17

KEY = ["source_file", "vertex_index"]
CUBE = ["cube_x", "cube_y", "cube_z"]


def cube(level: int | Column) -> list[Column]:
    """Indices of the cube that holds a point at ``level``."""
    edge = F.lit(EDGE) / F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level)
    return [F.floor(F.col(axis) / edge).cast("int").alias(name) for axis, name in zip("xyz", CUBE, strict=True)]


def chosen_points(space: Workspace, points: DataFrame) -> DataFrame:
    """``(source_file, vertex_index, level)`` of the points above the last level.

    Every cube shows the first point, in an order drawn by hash, that no
    larger cube around it shows.  So a cube of the level before the last loses
    at most one point per level, and only its first few can be chosen.  That
    leaves candidates in proportion to the occupied space, however dense it is.
    """
    order = [F.xxhash64(*KEY), *KEY]
    first = F.row_number().over(Window.partitionBy(*cube(LAST - 1)).orderBy(*order))
    left = space.keep(points.select(*KEY, *"xyz", first.alias("place")).where(F.col("place") <= LAST).drop("place"))
    candidates, found = left.count(), []
    for level in range(COARSE):
        shown = space.keep(left.groupBy(*cube(level)).agg(F.min(F.struct(order[0].alias("hash"), *KEY)).alias("first"))
                           .select("first.source_file", "first.vertex_index", F.lit(level).alias("level")))
        left = left.join(shown, KEY, "left_anti")
        found.append(shown)
    # All smaller cubes lie within one of these, so that one shuffle serves the remaining levels.  The number of tasks
    # follows that of the candidates, as Spark sizes tasks by what they read and not by the sorts they hold.
    left = left.select("*", *[c.alias(f"in_{n}") for c, n in zip(cube(COARSE), CUBE)]).repartition(
        candidates // TASK_ROWS + 1, *[f"in_{n}" for n in CUBE])
    left = left.withColumn("level", F.lit(None).cast("int"))
    for level in range(COARSE, LAST):
        # Points that are already shown come last.
        within = Window.partitionBy(*[f"in_{n}" for n in CUBE], *cube(level)).orderBy(F.col("level").isNotNull(), *order)
        left = left.withColumn("place", F.row_number().over(within)).withColumn(
            "level", F.when(F.col("level").isNull() & (F.col("place") == 1), level).otherwise(F.col("level"))).drop("place")
    return reduce(DataFrame.unionByName, found, left.where("level is not null").select(*KEY, "level"))


def with_levels(points: DataFrame) -> DataFrame:
    """Add to every point its ``level`` from 0 to 9 and its cube at that level.

    Up to level 8 a cube holds at most one point of its level, and the levels
    up to n together show every occupied cube of level n.  ``source_file`` and
    ``vertex_index`` name a point once, and every point has a position.
    """
    space = Workspace(points, "levels")
    stored = space.keep(points)
    leveled = stored.join(chosen_points(space, stored), KEY, "left").withColumn("level", F.coalesce("level", F.lit(LAST)))
    return leveled.select("*", *cube(F.col("level")))


def write_levels(points: DataFrame, path: str) -> None:
    """Write points with levels as a folder per level, each in the order of a space-filling curve."""
    curve = feat.voxel_curve(*CUBE)
    (points.withColumn("curve", curve).repartitionByRange("level", "curve").sortWithinPartitions("level", "curve")
     .drop("curve").write.partitionBy("level").parquet(path))


def read_level(spark: SparkSession, path: str, level: int, lower: tuple[float, float, float],
               upper: tuple[float, float, float]) -> DataFrame:
    """The points of one level in a box, its faces included; other levels and most other places are not read."""
    found = spark.read.parquet(path).where(F.col("level") == level)
    for axis, low, high in zip("xyz", lower, upper, strict=True):
        found = found.where(F.col(axis).between(float(low), float(high)))
    return found
