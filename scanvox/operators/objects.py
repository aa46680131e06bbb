"""Separate objects of a point cloud: touching voxels of one classification."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.operators.components import connected_components
from scanvox.operators.voxels import with_voxel_index
from scanvox.sinks.workspace import Workspace

#: A voxel of one classification; compared by class, then x, y and z index.
NODE = ["classification", "voxel_x", "voxel_y", "voxel_z"]

#: Voxels along each edge of the blocks in which voxels are first linked; one task holds a block.
BLOCK = 64
#: The steps to half of the 26 voxels around one, so that each pair is met once.
STEPS = [d for d in product((-1, 0, 1), repeat=3) if d > (0, 0, 0)]


def first_touching(at: np.ndarray) -> np.ndarray:
    """For each voxel of a block, given by distinct indices within it, the row of the first one linked with it.

    Rows are in the order of their indices.
    """
    # With a free voxel on every side, a step never ends in the next row of the block.
    side = BLOCK + 2
    weights = np.array([side * side, side, 1])
    place = at @ weights
    pairs = []
    for step in STEPS:
        to = place + np.dot(step, weights)
        row = np.minimum(np.searchsorted(place, to), len(place) - 1)
        found = np.flatnonzero(place[row] == to)
        pairs.append((found, row[found]))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    first = np.arange(len(place))
    while len(a):
        low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(first, high[apart], low[apart])
        while (first[first] != first).any():
            first = first[first]
    return first


def linked_in_blocks(voxels: DataFrame) -> DataFrame:
    """Add ``part``: the first voxel that touches a voxel directly or through others of its block."""

    columns = voxels.columns

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by([(c, "ascending") for c in NODE[1:]])
        at = np.column_stack([block.column(c).to_numpy() for c in NODE[1:]]).astype(np.int64)
        first = block.select(NODE).take(pa.array(first_touching(at % BLOCK))).combine_chunks()
        part = pa.StructArray.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in first.columns], names=NODE)
        return block.select(columns).append_column("part", part)

    part = T.StructField("part", T.StructType([voxels.schema[c] for c in NODE]))
    blocks = [F.floor(F.col(c) / BLOCK).alias(f"block{c[-2:]}") for c in NODE[1:]]
    return voxels.groupBy("classification", *blocks).applyInArrow(link, T.StructType([*voxels.schema.fields, part]))


def touching_parts(voxels: DataFrame) -> DataFrame:
    """Pairs of parts that touch across the faces of their blocks.

    Two voxels touch when both hold points of one classification and their indices differ by at most one on every axis.
    """
    outer = F.lit(False)
    for c in NODE[1:]:
        outer = outer | F.pmod(F.col(c), F.lit(BLOCK)).isin(0, BLOCK - 1)
    faces = voxels.where(outer).select(F.struct(*NODE).alias("to"), "part")
    moved = [F.struct(F.col("to.classification"), *[(F.col(f"to.{a}") + d).alias(a) for a, d in zip(NODE[1:], step)]) for step in STEPS]
    leaves = F.lit(False)
    for c in NODE[1:]:
        leaves = leaves | (F.floor(F.col(f"next.{c}") / BLOCK) != F.floor(F.col(f"to.{c}") / BLOCK))
    around = faces.select("to", F.col("part").alias("node"), F.explode(F.array(*moved)).alias("next")).where(leaves)
    return around.select("node", F.col("next").alias("to")).join(faces, "to").select("node", F.col("part").alias("to"))


def scan_objects(points: DataFrame, size: float = 0.5) -> DataFrame:
    """One row per object: its first voxel, extent, number of voxels and points, and mean intensity.

    An object is a set of voxels of ``size`` that touch directly or through
    others, all holding points of its classification.  Points are summed up
    per voxel, and voxels per block of space, before anything is joined, so
    that only voxels at the faces of blocks are compared across tasks.
    Points without a position belong to no object.
    """
    space = Workspace(points, "objects")
    keyed = with_voxel_index(points, size).withColumn("classification", F.col("classification").cast("long"))
    extent = [(f, f"{name}_{a}", a) for a in "xyz" for name, f in (("min", F.min), ("max", F.max))]
    voxels = keyed.dropna(subset=NODE[1:]).groupBy(*NODE).agg(
        F.lit(1).cast("long").alias("voxels"), F.count("*").alias("points"), F.sum(F.col("intensity").cast("double")).alias("total"),
        F.count("intensity").alias("measured"), *[f(a).alias(name) for f, name, a in extent])
    linked = space.keep(linked_in_blocks(voxels))

    def merged(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("voxels", "points")], *[f(name).alias(name) for f, name, _ in extent],
                                     *[F.sum(c).alias(c) for c in ("total", "measured")])

    member = connected_components(space, touching_parts(linked))
    parts = merged(linked, "part").join(member.withColumnRenamed("node", "part"), "part", "left")
    objects = merged(parts.withColumn("first", F.coalesce("component", "part")), "first")
    return objects.select("first.*", *objects.columns[1:-2], F.try_divide("total", "measured").alias("mean_intensity"))
