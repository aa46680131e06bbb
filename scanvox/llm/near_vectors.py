"""Pairs of vectors within a cosine threshold, by a dual traversal of a cover tree.

On unit vectors a cosine threshold is a distance.  The upper tree has nested
levels whose covering radii halve; its nodes are pruned in pairs when their
centres are further apart than both radii and the threshold together.  The
vectors below each remaining pair of leaves are compared by the tasks, so the
result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvox.llm.tables import linked_rows
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Vectors of one block; two blocks are compared in one task.
BLOCK_VECTORS = 4096
#: Most leaves of the upper tree, whose centres come from a sample of so many vectors per leaf.
LEAVES = 512
SAMPLE_PER_LEAF = 4

#: Added to distances before pruning, far above the rounding of double precision.
SLACK = 1e-6


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    # Dividing by the largest component first keeps squares from over- and underflowing.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nested levels of centres with halving radii, cut off at a number of leaves.

    ``centres[:size]`` is the level whose centres lie further apart than its
    radius; ``sizes`` holds the levels from the root down.
    """

    def __init__(self, points: np.ndarray, leaves: int):
        chosen, gap = [0], distances(points, points[:1])[:, 0]
        self.sizes, radius = [1], 1.0
        while len(chosen) < min(leaves, len(points)):
            far = int(gap.argmax())
            if gap[far] <= SLACK:
                break
            while gap[far] <= radius:
                if self.sizes[-1] != len(chosen):
                    self.sizes.append(len(chosen))
                radius /= 2
            chosen.append(far)
            gap = np.minimum(gap, distances(points, points[far:far + 1])[:, 0])
        self.sizes.append(len(chosen))
        self.centres = points[chosen]

    def leaf(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest leaf of each vector and the distance to its centre."""
        apart = distances(points, self.centres)
        near = apart.argmin(axis=1)
        return near, apart[np.arange(len(points)), near]

    def close_leaves(self, radius: np.ndarray, reach: float) -> np.ndarray:
        """Pairs of leaves that may hold vectors within ``reach``, walking down both sides at once.

        ``radius`` is the covering radius of each leaf, negative if it is empty.
        """
        # Each centre's parent is the nearest centre of the level above; a node covers its leaves.
        parents = []
        for above, size in zip(self.sizes[:-1], self.sizes[1:], strict=True):
            parents.append(distances(self.centres[:size], self.centres[:above]).argmin(axis=1))
        cover = [radius]
        for above, size, parent in zip(self.sizes[-2::-1], self.sizes[:0:-1], parents[::-1], strict=True):
            up = np.full(above, -1.0)
            gap = np.sqrt(((self.centres[:size] - self.centres[parent]) ** 2).sum(axis=1))
            np.maximum.at(up, parent, np.where(cover[-1] >= 0, gap + cover[-1], -1))
            cover.append(up)
        pairs = np.zeros((1, 2), np.int64)
        for k, parent in enumerate(parents):
            order = np.argsort(parent, kind="stable")
            first = np.searchsorted(parent[order], np.arange(self.sizes[k] + 1))
            below = cover[-2 - k]
            found = []
            for a, b in pairs:
                left, right = order[first[a]:first[a + 1]], order[first[b]:first[b + 1]]
                apart = distances(self.centres[left], self.centres[right])
                keep = (apart <= below[left][:, None] + below[right][None, :] + reach + SLACK)
                keep &= (below[left] >= 0)[:, None] & (below[right] >= 0)[None, :]
                i, j = np.nonzero(keep)
                both = np.stack([left[i], right[j]], axis=1)
                found.append(both[both[:, 0] <= both[:, 1]] if a == b else np.sort(both, axis=1))
            pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pairs


def smallest_linked(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Smallest name among the columns linked with each row; the largest number if there is none."""
    none = np.iinfo(np.int64).max
    return np.concatenate([np.where(linked[a:a + 256], names, none).min(axis=1, initial=none)
                           for a in range(0, len(linked), 256)])


def compare_vectors(threshold: float):
    """Function that links the vectors of one block, or across two blocks."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        node, copies, side = (table.column(c).to_numpy() for c in ("node", "copies", "side"))
        vectors = as_matrix(table.column("vector"), len(table.column("vector")[0]))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        same = key[0].as_py() == key[1].as_py()
        right = left if same else right
        linked = np.concatenate([vectors[left[a:a + 512]] @ vectors[right].T >= threshold
                                 for a in range(0, len(left), 512)] or [np.zeros((0, len(right)), bool)])
        if same:
            np.fill_diagonal(linked, False)
        links, to = np.zeros(len(node), np.int64), node.copy()
        weights = copies.astype(np.float64)
        for a in range(0, len(left), 512):
            links[left[a:a + 512]] = linked[a:a + 512] @ weights[right]
        if not same:
            links[right] = sum(weights[left[a:a + 512]] @ linked[a:a + 512] for a in range(0, len(left), 512))
        while linked.any():
            new = to.copy()
            new[left] = np.minimum(to[left], smallest_linked(linked, to[right]))
            new[right] = np.minimum(new[right], smallest_linked(linked.T, new[left]))
            if (new == to).all():
                break
            to = new
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "to": to[found]})

    return compare


def near_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row.

    Two rows are linked when the cosine of their vectors, in double
    precision, is at least ``threshold``.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the row with that id.  Equal vectors are compared as
    one.  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different lengths with each
    other.
    """
    space = Workspace(df, "near-vectors")
    value = F.col(vector).cast("array<double>")
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0)
    rows = df.select(F.col(id_column).alias("id"), F.when(usable, value).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("id").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = space.keep(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("width", F.size("vector")))
    links = None
    for width, n in sorted(map(tuple, nodes.groupBy("width").count().collect())):
        found = links_of_width(space, nodes.where(F.col("width") == width), width, n, threshold)
        links = found if links is None else links.union(found)
    if links is None:
        links = df.sparkSession.createDataFrame([], "node long, links long, to long")
    return linked_rows(space, rows.select("id", "node"), nodes, links).select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def links_of_width(space: Workspace, nodes: DataFrame, width: int, n: int, threshold: float) -> DataFrame:
    """Links found among ``n`` distinct vectors of one length."""
    leaves = min(LEAVES, -(-n // BLOCK_VECTORS))
    sample = nodes.orderBy("node").limit(leaves * SAMPLE_PER_LEAF).select("vector").toArrow()
    tree = CoverTree(as_matrix(sample.column("vector"), width), leaves)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                leaf, gap = tree.leaf(as_matrix(batch.column("vector"), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(gap)],
                                                 names=["node", "copies", "vector", "leaf", "gap"])

    placed = space.keep(nodes.select("node", "copies", "vector").mapInArrow(
        place, "node long, copies long, vector array<double>, leaf long, gap double"))
    radius, parts = np.full(len(tree.centres), -1.0), np.zeros(len(tree.centres), np.int64)
    for leaf, gap, count in placed.groupBy("leaf").agg(F.max("gap"), F.count("*")).collect():
        radius[leaf], parts[leaf] = gap, -(-count // BLOCK_VECTORS)
    pairs = tree.close_leaves(radius, float(np.sqrt(max(2 - 2 * threshold, 0))))
    both = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
    partners = space.spark.createDataFrame(pa.table({
        "leaf": both[:, 0], "other": both[:, 1], "parts": parts[both[:, 0]], "other_parts": parts[both[:, 1]]}))

    # Blocks are slices of a leaf, so a crowded leaf is shared among tasks.
    met = (placed.join(F.broadcast(partners), "leaf")
           .withColumn("own", F.struct("leaf", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")))
           .withColumn("part", F.explode(F.expr("sequence(0L, other_parts - 1)")))
           .withColumn("met", F.struct(F.col("other").alias("leaf"), "part"))
           .select("node", "copies", "vector", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                   (F.col("own") > F.col("met")).cast("int").alias("side")))
    return space.keep(met.groupBy("low", "high").applyInArrow(compare_vectors(threshold), "node long, links long, to long"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of every row of the ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
