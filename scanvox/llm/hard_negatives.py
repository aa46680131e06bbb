"""Hard negatives: rows of other labels that score nearly as high as a row of the anchor's own label.

Every task scores its rows against a block of anchors and keeps the few pairs
that can still matter.  These are shuffled by anchor and sorted by falling
score; one pass over the sorted pairs opens a window of scores at each
positive row and hands it the first negative rows that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Components are rounded down to this fraction, so that scores are whole numbers and ties are real.
STEPS = 256
#: Positive rows per anchor, and negative rows per positive one.
POSITIVES, NEGATIVES = 5, 3
#: Score of a negative row in per cent of the positive row's.
LOWEST, HIGHEST = 50, 95

#: Bytes of anchor vectors that are sent to every task at once.
ANCHOR_BYTES = 32 << 20
#: Anchors and rows that are scored at once.
TILE = 1024
#: Largest score, and the score of a place that no row has taken.
MOST_SCORE, FREE = 1 << 55, -(1 << 62)


def usable_rows(df: DataFrame, anchors: Column, id_column: str, vector: str, label: str, steps: int) -> DataFrame:
    """``(id, label, vector, anchor)`` with whole-number components, once per id."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    usable = df.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * steps))
    row = F.struct(F.xxhash64(label).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    return usable.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    most = int((MOST_SCORE / max(width, 1)) ** 0.5)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.clip(vectors.flatten().to_numpy(), -most, most)
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class Best:
    """The best rows so far in every window of scores of every anchor."""

    def __init__(self, anchors: int, windows: int, places: int):
        self.score = np.full((anchors, windows, places), FREE, np.int64)
        self.id = np.zeros_like(self.score)

    def add(self, part: slice, window: int, found: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores ``found`` of rows with rising ``ids``; ``FREE`` marks rows that don't count."""
        own, each = self.score[part, window], np.arange(len(found))
        best = [(own[:, k], self.id[part, window, k]) for k in range(own.shape[1])]
        for _ in range(own.shape[1]):
            at = found.argmax(axis=1)
            best.append((found[each, at], ids[at]))
            found[each, at] = FREE
        score, row = (np.stack(x, axis=1) for x in zip(*best, strict=True))
        order = np.lexsort((row, -score), axis=1)[:, :own.shape[1]]
        self.score[part, window], self.id[part, window] = np.take_along_axis(score, order, 1), np.take_along_axis(row, order, 1)


def best_in_windows(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, places: int, width: int) -> DataFrame:
    """``(anchor, score, id)``: each task's best ``places`` rows in every window of every anchor.

    ``low`` and ``high`` bound the windows, a row per anchor.  Rows have the
    anchor's own label when ``same`` is true, else another one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = matrix(anchors.column("vector").combine_chunks(), width)
        ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
        best = Best(len(ids), low.shape[1], places)
        for batch in batches:
            batch = batch.sort_by("id")
            for a in range(0, batch.num_rows, TILE):
                piece = batch.slice(a, TILE)
                own, row_ids, row_labels = matrix(piece.column("vector"), width), piece.column("id").to_numpy(), piece.column("label").to_numpy()
                for b in range(0, len(ids), TILE):
                    part = slice(b, b + TILE)
                    score = scores(vectors[part], own)
                    counts = ((labels[part, None] == row_labels) == same) & (ids[part, None] != row_ids)
                    for w in range(low.shape[1]):
                        inside = counts & (score >= low[part, w, None]) & (score <= high[part, w, None])
                        if inside.any():
                            best.add(part, w, np.where(inside, score, FREE), row_ids)
        anchor, _, _ = taken = np.nonzero(best.score > FREE)
        found = np.unique(np.stack([ids[anchor], best.score[taken], best.id[taken]]), axis=1)
        for a in range(0, found.shape[1], 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[a:a + (1 << 16)]) for c in found], names=["anchor", "score", "id"])

    return rows.select("id", "label", "vector").mapInArrow(run, "anchor long, score long, id long")


def fill_windows(places: int, lowest: int, highest: int):
    """Function that reads pairs sorted by anchor and falling score and yields each positive row's negative ones."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, own, held = window
                    if held < places and lowest * own <= 100 * score <= highest * own:
                        window[2] += 1
                        out.append((anchor, positive, held + 1, row, own, score))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names=names)

    return run


def hard_negatives(df: DataFrame, anchors: Column, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
                   steps: int = STEPS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The score of two rows is the inner product of their vectors in whole
    ``steps``; higher scores come first, and the smaller id among equal ones.
    Each row for which ``anchors`` is true gets its first ``positives`` other
    rows of the same label, and each of these the first ``negatives`` rows of
    another label that score ``lowest`` to ``highest`` per cent of it.

    Rows without an id or label, and with a null vector or a null or
    non-finite component, take no part.  Rows that repeat an id count once.
    Shorter vectors are filled up with zeros, and components so large that a score would
    not fit 56 bits count as the largest one that does.
    """
    space = Workspace(df, "hard-negatives")
    rows = space.keep(usable_rows(df, anchors, id_column, vector, label, steps))
    n, width = rows.agg(F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-n * width * 8 // ANCHOR_BYTES))
    pairs = []
    for k in range(blocks):
        block = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)).select("id", "label", "vector").toArrow().sort_by("id")
        size = len(block)
        near = best_in_windows(rows, block, np.full((size, 1), FREE + 1), np.full((size, 1), -FREE), True, positives, width)
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        own = space.keep(near.withColumn("place", place).where(F.col("place") <= positives))
        held = own.toArrow()
        # A window that no positive row has opened lets nothing in.
        score = np.full((size, positives), FREE, np.int64)
        score[np.searchsorted(block.column("id").to_numpy(), held.column("anchor").to_numpy()), held.column("place").to_numpy() - 1] = (
            held.column("score").to_numpy())
        opened = score > FREE
        low, high = np.where(opened, -(-lowest * score // 100), 1), np.where(opened, highest * score // 100, 0)
        other = best_in_windows(rows, block, low, high, False, negatives, width)
        pairs += [own.select("anchor", "score", F.lit(False).alias("negative"), "id"),
                  space.keep(other).select("anchor", "score", F.lit(True).alias("negative"), "id")]
    ordered = reduce(DataFrame.union, pairs).repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(fill_windows(negatives, lowest, highest),
                              "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives_of_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """Hard negatives for the rows of the ``embeddings`` table whose id is divisible by ``every``."""
    return hard_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0)
