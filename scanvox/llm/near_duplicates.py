"""Documents that share most of their word shingles.

MinHash signatures are kept as prefix tries: every tree orders its own run of
minimum hashes, and two documents meet in a tree when their first ``depth``
hashes agree.  The prefix starts at full length and is shortened one hash at
a time until a pair exactly at the threshold meets in some tree with the
target probability.  Documents that meet, directly or through others, form a
candidate cluster; inside it every pair is compared exactly on its shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import map_text
from scanvox.llm.tables import if_small, linked_rows
from scanvox.llm.words import Words, WordSplitter, grams, mix, text_bytes
from scanvox.operators.components import connected_components
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Documents and shingles of one block of a cluster; two blocks are compared in one task.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 19


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """Longest prefix at which a pair at ``threshold`` meets in some tree with chance ``recall``."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array, split: WordSplitter, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle.

    A text without words is one shingle of its own bytes; null and empty
    texts have none.
    """
    words = split(texts)
    counts = words.counts()
    found = [grams(words, size)]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        at = words.first[short]
        total = np.zeros(len(short), np.uint64)
        for j in range(k):
            total = total * np.uint64(3) + words.hashes[at + j]
        found.append((mix(total + np.uint64(k)), at))
    rows = words.rows()
    value = np.concatenate([h for h, _ in found])
    row = np.concatenate([rows[at] for _, at in found])
    data, offsets = text_bytes(texts)
    odd = np.flatnonzero((counts == 0) & (np.diff(offsets) > 0))
    own = [hash_bytes(data[offsets[r]:offsets[r + 1]]) for r in odd]
    value, row = np.concatenate([value, np.array(own, np.uint64)]), np.concatenate([row, odd])
    order = np.argsort(row, kind="stable")
    return Words(value[order], np.searchsorted(row[order], np.arange(len(texts) + 1)))


def hash_bytes(data: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(data + (np.arange(len(data), dtype=np.uint64) << np.uint64(8))))]))[0])


def nodes_of(found: Words) -> np.ndarray:
    """Digest of the shingles of each text that has any."""
    at = found.first[:-1][found.counts() > 0]
    return mix(np.add.reduceat(found.hashes, at)).view(np.int64) if len(at) else np.zeros(0, np.int64)


def signatures(df: DataFrame, text: str, size: int, trees: int, depth: int) -> DataFrame:
    """Add ``node`` (a digest of the shingles), ``shingles`` (their number) and ``prefixes``.

    Texts with the same shingles share a node.  ``prefixes`` holds one hash
    per tree; ``node`` is null for texts without content.
    """
    fields = [T.StructField("node", T.LongType()), T.StructField("shingles", T.LongType()),
              T.StructField("prefixes", T.ArrayType(T.LongType()))]

    def start():
        split = WordSplitter()
        factors = mix(np.arange(1, trees * depth + 1)) | np.uint64(1)

        def work(texts: pa.Array) -> list[pa.Array]:
            found = shingles(texts, split, size)
            counts = found.counts()
            full = counts > 0
            at = found.first[:-1][full]
            node = np.zeros(len(texts), np.int64)
            prefixes = np.zeros((len(at), trees), np.uint64)
            node[full] = nodes_of(found)
            if len(at):
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(found.hashes * factor, at)
                    prefixes[:, k // depth] = mix(prefixes[:, k // depth] + least + np.uint64(k))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * trees)]).astype(np.int32),
                                             prefixes.reshape(-1).view(np.int64))
            return [pa.array(node, mask=~full), pa.array(counts.astype(np.int64)), lists]

        return work

    return map_text(df, text, fields, start)


def shingle_sets(df: DataFrame, text: str, size: int) -> DataFrame:
    """Add ``node`` as in :func:`signatures` and ``set``, the distinct shingle hashes of each text."""
    fields = [T.StructField("node", T.LongType()), T.StructField("set", T.ArrayType(T.LongType()))]

    def start():
        split = WordSplitter()

        def work(texts: pa.Array) -> list[pa.Array]:
            found = shingles(texts, split, size)
            sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            full = found.counts() > 0
            node = np.zeros(len(texts), np.int64)
            node[full] = nodes_of(found)
            return [pa.array(node, mask=~full),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))]

        return work

    return map_text(df, text, fields, start)


def common_counts(values: np.ndarray, owner: np.ndarray, n: int, step: int = 4096) -> np.ndarray:
    """Number of common values of each two of ``n`` sets, given as (value, owner) rows."""
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((n, step), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def smallest_reachable(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Smallest name that each item reaches over links."""
    while True:
        new = np.minimum(names, np.where(linked, names[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == names).all():
            return names
        names = new


def compare_block(threshold: float):
    """Function that compares all pairs of one block, or all pairs across two blocks, exactly."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        sets = table.column("set").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        values = sets.flatten().to_numpy()
        node, copies, part = (table.column(c).to_numpy() for c in ("node", "copies", "part"))
        common = common_counts(values, owner, len(node))
        linked = common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1) >= threshold
        linked &= part[:, None] != part[None, :] if low != high else ~np.eye(len(node), dtype=bool)
        return pa.table({"node": node, "links": (linked @ copies.astype(np.float64)).astype(np.int64),
                         "to": smallest_reachable(linked, node)})

    return compare


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    size: int = 5, trees: int = 16, longest: int = 8, recall: float = 0.995) -> DataFrame:
    """``(id, class_id, n_links)`` for every row: its group of near copies and its direct links.

    Two texts are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold``; A-Z count as a-z and
    punctuation separates words.  ``class_id`` is the smallest id reachable
    over links; ``n_links`` counts all other rows linked directly, copies
    included.  Texts with the same shingles are compared as one, so no group of copies is
    expanded into pairs.  Null and empty texts, and rows without an id, link
    with nothing.  Repeated rows are copies of each other.
    """
    space = Workspace(df, "near-duplicates")
    depth = prefix_length(threshold, trees, longest, recall)
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = space.keep(signatures(rows.where("id is not null"), "text", size, trees, depth).drop("text"))
    nodes = space.keep(signed.where("node is not null").groupBy("node")
                       .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                            F.first("shingles").alias("shingles"), F.first("prefixes").alias("prefixes")))

    met = nodes.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    first = met.groupBy("tree", "prefix").agg(F.min("node").alias("to"), F.max("node").alias("last")).where("to != last")
    clusters = connected_components(space, met.join(first, ["tree", "prefix"]).select("node", "to"))

    sizes = clusters.join(nodes, "node").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("parts"))
    members = space.keep(clusters.join(nodes, "node").join(sizes, "component")
                         .select("id", "component", "copies", "parts", F.col("node").alias("expected")))
    sets = shingle_sets(rows.join(if_small(members, members.count()), "id"), "text", size)
    # Block pairs of a cluster: each document meets every block once.
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = (sets.where("node = expected").dropDuplicates(["node"]).withColumn("part", part)
              .select("component", "node", "copies", "part", "set",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    links = space.keep(blocks.groupBy("component", "low", "high")
                       .applyInArrow(compare_block(threshold), "node long, links long, to long"))
    unlinked = rows.where("id is null").select("id", F.lit(None).cast("long").alias("node"))
    found = linked_rows(space, signed.select("id", "node").union(unlinked), nodes, links)
    return found.select(F.col("id").alias(id_column), F.col("component_id").alias("class_id"), "n_links")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group and link count of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
