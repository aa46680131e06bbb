"""Documents that contain passages of a benchmark.

Fingerprints are chosen by winnowing: of every few neighbouring word grams
the one with the smallest hash is kept, so two texts that share a passage of
``window`` words share a fingerprint inside it.  Where a document has a
fingerprint of the benchmark, the hit is extended to every window of words
around it, and those windows are joined with the benchmark's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import map_text
from scanvox.llm.tables import if_small
from scanvox.llm.words import Words, WordSplitter, grams, run_hashes
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Bits of the fingerprint filter, a table of fixed size that every task gets.
FILTER_BITS = 24

PASSAGES = T.ArrayType(T.StructType([T.StructField("passage", T.LongType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("length", T.IntegerType())]))


def winnow(words: Words, size: int, among: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every ``among`` neighbouring grams of a row keep the smallest, the last one on ties.

    Returns the kept grams and the positions of their first words.
    """
    value, at = grams(words, size)
    if not len(at):
        return value, at
    row = words.rows()[at]
    last = np.searchsorted(row, row, side="right") - 1
    here = np.arange(len(at))
    best = here
    for k in range(1, among):
        other = np.minimum(here + k, last)
        best = np.where(value[other] <= value[best], other, best)
    kept = np.unique(best[here + among - 1 <= last])
    return value[kept], at[kept]


def fingerprints(words: Words, window: int, length: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Fingerprints that find every shared passage of ``length`` words.

    Also returns the size of a gram and how many words a passage may begin
    before it.  Passages shorter than ``window`` are their own fingerprints.
    """
    size = window - window // 2 if length == window else length
    return *winnow(words, size, length - size + 1), size, length - size


def passages(words: Words, at: np.ndarray, before: int, length: int) -> np.ndarray:
    """First words of all runs of ``length`` words that contain a fingerprint found at ``at``."""
    row = words.rows()[at]
    starts = at[:, None] - np.arange(before + 1)
    inside = (starts >= words.first[row][:, None]) & (starts + length <= words.first[row + 1][:, None])
    return np.unique(starts[inside])


def mark_passages(df: DataFrame, text: str, window: int, lengths: list[int], known: np.ndarray) -> DataFrame:
    """Add ``n_words`` and ``hits``: the passages around fingerprints whose bit is set in ``known``."""

    def start():
        split = WordSplitter()

        def work(texts: pa.Array) -> list[pa.Array]:
            words = split(texts)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
            for length in lengths:
                value, at, _, before = fingerprints(words, window, length)
                bit = value >> np.uint64(64 - FILTER_BITS)
                set_bits = known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
                starts = passages(words, at[set_bits > 0], before, length)
                found.append((starts, run_hashes(words, starts, length), np.full(len(starts), length, np.int32)))
            at, value, length = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(at, kind="stable")
            at, value, length = at[order], value[order], length[order]
            row = words.rows()[at]
            hits = pa.StructArray.from_arrays(
                [pa.array(value.view(np.int64)), pa.array((at - words.first[row]).astype(np.int32)), pa.array(length)],
                names=["passage", "start", "length"])
            ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.array(words.counts().astype(np.int64)), pa.ListArray.from_arrays(ends, hits)]

        return work

    return map_text(df, text, [T.StructField("n_words", T.LongType()), T.StructField("hits", PASSAGES)], start)


def benchmark_passages(df: DataFrame, text: str, window: int) -> DataFrame:
    """Add ``length``, ``passages`` and the filter cells of the fingerprints of each benchmark text."""
    fields = [T.StructField("length", T.IntegerType()), T.StructField("passages", T.ArrayType(T.LongType())),
              T.StructField("prints", T.ArrayType(T.LongType()))]

    def start():
        split = WordSplitter()

        def work(texts: pa.Array) -> list[pa.Array]:
            lengths, runs, prints = [], [], []
            for k in range(len(texts)):
                words = split(texts.slice(k, 1))
                length = min(window, len(words.hashes))
                lengths.append(length)
                runs.append(np.unique(grams(words, length)[0]).view(np.int64) if length else [])
                prints.append(np.unique(fingerprints(words, window, length)[0] >> np.uint64(64 - FILTER_BITS))
                              .view(np.int64) if length else [])
            return [pa.array(lengths, pa.int32()), pa.array(runs, pa.list_(pa.int64())),
                    pa.array(prints, pa.list_(pa.int64()))]

        return work

    return map_text(df, text, fields, start)


def bit_table(bits: DataFrame) -> np.ndarray:
    """Table of ``2**FILTER_BITS`` bits with those of a one-column table set, combined on the executors."""
    bit = F.col(bits.columns[0])
    cells = (bits.groupBy(F.shiftright(bit, 3).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7).cast("int"))).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return table


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", window: int = 10) -> DataFrame:
    """``(id, n_words, n_hit, items, contaminated)`` for every document.

    An item matches where ``window`` of its consecutive words occur; an item
    with fewer words matches as a whole, one without words never.  A word is
    hit when it lies in such an occurrence.  Words are runs of digits, letters
    and non-ASCII characters; A-Z count as a-z.  ``items`` lists the matching
    item ids as sorted strings.  Null and empty texts have no words.  Items
    without an id hit words but are not listed, repeated items are listed
    once, and repeated documents are judged row by row.
    """
    space = Workspace(documents, "contamination")
    items = space.keep(benchmark_passages(
        benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")), "text", window)
        .drop("text"))
    lengths = [r[0] for r in items.where("length > 0").select("length").distinct().collect()]
    prints = bit_table(items.select(F.explode("prints").alias("bit")))
    known = space.keep(items.select("item", "length", F.explode("passages").alias("passage")).distinct())

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    marked = space.keep(mark_passages(rows, "text", window, lengths, prints).drop("text"))
    hits = space.keep(marked.select("row", F.inline("hits"))
                      .join(if_small(known, known.count()), ["passage", "length"])
                      .groupBy("row", "start", "length").agg(F.collect_set("item").alias("items")))
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["until"]))).alias("n"),
            F.greatest(done["until"], hit["end"]).alias("until")),
        lambda done: done["n"].cast("long"))
    per_row = hits.groupBy("row").agg(
        covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return marked.join(per_row, "row", "left").select(
        F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the ``documents`` table, with a digest of the items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
