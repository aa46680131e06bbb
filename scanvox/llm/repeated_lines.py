"""Dropping lines that many documents share.

Every task notes the hashes of its lines in two Bloom filters: one for lines
seen once, one for lines seen in a second document.  The filters of all tasks
are merged, and only lines found in the second one are shuffled, to count
their documents exactly and to choose the one that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanvox.llm.batches import other_columns, text_slices
from scanvox.sinks.workspace import Workspace
from scanvox.sources.tables import read_table

#: Fewest documents that share a line, and its fewest characters, for it to be dropped.
LEAST_DOCUMENTS, LEAST_LENGTH = 5, 40

#: Bits of each filter for every line, up to a size that every task can hold (16 MB).
#: Past it more lines are suspected and shuffled; the result stays the same.
BITS_PER_LINE, MOST_BITS = 16, 1 << 27
#: Bits that each line sets, and bytes of a filter that travel as one row.
PROBES, SEGMENT = 3, 1 << 12


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, and A-Z as a-z."""
    return line.strip(b" \t\n\x0b\x0c\r").lower()


def long_keys(text: str | None, least: int) -> list[bytes]:
    """Keys of the lines of a text with at least ``least`` characters."""
    keys = map(line_key, (text or "").encode().split(b"\n"))
    return [k for k in keys if len(k) >= least and (k.isascii() or len(k.decode()) >= least)]


class Bloom:
    """A pair of Bloom filters: hashes seen once, and hashes seen again."""

    def __init__(self, bits: int):
        """``bits`` is a power of two."""
        self.mask = np.uint64(bits - 1)
        self.once, self.again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of every probe, a row per hash."""
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        at = (hashes[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & self.mask
        return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Note distinct hashes, each with the number of rows that had it."""
        byte, bit = self.places(hashes)
        seen = ((self.once[byte] & bit) != 0).all(axis=1) | (counts > 1)
        np.bitwise_or.at(self.again, byte[seen], bit[seen])
        np.bitwise_or.at(self.once, byte, bit)

    def seen_again(self, hashes: np.ndarray) -> np.ndarray:
        byte, bit = self.places(hashes)
        return ((self.again[byte] & bit) != 0).all(axis=1)


def repeated_filter(texts: DataFrame, least: int, lines: int) -> np.ndarray:
    """Filter of all lines that may stand in more than one row of ``texts``.

    Rows of a filter's segments are merged one after the other, so no task
    holds more than one segment; the merged filter has at most ``MOST_BITS`` bits.
    """
    bits = min(MOST_BITS, max(SEGMENT * 8, 1 << (BITS_PER_LINE * lines).bit_length()))
    row = "segment int, once binary, again binary"

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = Bloom(bits)
        for batch in batches:
            for piece in text_slices(batch, "text"):
                found = [h for text in piece.column("text").to_pylist()
                         for h in {xxhash.xxh3_64_intdigest(k) for k in long_keys(text, least)}]
                if found:
                    bloom.add(*np.unique(np.array(found, np.uint64), return_counts=True))
        used = np.flatnonzero(bloom.once.reshape(-1, SEGMENT).any(axis=1))
        for k in used:
            part = slice(k * SEGMENT, (k + 1) * SEGMENT)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "once": [bloom.once[part].tobytes()],
                                              "again": [bloom.again[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(segment, again):
            return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "again": [again.tobytes()]})

        current, once, again = None, None, None
        for batch in batches:
            for k, one, two in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one, two = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
                if k != current:
                    if current is not None:
                        yield done(current, again)
                    current, once, again = k, one.copy(), two.copy()
                else:
                    again |= two | (once & one)
                    once |= one
        if current is not None:
            yield done(current, again)

    noted = texts.mapInArrow(note, row).repartition("segment").sortWithinPartitions("segment")
    merged = np.zeros((bits // 8 // SEGMENT, SEGMENT), np.uint8)
    for r in noted.mapInArrow(merge, "segment int, again binary").collect():
        merged[r.segment] = np.frombuffer(r.again, np.uint8)
    return merged.reshape(-1)


def suspected_lines(df: DataFrame, least: int, again: np.ndarray) -> DataFrame:
    """``(id, line)`` for the distinct keys of each row that are in the filter ``again``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = Bloom(len(again) * 8)
        bloom.again = again
        for batch in batches:
            for piece in text_slices(batch, "text"):
                keys = [list(set(long_keys(text, least))) for text in piece.column("text").to_pylist()]
                row, flat = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), [k for own in keys for k in own]
                if flat:
                    hits = np.flatnonzero(bloom.seen_again(np.array([xxhash.xxh3_64_intdigest(k) for k in flat], np.uint64)))
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("id").take(pa.array(row[hits])), pa.array([flat[k].decode() for k in hits], pa.string())],
                        names=["id", "line"])

    return df.mapInArrow(find, T.StructType([df.schema["id"], T.StructField("line", T.StringType())]))


def drop_repeated_lines(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                        least_documents: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The same rows with long lines that many documents share kept in one document only.

    Lines end at ``\\n``; they are equal when they differ only in white space at
    their ends and in the case of A-Z.  A line of ``least_length`` characters
    that stands in ``least_documents`` documents stays where the id is largest,
    as often as it stands there.  Rows with one id are one document, as are
    rows without an id, whose id is the smallest.  A null text stays null.
    Added are ``n_lines``, the lines before, and ``n_dropped``; existing columns
    of these names are replaced.
    """
    space = Workspace(df, "repeated-lines")
    rows = df.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    texts = rows.where(F.octet_length("text") >= least_length)
    lines = texts.agg(F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    again = repeated_filter(texts.select("text"), least_length, lines)

    found = space.keep(suspected_lines(texts, least_length, again))
    # Counting ids before lines spreads a line that stands in a third of all documents over the tasks;
    # joining a stored table lets Spark split such a line again.
    shared = space.keep(found.groupBy("line", "id").agg(F.lit(1).alias("one")).groupBy("line")
              .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    dropped = space.keep(found.join(shared, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
                         .groupBy(F.col("id").alias("__id")).agg(F.collect_set(F.md5("line")).alias("__dropped")))
    # Texts always meet their lists in one shuffle, at every size.
    wide = df.join(dropped.hint("merge"), df[id_column].eqNullSafe(dropped["__id"]), "left").drop("__id")
    return without_lines(wide, text, "__dropped").drop("__dropped")


def without_lines(df: DataFrame, text: str, dropped: str) -> DataFrame:
    """Drop the lines whose key has its MD5 digest in the array ``dropped``; add ``n_lines`` and ``n_dropped``."""
    names = ["n_lines", "n_dropped"]
    keep = [c for c in other_columns(df, names) if c != dropped]
    schema = T.StructType([T.StructField(text, T.StringType()) if c == text else df.schema[c] for c in keep]
                          + [T.StructField(n, T.LongType()) for n in names])

    def clean(value: str | None, gone: list[str] | None) -> tuple[str | None, int, int]:
        if value is None or not gone:
            return value, (value or "").count("\n") + 1, 0
        lines, gone = value.split("\n"), set(gone)
        kept = [line for line in lines if hashlib.md5(line_key(line.encode())).hexdigest() not in gone]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, text):
                done = [clean(*row) for row in zip(piece.column(text).to_pylist(), piece.column(dropped).to_pylist(), strict=True)]
                new = pa.array([d[0] for d in done], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [new if c == text else piece.column(c) for c in keep] + [pa.array([d[k] for d in done], pa.int64()) for k in (1, 2)],
                    names=keep + names)

    return df.select(*[df[c].cast("string").alias(c) if c == text else df[c] for c in keep], df[dropped]).mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document of the ``documents`` table, with a digest of the text that is left."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
