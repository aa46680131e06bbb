"""Reading raw PLY files from storage.

Two readers: ``read_ply_files`` lists files as binary rows for the DataFrame
decoder (any Hadoop file system, files up to 2 GiB), and the ``ply`` data
source reads vertex records straight from a mounted file system in byte
ranges (files of any size).
"""

from __future__ import annotations

import glob
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from scanvox.operators.ply import (
    CHUNK_BYTES,
    FORMATS,
    HEAD_BYTES,
    STANDARD,
    PlyError,
    decode_records,
    decode_whole,
    parse_header,
    target_schema,
)
from scanvox.session import local_path



def read_ply_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.ply`` file below ``root`` as ``(path, modification_time, length, content)``.

    The listing runs on the cluster; each file's bytes are read by the task
    that decodes it.  Spark's binary file source caps a file at 2 GiB.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.ply")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


class PlyPartition(InputPartition):
    """A byte range of whole vertex records, or a whole file to decode in one task."""

    def __init__(self, path: str, start: int = 0, count: int = 0, offset: int = 0, record_size: int = 0,
                 fmt: str | None = None, props: list | None = None):
        self.path, self.start, self.count = path, start, count
        self.offset, self.record_size, self.fmt, self.props = offset, record_size, fmt, props

    @property
    def whole(self) -> bool:
        return self.fmt is None


class PlyReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root = local_path(options["path"])
        self.chunk_bytes = int(options.get("chunk_bytes", CHUNK_BYTES))

    def _files(self) -> list[str]:
        if os.path.isfile(self.root):
            return [self.root]
        return sorted(glob.glob(os.path.join(self.root, "**", "*.ply"), recursive=True))

    def partitions(self) -> list[PlyPartition]:
        parts = []
        for path in self._files():
            size = os.path.getsize(path)
            with open(path, "rb") as f:
                head = f.read(HEAD_BYTES)
            try:
                header = parse_header(head, complete=len(head) >= size)
            except PlyError:
                continue
            if header is None or FORMATS.get(header.fmt) is None or not all(e.fixed for e in header.elements):
                parts.append(PlyPartition(path))
                continue
            order = FORMATS[header.fmt]
            offset, vertex_offset = header.body_start, None
            for e in header.elements:
                if e.name == "vertex":
                    vertex_offset = offset
                offset += e.count * e.dtype(order).itemsize
            vertex = header.element("vertex")
            if size < offset or vertex.count == 0:
                continue
            rec = vertex.dtype(order).itemsize
            step = max(1, self.chunk_bytes // rec)
            for start in range(0, vertex.count, step):
                parts.append(PlyPartition(path, start, min(step, vertex.count - start), vertex_offset, rec,
                                          header.fmt, [[n, t] for n, t in vertex.props]))
        return parts

    def read(self, partition: PlyPartition) -> Iterator[pa.RecordBatch]:
        target = list(STANDARD)
        names = ["path", "vertex_index", *(n for n, _ in target)]
        uri = "file:" + partition.path
        if partition.whole:
            with open(partition.path, "rb") as f:
                out = decode_whole(uri, f.read(), target)
            if out is not None:
                yield out.rename_columns(names)
            return
        with open(partition.path, "rb") as f:
            f.seek(partition.offset + partition.start * partition.record_size)
            data = f.read(partition.count * partition.record_size)
        yield decode_records(uri, partition.start, data, partition.fmt, partition.props, target).rename_columns(names)


class PlyDataSource(DataSource):
    """``spark.read.format("ply").load(root)``: vertices of every PLY file below ``root``.

    Files are read straight from a file system mounted on every executor.
    Binary files with fixed-size records are planned as byte ranges of
    ``chunk_bytes`` (an option), so a file of any size spreads over many
    tasks and is never held whole in memory; ASCII files and files with
    list properties are decoded whole, one task each.  Unreadable files give
    no rows.  The output has the columns of ``ply_scan``.
    """

    @classmethod
    def name(cls) -> str:
        return "ply"

    def schema(self) -> str:
        return target_schema(list(STANDARD))

    def reader(self, schema) -> PlyReader:
        return PlyReader(self.options)


def read_ply(spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Vertices of every PLY file below ``root`` through the ``ply`` data source."""
    spark.dataSource.register(PlyDataSource)
    return spark.read.format("ply").option("chunk_bytes", str(chunk_bytes)).load(root)
