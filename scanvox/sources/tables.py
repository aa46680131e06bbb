"""Reading the stored tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back in full with its stored schema.

    ``path`` may be one Parquet file or a folder of part files.  Columns keep
    their stored names, order and types; NaN and nulls stay as stored.
    """
    return spark.read.parquet(path)


def parquet_scan_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with each row's ``file_path`` and 0-based ``row_index`` in its file.

    Parquet keeps rows in write order, so ``(file_path, row_index)`` is the
    order a file-by-file reader would see; it comes from the scan's hidden
    metadata columns, at no extra pass.
    """
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.row_index").alias("row_index"))
