"""Intermediate tables in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scanvox.session import job_folder


class Workspace:
    """A new folder in the cluster's shared storage for the tables of one run.

    Writing a table there cuts its lineage, so a lost executor costs only the
    tasks that were running, and a table used twice is computed once.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.folder = job_folder(self.spark, name)
        self.count = 0
        self.paths = {}

    def keep(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write a table and read it back; ``zstd`` suits large tables of numbers that are read once or twice."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path, compression=compression)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[kept] = path
        return kept

    def forget(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`keep` returned, once nothing reads them any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(table))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
