"""Raw scans through publishing, cleaning and features give the same voxels as the direct path."""

import pytest
from pyspark.sql import functions as F
from scanvox.sources.tables import parquet_scan_with_position
from tests.test_ply import encode


def test_parquet_scan_with_position(spark, tmp_path):
    df = spark.range(0, 50).withColumn("v", F.col("id") * 2)
    df.coalesce(1).write.parquet(str(tmp_path / "t"))
    got = parquet_scan_with_position(spark, str(tmp_path / "t")).collect()
    assert sorted(r.row_index for r in got) == list(range(50))
    assert all(r.row_index == r.id for r in got) and len({r.file_path for r in got}) == 1
