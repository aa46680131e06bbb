"""The stored voxel map equals one run over the scans that count, whatever arrives when."""

import datetime

import pytest

from scanvox.functions.features import voxel_curve
from scanvox.operators.points import clean_points
from scanvox.operators.voxels import voxel_means, with_voxel_id
from scanvox.sources.tables import read_table
from scanvox.streaming.cleaner import run_until_caught_up
from scanvox.streaming.voxel_map import FILES, add_scans, read_map, stored_sums
from tests.test_ply import encode, make_rows


def in_voxels(df):
    return {r.voxel_id: (r.points, r.files, *(None if v is None else pytest.approx(v) for v in r[3:])) for r in df.collect()}


def near_rows(n, seed):
    """Made-up points that share few voxels."""
    return [(k % 5 / 4, k % 3 / 4, 0.1, i, r, g, b, 3) for k, (_, _, _, i, r, g, b, _) in enumerate(make_rows(n, seed))]


def test_a_small_box_reads_little_of_the_map(spark, tmp_path):
    store, rows = f"{tmp_path}/map", [(k % 400 * 0.5, k // 400 * 0.5, 0.1, 1.0, 1, 2, 3, 4) for k in range(160_000)]
    data = encode(rows)
    add_scans(spark.createDataFrame([("a/wide.ply", datetime.datetime(2026, 3, 2), len(data), bytearray(data))], FILES), "one", store)
    box = ((10.0, 12.0), (20.0, 21.0), (0.0, 1.0))
    part = stored_sums(spark, store, box)
    assert part.count() == 5 * 3 == read_map(spark, store, box).count()
    plan = part._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    assert 15 <= plan.collectLeaves().head().metrics().apply("numOutputRows").value() < len(rows) / 4


def test_curve_keeps_neighbours_together(spark):
    cells = spark.range(8 ** 3).selectExpr("int(id % 8) voxel_x", "int(id / 8 % 8) voxel_y", "int(id / 64) voxel_z")
    ordered = [tuple(r)[:3] for r in cells.withColumn("curve", voxel_curve()).orderBy("curve").collect()]
    for k in range(0, 512, 64):  # every 64 places fill a cube of 4 x 4 x 4
        assert all(max(c) - min(c) == 3 for c in zip(*ordered[k:k + 64], strict=True))
