"""Isolated points, voxel shapes and topic delays against direct computation."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np

from scanvox.operators.neighbourhood import split_isolated_points, voxel_shape_features
from scanvox.plans import scan_points
from scanvox.sources.tables import read_table


def cloud():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(0, 3, (80, 3)), rng.uniform(-60, 60, (60, 3)), [[1500.0, -1500.0, 90.0]] * 3,
                             [[800.1, 0.2, 0.3], [800.101, 0.2, 0.3]]])
    return [(k, *map(float, p)) for k, p in enumerate(np.round(points, 3))]


def by_voxel(rows, size):
    found = defaultdict(list)
    for row in rows:
        q = np.array(row[1:]) / size
        found[tuple((np.sign(q) * np.floor(np.abs(q) + 0.5)).astype(int).tolist())].append(row)
    return found


def test_isolated_points(spark):
    rows = cloud()
    voxels = by_voxel(rows, 4.0)
    around = Counter({v: sum(len(voxels.get(tuple(np.add(v, d).tolist()), ())) for d in product((-1, 0, 1), repeat=3))
                      for v in list(voxels)})
    expected = {r[0] for v, members in voxels.items() if around[v] > 5 for r in members}
    kept, isolated = split_isolated_points(spark.createDataFrame(rows, "k int, x double, y double, z double"))
    assert {r.k for r in kept.collect()} == expected
    assert {r.k for r in isolated.collect()} == {r[0] for r in rows} - expected


def test_voxel_shapes(spark):
    rows = cloud()
    found = {r.voxel_id: r for r in voxel_shape_features(spark.createDataFrame(rows, "k int, x double, y double, z double")).collect()}
    voxels = by_voxel(rows, 1.0)
    assert len(found) == len(voxels)
    for name, members in voxels.items():
        row, points = found["_".join(map(str, name))], np.array([m[1:] for m in members])
        assert row.points == len(points) and abs(row.height_range - np.ptp(points[:, 2])) < 1e-9
        if (points == points[0]).all():
            assert row.linearity is row.planarity is row.sphericity is None
        else:
            c, b, a = np.linalg.eigvalsh(np.cov((points - points.mean(axis=0)).T, bias=True))
            assert np.allclose([row.linearity, row.planarity, row.sphericity], [(a - b) / a, (b - c) / a, c / a], atol=1e-3)


def test_stored_points(spark, small):
    kept = scan_points.remove_isolated_points(spark, small)
    assert kept.columns == ["source_file", "vertex_index", "x", "y", "z"]
    assert kept.count() == kept.dropDuplicates(["source_file", "vertex_index"]).count()
