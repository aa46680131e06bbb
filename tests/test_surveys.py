"""Ground, labels, levels of detail, PLY export, frames and class prediction against direct computation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanvox.operators import frames, levels, terrain
from scanvox.operators.class_model import predict_classes
from scanvox.sinks.workspace import Workspace

POINTS = "source_file string, vertex_index bigint, x double, y double, z double, classification int"


def cloud(seed=1):
    """Sparse and dense places, and many points at one position."""
    rng = np.random.default_rng(seed)
    places = np.concatenate([rng.uniform(-30, 30, (150, 3)) * [1, 1, 0.1], rng.normal(5, 0.05, (120, 3)),
                             rng.normal(-8, 1, (150, 3)), [[2.0, 2.0, 0.0]] * 30, [[-0.0, 0.0, 0.0], [0.0, -0.0, 0.0]],
                             np.arange(12)[:, None] * [4.0, 0.0, 0.0] + [100, 0, 0]])
    return [("ab"[k % 2], k, *map(float, p), int(rng.random() < 0.15)) for k, p in enumerate(np.round(places, 3))]


def test_ground(spark):
    rows = cloud()
    cell = lambda r: tuple(int(math.copysign(math.floor(abs(v) + 0.5), v)) for v in r[2:4])
    lows = defaultdict(lambda: math.inf)
    for r in rows:
        lows[cell(r)] = min(lows[cell(r)], r[4])
    near = lambda c, of: [v for d, v in of.items() if abs(c[0] - d[0]) <= 10 and abs(c[1] - d[1]) <= 10]
    base = {c: min(near(c, lows)) for c in list(lows)}
    ground = {c: max(near(c, base)) for c in base}
    found = terrain.height_above_ground(spark.createDataFrame(rows, POINTS)).collect()
    assert {r.vertex_index: (r.ground_z, r.height) for r in found} == {r[1]: (ground[cell(r)], r[4] - ground[cell(r)]) for r in rows}
    assert min(r.height for r in found) >= 0


def test_levels(spark, tmp_path):
    rows = cloud()
    leveled = levels.with_levels(spark.createDataFrame(rows, POINTS))
    levels.write_levels(leveled, str(tmp_path / "levels"))
    found = leveled.collect()
    cube = lambda r, n: tuple(math.floor(v / (64 / 2 ** n)) for v in (r.x, r.y, r.z))
    assert sorted(r.vertex_index for r in found) == [r[1] for r in rows]
    assert {r.level for r in found} >= {0, 1, 2, 3, 5, 9}
    shown = Counter((r.level, cube(r, r.level)) for r in found)
    for r in found:
        assert (r.cube_x, r.cube_y, r.cube_z) == cube(r, r.level)
        assert r.level == 9 or shown[r.level, cube(r, r.level)] == 1
        assert all(shown[n, cube(r, n)] for n in range(r.level))
    part = levels.read_level(spark, str(tmp_path / "levels"), 9, (4, 4, 4), (6, 6, 6))
    assert {r.vertex_index for r in part.collect()} == {r.vertex_index for r in found if r.level == 9 and min(r.x, r.y, r.z) >= 4 and max(r.x, r.y, r.z) <= 6}


def test_tasks_that_choose_points_grow_in_number(spark, monkeypatch):
    points = spark.createDataFrame(cloud(), POINTS)
    whole = {(r.vertex_index, r.level) for r in levels.with_levels(points).collect()}
    monkeypatch.setattr(levels, "TASK_ROWS", 10)
    chosen = levels.chosen_points(Workspace(points, "levels"), points)
    assert chosen.rdd.getNumPartitions() > 20
    assert {(r.vertex_index, r.level) for r in chosen.collect()} == {(k, level) for k, level in whole if level < 9}


def ply(path, kind, rows, extra=""):
    """An ASCII file made up for the test."""
    header = f"ply\nformat ascii 1.0\nelement vertex {len(rows)}\nproperty double x\nproperty double y\nproperty double z\nproperty uchar classification\n{kind}\nproperty double gps_time\nend_header\n"
    content = (header + "".join(" ".join(map(str, r)) + "\n" for r in rows)).encode()
    return path, len(content), bytearray(content)


@pytest.mark.parametrize("stretch", [2, 1000])
def test_frames(spark, stretch):
    rows = [(0, 0, 0, 1, 4000000000, 1.0), (0, 0, 0, 1, 4000000000, 2.0), (9999, 0, 0, 1, 4000000000, 2.0), (0, 0, 0, 1, 7, 1.0),
            (0, 0, 0, 1, 7, 0.5), (0, 0, 0, 1, 9, "nan"), (0, 0, 0, 1, 4000000000, 3.5), (0, 0, 0, 1, 8, 5.0), (0, 0, 0, 1, 8, 5.0), (0, 0, 0, 1, 8, 4.0)]
    files = [ply("f", "property uint sweep", rows), ply("other", "property uint turn", rows),
             ply("list", "property list uchar uint sweep", [(0, 0, 0, 1, 1, 7, 1.0)])]
    points = frames.timed_points(spark.createDataFrame(files, "path string, length bigint, content binary"))
    found = {r.sweep: tuple(r)[2:] for r in frames.drive_frames(points, stretch).collect()}
    assert found == {7: (2, 2, 0.5, 1.0, False, None), 8: (3, 3, 4.0, 5.0, False, 3.0), 9: (1, 1, None, None, False, None),
                     4000000000: (4, 3, 1.0, 3.5, True, None)}


def test_predicted_classes(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(600):
        c = int(rng.integers(0, 3))
        colour = [int(v) for v in np.clip(rng.normal([40, 120, 200][c], 15, 3), 0, 255)]
        rows.append((f"f{k % 3}", k, c, None if k % 50 == 0 else float(10000 * c + rng.normal(5000, 1500)), *(colour if k % 40 else [None] * 3)))
    schema = "source_file string, vertex_index bigint, classification int, intensity double, red int, green int, blue int"
    points = spark.createDataFrame(rows, schema)
    found = {r.vertex_index: r.predicted_class for r in predict_classes(points).collect()}
    assert len(found) == 600 and sum(found[r[1]] != r[2] for r in rows) < 30
    # The classes of a file have no part in its own predictions.
    bare = points.withColumn("classification", F.when(F.col("source_file") != "f0", F.col("classification")))
    again = {r.vertex_index: r.predicted_class for r in predict_classes(bare).collect()}
    assert all(again[r[1]] == found[r[1]] for r in rows if r[0] == "f0")
    alone = predict_classes(points.where("source_file = 'f0'")).collect()
    assert {r.predicted_class for r in alone} == {None}
    assert predict_classes(points.limit(0)).count() == 0
