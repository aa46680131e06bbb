"""Objects of a point cloud against a plain flood fill."""

from collections import defaultdict
from itertools import product

import numpy as np

from scanvox.operators.objects import BLOCK, linked_in_blocks, scan_objects, touching_parts
from scanvox.plans import scan_points

SCHEMA = "x double, y double, z double, intensity double, classification int"


def test_objects_match_a_flood_fill(spark):
    rng = np.random.default_rng(5)
    places = np.round(rng.uniform(-4, 4, (250, 3)), 2)
    chain = [(30 + 0.5 * k, 0.5 * k, 0.0, None, 3) for k in range(40)]
    rows = [(*map(float, p), float(k), int(k % 2)) for k, p in enumerate(places)] + chain
    cells = defaultdict(list)
    for r in rows:
        q = np.array(r[:3]) / 0.5
        cells[(r[4], *(np.sign(q) * np.floor(np.abs(q) + 0.5)).astype(int).tolist())].append(r)
    expected, left = {}, set(cells)
    while left:
        todo = [left.pop()]
        found = []
        while todo:
            c = todo.pop()
            found.append(c)
            near = {(c[0], *np.add(c[1:], d).tolist()) for d in product((-1, 0, 1), repeat=3)} & left
            left -= near
            todo += near
        points = [r for c in found for r in cells[c]]
        known = [r[3] for r in points if r[3] is not None]
        expected[min(found)] = (len(found), len(points), min(r[0] for r in points), max(r[2] for r in points),
                                round(sum(known) / len(known), 6) if known else None)
    got = {tuple(r[:4]): (r.voxels, r.points, r.min_x, r.max_z, r.mean_intensity and round(r.mean_intensity, 6))
           for r in scan_objects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_only_faces_of_blocks_are_compared_across_tasks(spark):
    """A wall through two blocks is one part in each, and these touch."""
    wall = [(3, x, y, 5, 1) for x in range(-BLOCK, BLOCK) for y in range(BLOCK)]
    voxels = spark.createDataFrame(wall, "classification long, voxel_x int, voxel_y int, voxel_z int, points long")
    linked = linked_in_blocks(voxels)
    assert {tuple(r.part) for r in linked.select("part").distinct().collect()} == {(3, -BLOCK, 0, 5), (3, 0, 0, 5)}
    pairs = touching_parts(linked)
    assert {frozenset((tuple(r.node), tuple(r.to))) for r in pairs.collect()} == {frozenset({(3, -BLOCK, 0, 5), (3, 0, 0, 5)})}
    assert pairs.count() < 4 * BLOCK


def test_no_points(spark):
    assert scan_objects(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_clean_point_is_in_one_object(spark, odd):
    clean = scan_points.validate_point_table(spark, odd).where("reason = 'valid'")
    objects = scan_points.scan_objects(spark, odd)
    assert objects.agg({"points": "sum"}).first()[0] == clean.select("source_file", "vertex_index").distinct().count()
