import numpy as np

from scanvox.llm import near_vectors as nv
from tests.llm.reference import components


def expected(rows, threshold=0.9):
    def unit(v):
        if not v or any(c is None or not np.isfinite(c) for c in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v in rows}
    good = [i for i in units if units[i] is not None]
    pairs = [(a, b) for k, a in enumerate(good) for b in good[k + 1:]
             if len(units[a]) == len(units[b]) and units[a] @ units[b] >= threshold]
    name = components(list(units), pairs)
    return {i: (sum(i in p for p in pairs), name[i], name[i] == i) for i in units}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(150)]
    rows += [(200 + i, [1.0, 2.0, 3.0]) for i in range(30)]
    rows += [(300, None), (301, [0.0, 0.0, 0.0]), (302, [1.0, None, 2.0]), (303, [1.0, 2.0]), (304, [2.0, 4.0]),
             (305, [float("nan")]), (306, []), (307, [1e300, 2e300, 3e300]), (308, [-0.0, 0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nv.near_vectors(df).collect()} == expected(rows)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nv.near_vectors(df).collect()] == [(1, 0, 1, True)]
    assert nv.near_vectors(df.limit(0)).count() == 0


def test_pruning_keeps_every_close_pair():
    rng = np.random.default_rng(2)
    points = np.concatenate([c + 0.05 * rng.normal(size=(60, 4)) for c in rng.normal(size=(12, 4))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = nv.CoverTree(points[::3], 40)
    leaf, gap = tree.leaf(points)
    radius = np.full(len(tree.centres), -1.0)
    np.maximum.at(radius, leaf, gap)
    kept = {tuple(p) for p in tree.close_leaves(radius, 0.2)}
    close = np.argwhere(nv.distances(points, points) <= 0.2)
    assert {tuple(sorted((leaf[a], leaf[b]))) for a, b in close} <= kept
    assert len(kept) < len(tree.centres) ** 2 / 4
