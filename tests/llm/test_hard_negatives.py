import math
import random

import pytest
from pyspark.sql import functions as F

from scanvox.llm import hard_negatives as H
from scanvox.llm.hard_negatives import hard_negatives
from scanvox.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows, every, positives=5, negatives=3):
    """The same search over lists; ``rows`` holds (id, vector, label)."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a)
        for score, p, same in [r for r in ranked if r[2]][:positives]:
            near = [r for r in ranked if not r[2] and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            out += [(a, p, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(out)


def made_up_rows(n, seed, grid):
    rng = random.Random(seed)
    return [(i, [round(rng.gauss(0.3, 0.6) * grid) / grid for _ in range(4)], rng.randrange(3)) for i in range(n)]


@pytest.mark.parametrize("grid", [2, 1000])
def test_random_vectors_match_a_plain_search(spark, monkeypatch, grid):
    # A coarse grid gives many ties.  Small tiles and blocks make every path run.
    monkeypatch.setattr(H, "TILE", 7)
    monkeypatch.setattr(H, "ANCHOR_BYTES", 32 * 9)
    rows = made_up_rows(150, grid, grid)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = expected(rows, 5)
    assert want and sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 5 == 0).collect())) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = made_up_rows(40, 3, 4)
    rows += [(100, None, 1), (101, [1.0, None, 0.0, 0.0], 1), (102, [nan] * 4, 1), (103, [inf, 0.0, 0.0, 0.0], 2), (104, [1.0] * 4, None),
             (None, [1.0] * 4, 1), (105, [], 1), (110, [0.5], 2), (120, [0.0] * 4, 0)]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA).withColumn("label_", F.lit(0)).withColumn("anchor", F.lit("x"))
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 5 == 0).collect())) == expected(rows, 5)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_huge_components_do_not_overflow(spark):
    df = spark.createDataFrame([(1, [1e300, 1.0], 1), (2, [1e300, 2.0], 1), (3, [4e5, 1.0], 2)], SCHEMA)
    assert [(r.anchor_id, r.positive_id) for r in hard_negatives(df, F.col("vec_id") == 1, lowest=0).collect()] == [(1, 2)]


def test_stored_embeddings(spark, odd):
    df = read_table(spark, odd, "embeddings").withColumn("label", F.col("vec_id") % 3)
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).dropDuplicates().collect())) == expected(rows, 10)
