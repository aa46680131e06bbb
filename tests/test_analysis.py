"""Feature derivation from messages and the voxel analysis over JSON lines."""

import json
import math

import pytest


def test_jsonl_reader_keeps_corrupt_lines(spark, tmp_path):
    # Made-up lines for the test: two good objects, a truncated one and single quotes.
    lines = ['{"x": 1.5, "y": NaN}', '{"x": 2}', '{"x": ', "{'x': 3}"]
    (tmp_path / "part.json").write_text("\n".join(lines) + "\n")
    from scanvox.sources.jsonl import CORRUPT_COLUMN, read_jsonl
    df = read_jsonl(spark, str(tmp_path)).cache()
    assert df.count() == 4
    assert CORRUPT_COLUMN in df.columns
    corrupt = sorted(r[0] for r in df.filter(df[CORRUPT_COLUMN].isNotNull()).select(CORRUPT_COLUMN).collect())
    assert corrupt == sorted(['{"x": ', "{'x': 3}"])
    assert {r.x for r in df.filter(df[CORRUPT_COLUMN].isNull()).collect()} == {1.5, 2.0}


def test_distinct_voxels_equals_voxel_rows(spark, medium):
    from scanvox.plans import scan_points as S
    assert S.distinct_voxels(spark, medium).first()[0] == S.voxel_means(spark, medium).count()


def test_repartitioning_changes_nothing(spark, odd):
    from scanvox.operators import points as P
    from scanvox.operators import voxels as V
    pts = spark.read.parquet(f"{odd}/scan_points.parquet")
    a = V.voxel_means(P.clean_points(pts))
    b = V.voxel_means(P.clean_points(pts.repartition(13, "z")))
    assert a.count() == b.count()
    joined = a.alias("a").join(b.alias("b"), "voxel_id")
    assert joined.count() == a.count()
    for r in joined.select("a.mean_x", "b.mean_x", "a.mean_intensity", "b.mean_intensity").collect():
        assert r[0] == pytest.approx(r[1]) and (r[2] is None) == (r[3] is None)
