"""Point-table jobs against reference SQL, on regular and odd tables."""

import pytest

from scanvox.plans import scan_points as S
from tests.oracle import check

CASES = [
    ("validate_point_table", S.VALIDATE_POINT_TABLE_SQL),
    ("coord_bounds", S.COORD_BOUNDS_SQL),
    ("intensity_range", S.INTENSITY_RANGE_SQL),
    ("class_allowlist", S.CLASS_ALLOWLIST_SQL),
    ("distance_3d", S.DISTANCE_3D_SQL),
    ("distance_2d", S.DISTANCE_2D_SQL),
    ("normalize_rgb", S.NORMALIZE_RGB_SQL),
    ("brightness_class", S.BRIGHTNESS_CLASS_SQL),
    ("brightness_avg", S.BRIGHTNESS_AVG_SQL),
    ("select_features", S.SELECT_FEATURES_SQL),
    ("distance_filter", S.DISTANCE_FILTER_SQL),
    ("voxel_index", S.VOXEL_INDEX_SQL),
    ("voxel_id", S.VOXEL_ID_SQL),
    ("voxel_means", S.VOXEL_MEANS_SQL),
    ("distinct_voxels", S.DISTINCT_VOXELS_SQL),
    ("distance_stats", S.DISTANCE_STATS_SQL),
    ("intensity_stats", S.INTENSITY_STATS_SQL),
    ("brightness_counts", S.BRIGHTNESS_COUNTS_SQL),
    ("scan_quality_by_file", S.SCAN_QUALITY_BY_FILE_SQL),
    ("stage_counts", S.STAGE_COUNTS_SQL),
    ("voxel_parquet_sink", S.VOXEL_MEANS_SQL),
    ("parquet_scan", S.PARQUET_SCAN_SQL),
    ("class_distribution", S.CLASS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, sql):
    check(getattr(S, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, sql):
    check(getattr(S, name)(spark, medium), medium, sql)


def test_approx_distinct_voxels_within_five_percent(spark, medium):
    exact = S.distinct_voxels(spark, medium).first()[0]
    approx = S.approx_distinct_voxels(spark, medium).first()[0]
    assert exact > 0 and abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("n", [1, 5, 20])
def test_preview_rows_come_from_features(spark, odd, n):
    feats = S.select_features(spark, odd)
    shown = S.preview(spark, odd, n).cache()
    assert shown.count() == min(n, feats.count())
    # Each shown row occurs in the features at least as often as it is shown.
    assert shown.exceptAll(feats).count() == 0


def test_voxel_means_has_one_exchange(spark, small):
    plan = S.voxel_means(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_filter_equals_valid_reason(spark, odd):
    from scanvox.operators import points as P
    pts = spark.read.parquet(f"{odd}/scan_points.parquet")
    by_reason = P.validate_point_table(pts).filter("reason = 'valid'").drop("reason")
    assert by_reason.exceptAll(P.clean_points(pts)).count() == 0
    assert P.clean_points(pts).exceptAll(by_reason).count() == 0


def test_clean_filter_reaches_the_scan(spark, small):
    df = S.voxel_means(spark, small)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(x,-2000.0)" in plan and "LessThanOrEqual(z,500.0)" in plan


def test_voxel_rounding_equals_spark_round(spark):
    import random
    from pyspark.sql import functions as F
    from scanvox.functions.features import voxel_index
    rng = random.Random(7)
    values = [k * 0.05 for k in range(-400, 401)] + [k * 0.005 for k in range(-2000, 2001)]
    values += [rng.uniform(-2000, 2000) for _ in range(20000)] + [rng.uniform(-1, 1) for _ in range(5000)]
    values += [0.49999999999999994, -0.49999999999999994, 0.15, 0.25, -0.25, -0.04, 0.45, 0.95, 1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    cmp = df.select(
        "x", voxel_index("x").alias("fast"), F.round(F.col("x") / F.lit(0.1)).try_cast("int").alias("spark")
    )
    assert cmp.filter(~F.col("fast").eqNullSafe(F.col("spark"))).count() == 0
    odd = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (1e300,)], "x double")
    assert [r[0] for r in odd.select(voxel_index("x")).collect()] == [None, None, None, None]
