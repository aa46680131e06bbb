"""The stored voxel table: its order along the curve, and what a search of a box reads."""

import random

from scanvox.operators import voxels as V


def interleaved(*cells):
    """Bits of the cells taken in turn, the first cell's lowest bit first."""
    return sum(((cell >> bit) & 1) << (3 * bit + axis) for bit in range(21) for axis, cell in enumerate(cells))


def test_curve_position_interleaves_the_bits(spark):
    rng = random.Random(3)
    half = 1 << 20
    cells = [[rng.randrange(-half, half) for _ in "xyz"] for _ in range(200)] + [[-half] * 3, [half - 1] * 3, [0, -1, 1]]
    df = spark.createDataFrame([[c + 0.5 for c in row] for row in cells], "x double, y double, z double")
    found = [r[0] for r in df.select(V.curve_position("x", "y", "z", 1.0)).collect()]
    assert found == [interleaved(*(c + half for c in row)) for row in cells]


def test_positions_off_the_curve(spark):
    df = spark.createDataFrame([(1e12, -1e12, None), (float("inf"), float("-inf"), 0.0)], "x double, y double, z double")
    edge = (1 << 21) - 1
    assert [r[0] for r in df.select(V.curve_position("x", "y", "z", 1.0)).collect()] == [
        interleaved(edge, 0, 0), interleaved(edge, 0, 1 << 20)]


def rows_read(df):
    """Rows that the scan under a finished query handed on."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
