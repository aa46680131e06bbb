"""Validation and feature derivation for typed point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvox.functions import features as feat
from scanvox.functions import rules as R

#: Columns of the point feature table, in order.
FEATURE_COLUMNS = (
    "x", "y", "z", "intensity", "red", "green", "blue",
    "distance_from_origin", "distance_2d_horizontal", "brightness_class",
    "red_normalized", "green_normalized", "blue_normalized",
)

#: Means kept per voxel, as (output name, input column).
VOXEL_MEANS = (
    ("mean_x", "x"),
    ("mean_y", "y"),
    ("mean_z", "z"),
    ("mean_intensity", "intensity"),
    ("mean_red_norm", "red_normalized"),
    ("mean_green_norm", "green_normalized"),
    ("mean_blue_norm", "blue_normalized"),
    ("mean_brightness", "brightness_avg"),
)


def with_missing_properties(df: DataFrame) -> DataFrame:
    """Add null columns for standard point properties the table lacks.

    A decoded file without intensity, colour or class has no such column; the
    rules treat the null as an absent property.
    """
    wanted = {
        "intensity": "double", "red": "int", "green": "int", "blue": "int",
        "classification": "int",
    }
    missing = {k: F.lit(None).cast(t) for k, t in wanted.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def validate_point_table(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES, column: str = "reason") -> DataFrame:
    """Add the cleaner's reason to each typed point row.

    The rule chain is the message cleaner's: a null coordinate is a parse
    error; a null intensity counts as 0 and a null class as -1.
    """
    return with_missing_properties(df).withColumn(column, R.point_table_reason(rules))


def clean_points(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Keep the rows that pass validation (narrow filter, no shuffle).

    The test is the rule chain's ``valid`` outcome stated as range and null
    checks, which reach the Parquet scan as pushed filters.
    """
    return with_missing_properties(df).filter(R.point_table_valid(rules))


def coord_bounds(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Add ``in_bounds``: all three coordinates in the survey box (NaN fails)."""
    return df.withColumn(
        "in_bounds", F.coalesce(R.in_survey_box(F.col("x"), F.col("y"), F.col("z"), rules), F.lit(False))
    )


def intensity_range(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Add ``in_range``: intensity, 0 when missing, in the sensor range (NaN fails)."""
    df = with_missing_properties(df)
    i = F.coalesce(F.col("intensity").cast("double"), F.lit(rules.absent_intensity))
    return df.withColumn("in_range", F.coalesce(R.in_intensity_range(i, rules), F.lit(False)))


def class_allowlist(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Add ``class_ok``: class code, -1 when missing, in the allowed set."""
    df = with_missing_properties(df)
    c = F.coalesce(F.col("classification").cast("bigint"), F.lit(rules.absent_class))
    return df.withColumn("class_ok", F.coalesce(R.class_allowed(c, rules), F.lit(False)))


def with_distances(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "distance_from_origin": feat.distance_3d(),
        "distance_2d_horizontal": feat.distance_2d(),
    })


def with_normalized_rgb(df: DataFrame, full_scale: float = feat.COLOR_FULL_SCALE) -> DataFrame:
    return with_missing_properties(df).withColumns({
        "red_normalized": feat.normalized("red", full_scale),
        "green_normalized": feat.normalized("green", full_scale),
        "blue_normalized": feat.normalized("blue", full_scale),
    })


def with_brightness_class(df: DataFrame, scale: feat.BrightnessScale = feat.DEFAULT_BRIGHTNESS) -> DataFrame:
    return with_missing_properties(df).withColumn("brightness_class", feat.brightness_class(scale=scale))


def with_brightness_avg(df: DataFrame, full_scale: float = feat.COLOR_FULL_SCALE) -> DataFrame:
    """Add ``brightness_avg``, deriving the normalised channels when absent."""
    if "red_normalized" not in df.columns:
        df = with_normalized_rgb(df, full_scale)
    return df.withColumn("brightness_avg", feat.brightness_avg())


def select_features(
    df: DataFrame,
    full_scale: float = feat.COLOR_FULL_SCALE,
    scale: feat.BrightnessScale = feat.DEFAULT_BRIGHTNESS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The thirteen-column feature table the voxel analysis reads.

    Columns already present are kept as they are (for example features that
    arrived with the points); missing ones are derived.  ``keep`` names extra
    leading columns to carry, such as message coordinates.
    """
    df = with_missing_properties(df)
    derived = {
        "distance_from_origin": feat.distance_3d(),
        "distance_2d_horizontal": feat.distance_2d(),
        "brightness_class": feat.brightness_class(scale=scale),
        "red_normalized": feat.normalized("red", full_scale),
        "green_normalized": feat.normalized("green", full_scale),
        "blue_normalized": feat.normalized("blue", full_scale),
    }
    df = df.withColumns({k: v for k, v in derived.items() if k not in df.columns})
    types = {
        "x": "double", "y": "double", "z": "double", "intensity": "double",
        "red": "bigint", "green": "bigint", "blue": "bigint",
        "distance_from_origin": "double", "distance_2d_horizontal": "double",
        "brightness_class": "string", "red_normalized": "double",
        "green_normalized": "double", "blue_normalized": "double",
    }
    return df.select(*keep, *[F.col(c).cast(types[c]).alias(c) for c in FEATURE_COLUMNS])


def distance_filter(df: DataFrame, lower: float | None = None, upper: float | None = None) -> DataFrame:
    """Keep rows whose ``distance_from_origin`` lies within inclusive bounds.

    Without bounds the range is the column's own minimum and maximum.  Every
    non-null value lies within those by definition (Spark orders NaN above all
    numbers), so the default filter only drops null distances and needs no
    extra pass over the data to find the bounds.  With explicit bounds a NaN
    distance fails the test.
    """
    d = F.col("distance_from_origin")
    if lower is None and upper is None:
        return df.filter(d.isNotNull())
    cond = d.isNotNull()
    if lower is not None:
        cond = cond & (d >= F.lit(float(lower))) & ~F.isnan(d)
    if upper is not None:
        cond = cond & (d <= F.lit(float(upper))) & ~F.isnan(d)
    return df.filter(cond)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A handful of rows for a quick look, in no defined order."""
    return df.limit(n)
