"""Profiles of the feature table: statistics and counts per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanvox.functions import rules as R


def distance_stats(df: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and non-null count of ``distance_from_origin``."""
    d = F.col("distance_from_origin")
    return df.agg(
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
        F.avg(d).alias("mean_distance"),
        F.count(d).alias("count_distance"),
    )


def intensity_stats(df: DataFrame) -> DataFrame:
    """Minimum, maximum and mean intensity as doubles; nulls are ignored."""
    i = F.col("intensity").cast("double")
    return df.agg(
        F.min(i).alias("min_intensity"),
        F.max(i).alias("max_intensity"),
        F.avg(i).alias("avg_intensity"),
    )


def brightness_counts(df: DataFrame) -> DataFrame:
    """Rows per ``brightness_class``; points without colour form the null group."""
    return df.groupBy("brightness_class").agg(F.count(F.lit(1)).alias("count"))


def reason_counts(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows per validation reason; reasons that never occur give no row."""
    return df.groupBy(F.col(reason).alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def quality_by_file(df: DataFrame, file_column: str = "source_file", reason: str = "reason") -> DataFrame:
    """Per file: the number of points and the number with each point reason.

    One aggregation with conditional counts; partial aggregation on the map
    side keeps a hot file from landing whole on one reducer.
    """
    r = F.col(reason)
    return df.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("points"),
        *[F.count_if(r == F.lit(code)).alias(code) for code in
          (R.VALID, R.COORD_OUT_OF_BOUNDS, R.INTENSITY_OUT_OF_RANGE, R.INVALID_CLASS, R.PARSE_ERROR)],
    )


def class_distribution(points: DataFrame, classes: DataFrame) -> DataFrame:
    """Points per class code with the class name attached.

    Points are counted per code first, so the join sees one row per code on
    each side (the class list is de-duplicated per id) and never touches the
    point rows.  Codes missing from the list keep a null name.
    """
    counts = points.groupBy(F.col("classification").cast("bigint").alias("classification")).agg(
        F.count(F.lit(1)).alias("points")
    )
    names = classes.select(F.col("class_id").alias("classification"), "class_name")
    return counts.join(names, "classification", "left").select("classification", "class_name", "points")


#: Size of quantile sketches.  Ranks are off by less than 0.0008 with 99 % certainty, and by less
#: than 0.002 but for a chance too small to matter; smaller groups than this are exact.
SKETCH_SIZE = 4096


def value_sketches(df: DataFrame, group: str, measures: dict[str, Column], size: int = SKETCH_SIZE) -> DataFrame:
    """``(group, measure, values, sketch)``: the count and a mergeable quantile sketch of every measure per group.

    Nulls don't count.  Sketches of parts of the data, whether files or days,
    merge into that of the whole, so stored ones never have to be built again.
    """
    wide = df.groupBy(group).agg(*[F.struct(F.count(c).alias("values"), F.kll_sketch_agg_double(c.cast("double"), size).alias("sketch"))
                                   .alias(name) for name, c in measures.items()])
    return wide.select(group, F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"{name}.values").alias("values"),
                                                          F.col(f"{name}.sketch").alias("sketch")) for name in measures])))


def value_percentiles(sketches: DataFrame, group: str, fractions: dict[str, float], size: int = SKETCH_SIZE) -> DataFrame:
    """Values at ``fractions`` of every group's measures, and of all groups together under a null group.

    Each is a value that occurs; it is null when a group has none.
    """
    whole = sketches.groupBy("measure").agg(F.sum("values").alias("values"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    every = sketches.select(group, "measure", "values", "sketch").union(
        whole.select(F.lit(None).cast("string"), "measure", "values", "sketch"))
    some = F.when(F.col("values") > 0, F.col("sketch"))
    return every.select(group, "measure", "values",
                        *[F.kll_sketch_get_quantile_double(some, F.lit(f)).alias(name) for name, f in fractions.items()])
