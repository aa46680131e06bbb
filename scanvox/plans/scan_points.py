"""Jobs over decoded scan points (the ``scan_points`` table).

``scan_points`` holds one row per PLY vertex per file: ``source_file``,
``vertex_index``, ``x``, ``y``, ``z``, ``intensity``, ``red``, ``green``,
``blue``, ``classification``.  A null cell means the file lacked that
property.  The clean points are those whose validation reason is ``valid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scanvox.functions import features as feat
from scanvox.operators import neighbourhood as N
from scanvox.operators import objects
from scanvox.operators import points as P
from scanvox.operators import profile as prof
from scanvox.operators import voxels as V
from scanvox.operators.lookups import class_dedup, class_scan
from scanvox.plans.lookups import CLASS_DEDUP_SQL
from scanvox.session import job_folder
from scanvox.sinks.files import overwrite_and_read_back
from scanvox.sources import tables
from scanvox.sources.tables import read_table

KEY = ("source_file", "vertex_index")
#: Class list that names the class codes in the class distribution.
STANDARD_CLASS_LIST = "file:/landing/ply/classes_9.txt"


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scan_points")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_points(_points(spark, folder))


def validate_point_table(spark: SparkSession, folder: str) -> DataFrame:
    """One validation reason per stored point, first failing test winning."""
    return P.validate_point_table(_points(spark, folder)).select(*KEY, "reason")


def coord_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each point lies in the inclusive survey box."""
    return P.coord_bounds(_points(spark, folder)).select(*KEY, "in_bounds")


def intensity_range(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each point's intensity (0 when missing) lies in the sensor range."""
    return P.intensity_range(_points(spark, folder)).select(*KEY, "in_range")


def class_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each point's class code (-1 when missing) is allowed."""
    return P.class_allowlist(_points(spark, folder)).select(*KEY, "class_ok")


def distance_3d(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's straight-line distance from the frame origin."""
    return P.with_distances(_points(spark, folder)).select(*KEY, "distance_from_origin")


def distance_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's horizontal distance from the frame origin."""
    return P.with_distances(_points(spark, folder)).select(*KEY, "distance_2d_horizontal")


def normalize_rgb(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's colour channels as fractions of full scale."""
    return P.with_normalized_rgb(_points(spark, folder)).select(
        *KEY, "red_normalized", "green_normalized", "blue_normalized"
    )


def brightness_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each point labelled dark, medium or bright by its channel sum."""
    return P.with_brightness_class(_points(spark, folder)).select(*KEY, "brightness_class")


def brightness_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's mean normalised colour."""
    return P.with_brightness_avg(_points(spark, folder)).select(*KEY, "brightness_avg")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen-column feature table of the clean points."""
    return P.select_features(_clean(spark, folder))


def distance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points whose distance lies within the data's own range."""
    return P.distance_filter(P.with_distances(_clean(spark, folder))).select(*KEY, "distance_from_origin")


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A few feature rows for a quick look."""
    return P.preview(select_features(spark, folder), n)


def voxel_index(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.1-unit voxel indices of each clean point."""
    return V.with_voxel_index(_clean(spark, folder)).select(*KEY, "voxel_x", "voxel_y", "voxel_z")


def voxel_id(spark: SparkSession, folder: str) -> DataFrame:
    """The voxel name of each clean point."""
    return V.with_voxel_id(_clean(spark, folder)).select(*KEY, "voxel_id")


def voxel_means(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points downsampled to mean values per occupied 0.1-unit voxel."""
    return V.voxel_means(_clean(spark, folder))


def distinct_voxels(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of occupied voxels of the clean points."""
    return V.distinct_voxels(_clean(spark, folder))


def approx_distinct_voxels(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of the number of occupied voxels."""
    return V.approx_distinct_voxels(_clean(spark, folder))


def distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distance profile of the clean points."""
    return prof.distance_stats(P.with_distances(_clean(spark, folder)))


def intensity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Intensity profile of the clean points."""
    return prof.intensity_stats(_clean(spark, folder))


def brightness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points per brightness class."""
    return prof.brightness_counts(P.with_brightness_class(_clean(spark, folder)))


def scan_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per scanned file, points passing validation and failing per reason."""
    return prof.quality_by_file(P.validate_point_table(_points(spark, folder)))


def class_distribution(spark: SparkSession, folder: str, class_list: str = STANDARD_CLASS_LIST) -> DataFrame:
    """Clean points per class code, named from the standard class list."""
    lines = read_table(spark, folder, "class_lines").filter(F.col("path") == F.lit(class_list))
    return prof.class_distribution(_clean(spark, folder), class_dedup(class_scan(lines)))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored point table read back in full, with its stored schema."""
    return tables.parquet_scan(spark, tables.table_path(folder, "scan_points"))


def voxel_parquet_sink(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Overwrite the voxel table at ``location``, by default in a new job folder, and read it back.

    Voxels are stored along a space-filling curve, so that reading a small
    box (:func:`scanvox.operators.voxels.voxels_in_box`) skips most of the table.
    The row count and schema of the table as read back are written beside
    it as ``report`` (rows, schema in DDL form).
    """
    root = location or job_folder(spark, "voxel-sink")
    back, _ = overwrite_and_read_back(V.along_curve(voxel_means(spark, folder)), f"{root}/voxels")
    spark.createDataFrame([(back.count(), back.schema.simpleString())], "rows bigint, schema string").write.mode(
        "overwrite").parquet(f"{root}/report")
    return back


def _distinct_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points, each vertex once however often its file was ingested."""
    return _clean(spark, folder).dropDuplicates(["source_file", "vertex_index"])


def remove_isolated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points without those that have almost no others around them.

    The isolated points are written to a table of their own in a new job folder.
    """
    columns = ["source_file", "vertex_index", "x", "y", "z"]
    kept, isolated = N.split_isolated_points(_distinct_clean(spark, folder).select(*columns))
    isolated.select(*columns).write.parquet(f"{job_folder(spark, 'isolated-points')}/isolated")
    return kept.select(*columns)


def voxel_shape_features(spark: SparkSession, folder: str) -> DataFrame:
    """How linear, flat or scattered the clean points of each 1-unit voxel lie."""
    return N.voxel_shape_features(_distinct_clean(spark, folder))


def scan_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Separate objects among the clean points, such as single poles or vehicles, with their bounding boxes."""
    return objects.scan_objects(_distinct_clean(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each stage of the voxel analysis of the clean points.

    The loaded and filtered counts are observed while the voxel table is
    written, so the points are read once.
    """
    seen = Observation("stages")
    features = P.with_distances(_clean(spark, folder)).observe(
        seen, F.count(F.lit(1)).alias("loaded"), F.count("distance_from_origin").alias("filtered")
    )
    out = job_folder(spark, "voxel-table")
    back, written = overwrite_and_read_back(V.voxel_means(features), out)
    counts = seen.get
    rows = [
        ("loaded", counts["loaded"]),
        ("filtered", counts["filtered"]),
        ("projected", counts["loaded"]),
        ("voxels", written),
        ("reloaded", back.count()),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, with the
# stored tables registered as views under their own names.

POINT_REASONS_SQL = """
SELECT *,
  CASE
    WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'parse_error'
    WHEN NOT (x BETWEEN -2000 AND 2000 AND y BETWEEN -2000 AND 2000 AND z BETWEEN -200 AND 500)
      THEN 'coord_out_of_bounds'
    WHEN NOT (COALESCE(CAST(intensity AS DOUBLE), 0) BETWEEN 0 AND 65535) THEN 'intensity_out_of_range'
    WHEN COALESCE(CAST(classification AS BIGINT), -1) NOT BETWEEN 0 AND 9 THEN 'invalid_class'
    ELSE 'valid'
  END AS reason
FROM scan_points
"""

CLEAN_FEATURES_SQL = f"""
SELECT source_file, vertex_index, x, y, z, CAST(intensity AS DOUBLE) AS intensity,
  CAST(red AS BIGINT) AS red, CAST(green AS BIGINT) AS green, CAST(blue AS BIGINT) AS blue,
  sqrt(x * x + y * y + z * z) AS distance_from_origin,
  sqrt(x * x + y * y) AS distance_2d_horizontal,
  CASE WHEN red IS NULL OR green IS NULL OR blue IS NULL THEN NULL
       WHEN CAST(red AS DOUBLE) + green + blue < 255 THEN 'dark'
       WHEN CAST(red AS DOUBLE) + green + blue < 510 THEN 'medium'
       ELSE 'bright' END AS brightness_class,
  red / 255.0 AS red_normalized, green / 255.0 AS green_normalized, blue / 255.0 AS blue_normalized,
  (red / 255.0 + green / 255.0 + blue / 255.0) / 3 AS brightness_avg,
  CAST(round(x / 0.1) AS INTEGER) AS voxel_x,
  CAST(round(y / 0.1) AS INTEGER) AS voxel_y,
  CAST(round(z / 0.1) AS INTEGER) AS voxel_z
FROM ({POINT_REASONS_SQL}) WHERE reason = 'valid'
"""

VALIDATE_POINT_TABLE_SQL = f"SELECT source_file, vertex_index, reason FROM ({POINT_REASONS_SQL})"

COORD_BOUNDS_SQL = """
SELECT source_file, vertex_index,
  COALESCE(x BETWEEN -2000 AND 2000 AND y BETWEEN -2000 AND 2000 AND z BETWEEN -200 AND 500, false) AS in_bounds
FROM scan_points
"""

INTENSITY_RANGE_SQL = """
SELECT source_file, vertex_index,
  COALESCE(CAST(intensity AS DOUBLE), 0) BETWEEN 0 AND 65535 AS in_range
FROM scan_points
"""

CLASS_ALLOWLIST_SQL = """
SELECT source_file, vertex_index,
  COALESCE(CAST(classification AS BIGINT), -1) BETWEEN 0 AND 9 AS class_ok
FROM scan_points
"""

DISTANCE_3D_SQL = "SELECT source_file, vertex_index, sqrt(x * x + y * y + z * z) AS distance_from_origin FROM scan_points"

DISTANCE_2D_SQL = "SELECT source_file, vertex_index, sqrt(x * x + y * y) AS distance_2d_horizontal FROM scan_points"

NORMALIZE_RGB_SQL = """
SELECT source_file, vertex_index, red / 255.0 AS red_normalized,
  green / 255.0 AS green_normalized, blue / 255.0 AS blue_normalized
FROM scan_points
"""

BRIGHTNESS_CLASS_SQL = """
SELECT source_file, vertex_index,
  CASE WHEN red IS NULL OR green IS NULL OR blue IS NULL THEN NULL
       WHEN CAST(red AS DOUBLE) + green + blue < 255 THEN 'dark'
       WHEN CAST(red AS DOUBLE) + green + blue < 510 THEN 'medium'
       ELSE 'bright' END AS brightness_class
FROM scan_points
"""

BRIGHTNESS_AVG_SQL = """
SELECT source_file, vertex_index, (red / 255.0 + green / 255.0 + blue / 255.0) / 3 AS brightness_avg
FROM scan_points
"""

SELECT_FEATURES_SQL = f"""
SELECT x, y, z, intensity, red, green, blue, distance_from_origin, distance_2d_horizontal,
  brightness_class, red_normalized, green_normalized, blue_normalized
FROM ({CLEAN_FEATURES_SQL})
"""

DISTANCE_FILTER_SQL = f"""
SELECT source_file, vertex_index, distance_from_origin FROM ({CLEAN_FEATURES_SQL})
WHERE distance_from_origin IS NOT NULL
"""

VOXEL_INDEX_SQL = f"SELECT source_file, vertex_index, voxel_x, voxel_y, voxel_z FROM ({CLEAN_FEATURES_SQL})"

VOXEL_ID_SQL = f"""
SELECT source_file, vertex_index,
  CAST(voxel_x AS VARCHAR) || '_' || CAST(voxel_y AS VARCHAR) || '_' || CAST(voxel_z AS VARCHAR) AS voxel_id
FROM ({CLEAN_FEATURES_SQL})
"""

VOXEL_MEANS_SQL = f"""
SELECT CAST(voxel_x AS VARCHAR) || '_' || CAST(voxel_y AS VARCHAR) || '_' || CAST(voxel_z AS VARCHAR) AS voxel_id,
  avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(intensity) AS mean_intensity,
  avg(red_normalized) AS mean_red_norm, avg(green_normalized) AS mean_green_norm,
  avg(blue_normalized) AS mean_blue_norm, avg(brightness_avg) AS mean_brightness
FROM ({CLEAN_FEATURES_SQL})
GROUP BY voxel_x, voxel_y, voxel_z
"""

DISTINCT_VOXELS_SQL = f"""
SELECT count(*) AS distinct_voxels FROM (SELECT DISTINCT voxel_x, voxel_y, voxel_z FROM ({CLEAN_FEATURES_SQL}))
"""

DISTANCE_STATS_SQL = f"""
SELECT min(distance_from_origin) AS min_distance, max(distance_from_origin) AS max_distance,
  avg(distance_from_origin) AS mean_distance, count(distance_from_origin) AS count_distance
FROM ({CLEAN_FEATURES_SQL})
"""

INTENSITY_STATS_SQL = f"""
SELECT min(intensity) AS min_intensity, max(intensity) AS max_intensity, avg(intensity) AS avg_intensity
FROM ({CLEAN_FEATURES_SQL})
"""

BRIGHTNESS_COUNTS_SQL = f"""
SELECT brightness_class, count(*) AS count FROM ({CLEAN_FEATURES_SQL}) GROUP BY brightness_class
"""

SCAN_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS points,
  count(*) FILTER (WHERE reason = 'valid') AS valid,
  count(*) FILTER (WHERE reason = 'coord_out_of_bounds') AS coord_out_of_bounds,
  count(*) FILTER (WHERE reason = 'intensity_out_of_range') AS intensity_out_of_range,
  count(*) FILTER (WHERE reason = 'invalid_class') AS invalid_class,
  count(*) FILTER (WHERE reason = 'parse_error') AS parse_error
FROM ({POINT_REASONS_SQL})
GROUP BY source_file
"""

STAGE_COUNTS_SQL = f"""
WITH f AS ({CLEAN_FEATURES_SQL}),
     v AS (SELECT DISTINCT voxel_x, voxel_y, voxel_z FROM f)
SELECT 'loaded' AS stage, (SELECT count(*) FROM f) AS rows
UNION ALL SELECT 'filtered', (SELECT count(distance_from_origin) FROM f)
UNION ALL SELECT 'projected', (SELECT count(*) FROM f)
UNION ALL SELECT 'voxels', (SELECT count(*) FROM v)
UNION ALL SELECT 'reloaded', (SELECT count(*) FROM v)
"""

PARQUET_SCAN_SQL = "SELECT * FROM scan_points"

CLASS_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT CAST(classification AS BIGINT) AS classification FROM ({POINT_REASONS_SQL}) WHERE reason = 'valid'),
c AS (SELECT class_id, class_name FROM ({CLASS_DEDUP_SQL}) WHERE path = 'file:/landing/ply/classes_9.txt')
SELECT p.classification, c.class_name, count(*) AS points
FROM p LEFT JOIN c ON p.classification = c.class_id
GROUP BY p.classification, c.class_name
"""


def scan_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tails of distance and intensity of the clean points, per file and over the whole survey.

    Stored copies of a point count once.  The sketches of the files are merged
    for the survey, so the points are read once.
    """
    points = _clean(spark, folder).dropDuplicates(KEY)
    measures = {"distance": feat.distance_3d("x", "y", "z"), "intensity": F.col("intensity")}
    return prof.value_percentiles(prof.value_sketches(points, "source_file", measures), "source_file",
                                  {"p01": 0.01, "p50": 0.5, "p99": 0.99})
