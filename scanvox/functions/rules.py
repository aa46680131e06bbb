"""The cleaner's validation rules as column expressions.

A point passes when its coordinates lie in the survey box, its intensity in
the sensor range and its class code in the allowed set.  The first failing
test names the reason.  All bounds are inclusive, and NaN fails every range
test (``between`` is false for NaN, while a lone ``>=`` would be true).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes, in the order the rule chain tests them.
VALID = "valid"
PARSE_ERROR = "parse_error"
COORD_OUT_OF_BOUNDS = "coord_out_of_bounds"
INTENSITY_OUT_OF_RANGE = "intensity_out_of_range"
INVALID_CLASS = "invalid_class"
JSON_PARSE_ERROR = "json_parse_error"

POINT_REASONS = (VALID, COORD_OUT_OF_BOUNDS, INTENSITY_OUT_OF_RANGE, INVALID_CLASS, PARSE_ERROR)
MESSAGE_REASONS = POINT_REASONS + (JSON_PARSE_ERROR,)

CLEAN = "clean"
DIRTY = "dirty"


@dataclass(frozen=True)
class Rules:
    """Bounds of the cleaner; every bound is inclusive."""

    x_bounds: tuple[float, float] = (-2000.0, 2000.0)
    y_bounds: tuple[float, float] = (-2000.0, 2000.0)
    z_bounds: tuple[float, float] = (-200.0, 500.0)
    intensity_range: tuple[float, float] = (0.0, 65535.0)
    # Allowed class codes: 0 to 9.
    classes: tuple[int, ...] = field(default=tuple(range(10)))
    # Values that stand in for a property the point does not carry.
    absent_intensity: float = 0.0
    absent_class: int = -1


DEFAULT_RULES = Rules()


def _within(c: Column, bounds: tuple[float, float]) -> Column:
    return c.between(F.lit(float(bounds[0])), F.lit(float(bounds[1])))


def in_survey_box(x: Column, y: Column, z: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when all three coordinates lie in the box; NaN gives false."""
    return (
        _within(x.cast("double"), rules.x_bounds)
        & _within(y.cast("double"), rules.y_bounds)
        & _within(z.cast("double"), rules.z_bounds)
    )


def in_intensity_range(intensity: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the intensity lies in the sensor range; NaN gives false."""
    return _within(intensity.cast("double"), rules.intensity_range)


def class_allowed(classification: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the class code is one of the allowed codes."""
    return classification.isin(*[F.lit(c) for c in rules.classes])


def reason_chain(
    readable: Column,
    x: Column,
    y: Column,
    z: Column,
    intensity: Column,
    classification: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """First failing test wins: unreadable, box, intensity, class, else valid.

    ``intensity`` and ``classification`` must already carry the stand-in
    values for absent properties.
    """
    return (
        F.when(~readable, F.lit(PARSE_ERROR))
        .when(~F.coalesce(in_survey_box(x, y, z, rules), F.lit(False)), F.lit(COORD_OUT_OF_BOUNDS))
        .when(~F.coalesce(in_intensity_range(intensity, rules), F.lit(False)), F.lit(INTENSITY_OUT_OF_RANGE))
        .when(~F.coalesce(class_allowed(classification, rules), F.lit(False)), F.lit(INVALID_CLASS))
        .otherwise(F.lit(VALID))
    )


def point_table_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Reason for a typed point row (columns x, y, z, intensity, classification).

    A null cell stands for a property the file lacked: a missing coordinate is
    a parse error, a missing intensity counts as ``absent_intensity`` and a
    missing class as ``absent_class``.
    """
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    intensity = F.coalesce(F.col("intensity").cast("double"), F.lit(rules.absent_intensity))
    classification = F.coalesce(F.col("classification").cast("bigint"), F.lit(rules.absent_class))
    readable = x.isNotNull() & y.isNotNull() & z.isNotNull()
    return reason_chain(readable, x, y, z, intensity, classification, rules)


def clean_result(reason: Column) -> Column:
    """``clean`` for a valid reason, ``dirty`` for any other."""
    return F.when(reason == F.lit(VALID), F.lit(CLEAN)).otherwise(F.lit(DIRTY))


def point_table_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """True exactly when ``point_table_reason`` is ``valid``, as plain range tests.

    Written as a conjunction of null checks, comparisons and set membership
    on the stored columns, so Parquet can use it to skip row groups (the
    reason chain, a CASE expression, cannot be pushed into the scan).
    """
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    i, c = F.col("intensity").cast("double"), F.col("classification").cast("bigint")

    def within(col: Column, bounds: tuple[float, float]) -> Column:
        return (col >= F.lit(float(bounds[0]))) & (col <= F.lit(float(bounds[1])))

    box = within(x, rules.x_bounds) & within(y, rules.y_bounds) & within(z, rules.z_bounds)
    lo, hi = rules.intensity_range
    intensity_ok = within(i, rules.intensity_range)
    if lo <= rules.absent_intensity <= hi:
        intensity_ok = i.isNull() | intensity_ok
    class_ok = c.isin(*[F.lit(v) for v in rules.classes])
    if rules.absent_class in rules.classes:
        class_ok = c.isNull() | class_ok
    return x.isNotNull() & y.isNotNull() & z.isNotNull() & box & intensity_ok & class_ok
