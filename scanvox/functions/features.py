"""Per-point features: distances, normalised colour, brightness, voxel keys.

All arithmetic is in double precision.  Inputs are widened before dividing
and never rounded first: a float 0.15 and a double 0.15 fall in different
voxels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default edge length of a voxel on each axis.
VOXEL_SIZE = 0.1
#: Full scale of a colour channel.
COLOR_FULL_SCALE = 255.0


@dataclass(frozen=True)
class BrightnessScale:
    """Labels a point by the sum of its three colour channels.

    A sum below ``dark_below`` is ``dark``, below ``medium_below`` is
    ``medium``, anything else ``bright``.
    """

    dark_below: float = 255.0
    medium_below: float = 510.0
    dark: str = "dark"
    medium: str = "medium"
    bright: str = "bright"


DEFAULT_BRIGHTNESS = BrightnessScale()


def _d(name: str | Column) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.cast("double")


def distance_3d(x: str | Column = "x", y: str | Column = "y", z: str | Column = "z") -> Column:
    """Straight-line distance from the frame origin; NaN in gives NaN out."""
    return F.sqrt(_d(x) * _d(x) + _d(y) * _d(y) + _d(z) * _d(z))


def distance_2d(x: str | Column = "x", y: str | Column = "y") -> Column:
    """Horizontal distance from the frame origin; z is ignored."""
    return F.sqrt(_d(x) * _d(x) + _d(y) * _d(y))


def normalized(channel: str | Column, full_scale: float = COLOR_FULL_SCALE) -> Column:
    """A colour channel as a fraction of full scale, unclipped; null stays null."""
    return _d(channel) / F.lit(float(full_scale))


def brightness_class(
    red: str | Column = "red",
    green: str | Column = "green",
    blue: str | Column = "blue",
    scale: BrightnessScale = DEFAULT_BRIGHTNESS,
) -> Column:
    """``dark``/``medium``/``bright`` from the channel sum; null if any channel is null."""
    s = _d(red) + _d(green) + _d(blue)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < F.lit(scale.dark_below), F.lit(scale.dark))
        .when(s < F.lit(scale.medium_below), F.lit(scale.medium))
        .otherwise(F.lit(scale.bright))
    )


def brightness_avg(
    red_norm: str | Column = "red_normalized",
    green_norm: str | Column = "green_normalized",
    blue_norm: str | Column = "blue_normalized",
) -> Column:
    """Mean of the three normalised channels; null if any is null."""
    return (_d(red_norm) + _d(green_norm) + _d(blue_norm)) / F.lit(3.0)


#: Largest quotient whose index is computed; beyond it the index is null.
_INDEX_LIMIT = float(2**31 - 1)


def round_half_away(q: Column) -> Column:
    """``q`` rounded to the nearest integer, halves away from zero, as a bigint.

    Equal to Spark's ``round`` on doubles, which rounds the shortest decimal
    form of the value: a double and its shortest decimal form can never lie
    on opposite sides of a representable half.  Written with ``floor`` and
    an exact fraction (exact below 2^52), it avoids a
    decimal conversion per value.  The size is rounded and the sign put back,
    as the fraction of a small negative value would not be exact.  Callers
    keep ``q`` finite and bounded.
    """
    size = F.abs(q)
    whole = F.floor(size)
    rounded = whole + (size - whole >= F.lit(0.5)).cast("bigint")
    return F.when(q < 0, -rounded).otherwise(rounded)


def voxel_index(coord: str | Column, size: float = VOXEL_SIZE) -> Column:
    """Index of the voxel centred nearest to ``coord``.

    The coordinate is divided by the size (never multiplied by its inverse)
    and rounded half away from zero, so voxels are centred on multiples of
    the size.  NaN, infinite or out-of-range input gives null instead of
    failing the query.
    """
    q = _d(coord) / F.lit(float(size))
    in_range = ~F.isnan(q) & (F.abs(q) <= F.lit(_INDEX_LIMIT))
    return F.when(in_range, round_half_away(q)).cast("int")


def voxel_id(vx: str | Column = "voxel_x", vy: str | Column = "voxel_y", vz: str | Column = "voxel_z") -> Column:
    """Voxel name such as ``-3_12_0``: the three indices in base 10 joined by ``_``.

    A point with any null index has no voxel (null id) rather than sharing a
    name with unrelated points.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (vx, vy, vz)]
    return F.when(
        cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull(),
        F.concat_ws("_", *[c.cast("string") for c in cols]),
    )


#: Shifts and masks that move the 21 bits of a number three places apart.
_SPREAD = ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249))


def voxel_curve(vx: str = "voxel_x", vy: str = "voxel_y", vz: str = "voxel_z") -> Column:
    """Place of a voxel on the Z-order curve: voxels with near places are near each other.

    Indices count from -2^20; they repeat after 2^21, which costs order but nothing else.
    """
    steps = ", ".join(f"struct({bits} as bits, {mask}L as mask)" for bits, mask in _SPREAD)
    spread = [f"aggregate(array({steps}), ({c} + 1048576L) & 2097151L, (a, s) -> (a | shiftleft(a, s.bits)) & s.mask)" for c in (vx, vy, vz)]
    return F.expr(f"{spread[0]} | shiftleft({spread[1]}, 1) | shiftleft({spread[2]}, 2)")
