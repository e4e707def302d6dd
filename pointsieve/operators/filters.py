"""The three point filters: scan angle, intensity band and distance band.

Every bound is inclusive, zero is a real bound, and an absent bound (None)
leaves that side open. Bounds are not validated: a minimum above the maximum
or a negative angle limit keeps nothing. A null or NaN operand fails a test,
and so does a NaN bound.

Each test is written so that Catalyst can push it into the Parquet scan:
the angle limit as a `between` rather than `abs(...) <=`, and the distance
band with an implied coordinate box next to the exact square-root test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import point_range

# Relative and absolute slack that keep the implied box of a distance bound
# strictly looser than the exact square-root test, whatever the rounding.
_BOX_RELATIVE_SLACK = 2.0**-40
_BOX_ABSOLUTE_SLACK = 1e-150


def _is_nan(bound) -> bool:
    return bound is not None and isinstance(bound, float) and math.isnan(bound)


def _not_nan(c: Column) -> Column:
    return ~F.isnan(c)


def angle_test(max_angle: float | None, column: str = "ScanAngleRank") -> Column | None:
    """abs(ScanAngleRank) <= max_angle, as a pushable range on the stored float."""
    if max_angle is None:
        return None
    if _is_nan(max_angle):
        return F.lit(False)
    c = F.col(column)
    m = float(max_angle)
    return c.between(F.lit(-m), F.lit(m))


def intensity_test(
    low: float | None = None, high: float | None = None, column: str = "Intensity"
) -> Column | None:
    """low <= Intensity <= high, either side optional."""
    return _band(F.col(column), low, high, guard_nan=False)


def range_test(low: float | None = None, high: float | None = None) -> Column | None:
    """low <= sqrt(X*X + Y*Y + Z*Z) <= high, either side optional.

    With an upper bound the test also carries the box |X|, |Y|, |Z| <= high
    (slightly widened), which every passing point satisfies and which the
    Parquet reader can use to skip row groups.
    """
    test = _band(point_range(), low, high, guard_nan=True)
    if test is None or high is None or _is_nan(high) or float(high) < 0:
        return test
    b = float(high) * (1.0 + _BOX_RELATIVE_SLACK) + _BOX_ABSOLUTE_SLACK
    box = None
    for axis in ("X", "Y", "Z"):
        side = F.col(axis).between(F.lit(-b), F.lit(b))
        box = side if box is None else box & side
    return box & test


def _band(value: Column, low, high, guard_nan: bool) -> Column | None:
    if low is None and high is None:
        return None
    if _is_nan(low) or _is_nan(high):
        return F.lit(False)
    test = None
    if low is not None:
        test = value >= F.lit(float(low))
        if guard_nan:
            # NaN sorts above every number in Spark, so NaN >= low is true.
            test = test & _not_nan(value)
    if high is not None:
        upper = value <= F.lit(float(high))
        test = upper if test is None else test & upper
    return test


def passes(test: Column | None) -> Column:
    """A test as a non-null boolean: null (a null operand) fails."""
    if test is None:
        return F.lit(True)
    return F.coalesce(test, F.lit(False))


def filter_scan_angle(df: DataFrame, max_angle: float | None) -> DataFrame:
    """Keep points whose absolute scan angle is at most `max_angle` degrees."""
    test = angle_test(max_angle)
    return df if test is None else df.where(test)


def filter_intensity(df: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    """Keep points whose intensity lies in [low, high]."""
    test = intensity_test(low, high)
    return df if test is None else df.where(test)


def filter_range(df: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    """Keep points whose distance from the origin lies in [low, high]."""
    test = range_test(low, high)
    return df if test is None else df.where(test)
