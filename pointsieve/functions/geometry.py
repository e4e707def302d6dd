"""Geometric column expressions: distance from the origin and octree cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_range(x: str = "X", y: str = "Y", z: str = "Z") -> Column:
    """Distance from the coordinate origin, sqrt(X*X + Y*Y + Z*Z).

    The products are formed and summed left to right in double before the
    square root; comparing squared distances instead would change which
    points sit on a bound.
    """
    cx, cy, cz = (F.col(c).cast("double") for c in (x, y, z))
    return F.sqrt(cx * cx + cy * cy + cz * cz)


def normalized_xyz(*cols: str) -> list[Column]:
    """Coordinates with -0.0 turned into 0.0, so that equal positions hash equal."""
    return [F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in cols]


def octree_cell(value: Column, low, side, depth: int) -> Column:
    """Cell index of a coordinate at an octree depth.

    The root cube starts at `low` and has edge `side`; depth `d` splits each
    axis into 2**d cells. Multiplying by a power of two is exact in double,
    so a cell at depth d+1 always lies inside its parent at depth d. `low`
    and `side` are numbers or columns (one cube per group of rows).
    """
    n = 1 << depth
    low_c = low if isinstance(low, Column) else F.lit(float(low))
    side_c = side if isinstance(side, Column) else F.lit(float(side))
    t = (value.cast("double") - low_c) / side_c
    return F.least(F.floor(t * F.lit(float(n))), F.lit(n - 1)).cast("int")
