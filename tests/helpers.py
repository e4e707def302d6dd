"""Small point tables built by the tests."""

from __future__ import annotations

import math

from pointsieve.schema import POINT_COLUMNS, POINT_SCHEMA

# Edge rows: (point_idx, X, Y, Z, Intensity, ScanAngleRank), all in file 0.
EDGE_ROWS = [
    (0, 3.0, 4.0, 0.0, 5, 0.0),  # first of three duplicates; fails intensity
    (1, 3.0, 4.0, 0.0, 100, 0.0),  # first duplicate that passes
    (2, 3.0, 4.0, 0.0, 200, 0.0),  # later duplicate
    (3, 0.0, 0.0, 0.5, 10, -15.0),  # on every lower bound
    (4, 60.0, 80.0, 0.0, 500, 15.0),  # on every upper bound
    (5, 0.0, 0.0, 0.25, 100, 0.0),  # too near
    (6, 60.0, 80.0, 0.25, 100, 0.0),  # too far only if Z counts
    (7, 1.0, 1.0, 1.0, 501, 0.0),  # too bright
    (8, 2.0, 2.0, 2.0, 100, -16.0),  # negative angle past the limit
    (9, -0.0, 0.0, 0.5, 100, 0.0),  # signed-zero duplicate of row 3
    (10, 0.8, 1.5, 0.0, 100, 0.0),  # exposes the squared-distance shortcut
    (11, 5.0, 5.0, 5.0, 65535, -128.0),  # storage extremes
    (12, math.nan, 1.0, 1.0, 100, 0.0),  # NaN coordinate
    (13, 6.0, 6.0, 6.0, None, 0.0),  # null attribute
    (14, 3.0, 4.0, 0.001, 100, 0.0),  # close to row 1, not a duplicate
]


def point_row(file_id, point_idx, x, y, z, intensity=100, angle=0.0, **extra):
    row = dict.fromkeys(POINT_COLUMNS)
    row.update(file_id=file_id, point_idx=point_idx, X=x, Y=y, Z=z, Intensity=intensity, ScanAngleRank=angle)
    row.update(
        Classification=2, ReturnNumber=1, NumberOfReturns=1, ScanDirectionFlag=False, EdgeOfFlightLine=False,
        Synthetic=False, KeyPoint=False, Withheld=False, UserData=0, PointSourceId=7,
    )
    row.update(extra)
    return tuple(row[c] for c in POINT_COLUMNS)


def points_frame(spark, rows):
    return spark.createDataFrame([point_row(*r) if not isinstance(r, dict) else point_row(**r) for r in rows], POINT_SCHEMA)


def edge_frame(spark):
    return points_frame(spark, [(0, *r) for r in EDGE_ROWS])


def ids(df):
    return sorted(r["point_idx"] for r in df.select("point_idx").collect())
