"""Point and file schemas, and the LAS point-format rules they follow."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

# Order columns: which file a point came from and its record number in it.
KEY = ("file_id", "point_idx")
XYZ = ("X", "Y", "Z")

# Point columns in table order, with their Spark types.
POINT_FIELDS = [
    ("file_id", LongType()),
    ("point_idx", LongType()),
    ("X", DoubleType()),
    ("Y", DoubleType()),
    ("Z", DoubleType()),
    ("Intensity", IntegerType()),
    ("ScanAngleRank", FloatType()),
    ("Classification", ShortType()),
    ("ReturnNumber", ShortType()),
    ("NumberOfReturns", ShortType()),
    ("ScanDirectionFlag", BooleanType()),
    ("EdgeOfFlightLine", BooleanType()),
    ("Synthetic", BooleanType()),
    ("KeyPoint", BooleanType()),
    ("Withheld", BooleanType()),
    ("Overlap", BooleanType()),
    ("ScanChannel", ShortType()),
    ("UserData", ShortType()),
    ("PointSourceId", IntegerType()),
    ("GpsTime", DoubleType()),
    ("Red", IntegerType()),
    ("Green", IntegerType()),
    ("Blue", IntegerType()),
    ("Infrared", IntegerType()),
    ("ExtraBytes", BinaryType()),
]
POINT_COLUMNS = [name for name, _ in POINT_FIELDS]
POINT_SCHEMA = StructType([StructField(n, t, True) for n, t in POINT_FIELDS])

# Dimensions without the order columns, as a LAS record carries them.
DIMENSIONS = POINT_COLUMNS[2:]

# The five columns a delimited export must name, and their types.
TEXT_FIELDS = [
    ("X", DoubleType()),
    ("Y", DoubleType()),
    ("Z", DoubleType()),
    ("Intensity", IntegerType()),
    ("ScanAngleRank", FloatType()),
]
TEXT_COLUMNS = [name for name, _ in TEXT_FIELDS]

# Base record length in bytes of LAS point formats 0 to 10.
BASE_RECORD_LENGTH = [20, 28, 26, 34, 57, 63, 30, 36, 38, 59, 67]

# Point formats each LAS minor version allows (all versions are 1.x).
FORMATS_BY_VERSION = {2: range(0, 4), 3: range(0, 6), 4: range(0, 11)}

# Header size in bytes for LAS 1.2, 1.3 and 1.4.
HEADER_SIZE_BY_VERSION = {2: 227, 3: 235, 4: 375}

# Bit 128 of the point-format byte marks a compressed (LAZ) file.
COMPRESSED_BIT = 128

GPS_FORMATS = (1, 3, 4, 5, 6, 7, 8, 9, 10)
RGB_FORMATS = (2, 3, 5, 7, 8, 10)
NIR_FORMATS = (8, 10)
EXTENDED_FORMATS = (6, 7, 8, 9, 10)


def format_dimensions(point_format: int) -> list[str]:
    """Point columns a LAS point format provides, in table order."""
    dims = []
    for name in DIMENSIONS:
        if name == "ExtraBytes":
            continue
        if name in ("Overlap", "ScanChannel") and point_format not in EXTENDED_FORMATS:
            continue
        if name == "GpsTime" and point_format not in GPS_FORMATS:
            continue
        if name in ("Red", "Green", "Blue") and point_format not in RGB_FORMATS:
            continue
        if name == "Infrared" and point_format not in NIR_FORMATS:
            continue
        dims.append(name)
    return dims
