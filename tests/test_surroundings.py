"""Stray returns, ground and colours against plain-Python versions, with cells crowded beyond one share."""

import math
import random
import statistics

import numpy as np
import pytest
from helpers import point_row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pointsieve.operators.tiles import write_tiles
from pointsieve.schema import POINT_SCHEMA

BAD = [(math.nan, 1.0, 1.0), (1.0, math.inf, 1.0), (1.0, 1.0, -math.inf), (1e300, 1.0, 1.0)]


def flights(spark, rows):
    """A point table with flight_id from (flight, file, x, y, z, further columns)."""
    schema = StructType([*POINT_SCHEMA.fields, StructField("flight_id", LongType())])
    data = [(*point_row(file, i, x, y, z, **more), flight) for i, (flight, file, x, y, z, more) in enumerate(rows)]
    return spark.createDataFrame(data, schema).repartition(5)


def test_one_file_for_each_tile(spark, scratch):
    rows = [(1 + i % 2, i % 5, -150.0 + i, 99.5 + i % 2, float(i), {}) for i in range(300)] + [(1, 1, *p, {}) for p in BAD[:3]]
    cloud = flights(spark, rows)
    tiles = write_tiles(cloud, f"{scratch}/tiles")
    found = {r.point_idx: (r.flight_id, r.tile_x, r.tile_y) for r in tiles.collect()}
    assert found == {i: (r[0], math.floor(r[2] / 100), math.floor(r[3] / 100)) for i, r in enumerate(rows[:300])}
    files = tiles.select("flight_id", "tile_x", "tile_y", F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == len(set(found.values())) == len({r.file for r in files})
    assert tiles.columns == [*cloud.columns, "tile_x", "tile_y"]
