"""A cloud cut into a regular grid of square tiles, one file for each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pointsieve.schema import XYZ


def write_tiles(points: DataFrame, path: str, side: float = 100.0, within: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Write each tile of each cloud as one Parquet file with all columns, and return the tiles as read back.

    The files lie in folders by cloud, `tile_x` and `tile_y` (the coordinates
    divided by `side`, rounded down), so a reader that filters by them opens only the tiles
    it needs. Height doesn't matter. Points with a null, NaN or infinite
    coordinate lie in no tile and are left out.
    """
    spark = points.sparkSession
    finite = reduce(lambda a, b: a & b, (F.abs(F.col(c)) < float("inf") for c in XYZ))
    tile = {"tile_x": F.floor(F.col("X") / side), "tile_y": F.floor(F.col("Y") / side)}
    placed = points.where(finite).withColumns(tile)
    folders = [*within, *tile]
    # All rows of a tile meet in one task, which writes them straight through; a record limit would cut files.
    placed.repartition(*folders).write.option("maxRecordsPerFile", 0).partitionBy(*folders).parquet(path)
    schema = StructType([*points.schema, *[StructField(name, LongType()) for name in tile]])
    return spark.read.schema(schema).parquet(path).select(*schema.names)
