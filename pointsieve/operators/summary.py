"""Counts and bounds of point tables, per file and for a whole cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BOUNDS = ("min_x", "max_x", "min_y", "max_y", "min_z", "max_z")


def _bound_aggs(prefix: str = ""):
    return [
        F.min(f"{prefix}X").alias("min_x"),
        F.max(f"{prefix}X").alias("max_x"),
        F.min(f"{prefix}Y").alias("min_y"),
        F.max(f"{prefix}Y").alias("max_y"),
        F.min(f"{prefix}Z").alias("min_z"),
        F.max(f"{prefix}Z").alias("max_z"),
    ]


def count_points(df: DataFrame) -> DataFrame:
    """One row: `rows` (repeats included) and `points`, distinct (file_id, point_idx)."""
    per_key = df.groupBy("file_id", "point_idx").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("points"),
    )


def cloud_metadata(df: DataFrame, by: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Per group: distinct points and the actual XYZ bounds of its points."""
    return df.groupBy(*by).agg(F.count_distinct("point_idx").alias("points"), *_bound_aggs())


def cloud_metadata_total(df: DataFrame) -> DataFrame:
    """One row over the whole cloud: files, distinct points and XYZ bounds."""
    per_file = cloud_metadata(df)
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
        F.min("min_z").alias("min_z"),
        F.max("max_z").alias("max_z"),
    )
