"""Incremental maintenance of the cleaned point table from arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointsieve.schema import POINT_COLUMNS
from pointsieve.session import run_dir, table
from pointsieve.streaming.upserts import merge_arrivals


def incremental_upsert_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Merge arriving files, in received_at order, into the cleaned table keyed by position."""
    t = merge_arrivals(
        spark,
        run_dir(spark, "incremental_upsert_clean"),
        table(spark, folder, "scan_points"),
        table(spark, folder, "scan_files"),
    )
    return t.read().select(*POINT_COLUMNS)
