"""Batch upserts of arriving files into the position-keyed cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.plans.cleaning import FLAGSHIP, CleanSettings, apply_filters
from pointsieve.schema import POINT_COLUMNS, POINT_SCHEMA
from pointsieve.session import run_dir
from pointsieve.streaming.position_table import PositionTable


def merge_arrivals(
    spark: SparkSession,
    table_path: str,
    points: DataFrame,
    files: DataFrame,
    settings: CleanSettings = FLAGSHIP,
    every: str = "month",
) -> PositionTable:
    """Merge files into the cleaned table in the order they came, one merge for each `every` (a `date_trunc` unit).

    The points that pass the tests are staged by arrival once, so that a merge
    reads only its own. Files missing from the catalog come last. Later calls
    add to the same table, and merging a file again changes nothing.
    """
    table = PositionTable(spark, table_path, POINT_SCHEMA)
    came = F.date_format(F.date_trunc(every, "received_at"), "yyyyMMddHHmmss")
    arrivals = files.select("file_id", came.alias("came"))
    passing = apply_filters(points.select(*POINT_COLUMNS), settings).join(arrivals, "file_id", "left")
    staged = run_dir(spark, "arrivals")
    passing.withColumn("came", F.coalesce("came", F.lit("unknown"))).write.partitionBy("came").parquet(staged)
    rows = spark.read.schema(f"{_ddl()}, came string").parquet(staged)
    for arrival in sorted(r.came for r in rows.select("came").distinct().collect()):
        table.merge(rows.where(F.col("came") == arrival).drop("came"))
    return table


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POINT_SCHEMA.fields)
