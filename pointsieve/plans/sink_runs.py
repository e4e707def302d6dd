"""Writing the point table to LAS, text and Parquet, and converting field exports to LAS.

Each run writes with one of the committed sinks and returns what it wrote,
read back with the matching reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.dedup import drop_repeats
from pointsieve.plans.export_runs import ingest_text_exports
from pointsieve.plans.runs import points
from pointsieve.schema import POINT_COLUMNS, POINT_SCHEMA
from pointsieve.session import run_dir, table
from pointsieve.sources.las import read_las, settings_from_catalog, write_las
from pointsieve.sources.text import TEXT_WRITE_COLUMNS, read_text, write_text


def sink_las(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable file's points written as one LAS file with the source's settings."""
    files = table(spark, folder, "scan_files").where(F.col("signature") == "LASF")
    pts = drop_repeats(points(spark, folder)).join(files.select("file_id"), "file_id", "left_semi")
    out = run_dir(spark, "sink_las")
    write_las(pts, out, settings=settings_from_catalog(files))
    return read_las(spark, out)


def sink_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every file's points written as comma-separated text with a header line."""
    out = run_dir(spark, "sink_text")
    write_text(drop_repeats(points(spark, folder)), out)
    return read_text(spark, out).select("file_id", "point_idx", *TEXT_WRITE_COLUMNS)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The point table written to a Parquet folder, repeated rows once."""
    out = run_dir(spark, "sink_parquet")
    drop_repeats(points(spark, folder)).write.parquet(out)
    return spark.read.schema(POINT_SCHEMA).parquet(out).select(*POINT_COLUMNS)


def convert_text_to_las(spark: SparkSession, folder: str) -> DataFrame:
    """Validated field exports written as LAS with the writer's defaults, one file per export.

    Defaults: LAS 1.2, point format 3, scale 0.01, offset 0. Points with a
    NaN coordinate cannot be stored and are left out. Each record also
    carries its line number, so the files tell which line a point came from.
    """
    good = ingest_text_exports(spark, folder)  # also writes the rejected lines
    storable = good.where(~F.isnan("X") & ~F.isnan("Y") & ~F.isnan("Z"))
    out = run_dir(spark, "convert_text_to_las")
    write_las(storable, out, key="export_id", keep_index=True)
    back = read_las(spark, out)
    return back.select(F.col("file_id").alias("export_id"), "point_idx", "X", "Y", "Z", "Intensity")


# Reference SQL (DuckDB) for the sinks above.
_POINTS = "(SELECT DISTINCT ON (file_id, point_idx) * FROM scan_points)"
SINK_LAS_SQL = f"SELECT * FROM {_POINTS} p WHERE file_id IN (SELECT file_id FROM scan_files WHERE signature = 'LASF')"
SINK_PARQUET_SQL = f"SELECT * FROM {_POINTS} p"
SINK_TEXT_SQL = f"SELECT * EXCLUDE (ExtraBytes) FROM {_POINTS} p"
