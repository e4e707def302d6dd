"""Field-export ingestion runs over the `text_exports` table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.dedup import dedup_xyz
from pointsieve.plans.cleaning import FLAGSHIP, apply_filters
from pointsieve.schema import TEXT_COLUMNS
from pointsieve.session import run_dir, table
from pointsieve.sources import exports

EXPORT_ORDER = ("export_id", "point_idx")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return exports.classify_lines(table(spark, folder, "text_exports"))


def ingest(spark: SparkSession, folder: str, name: str) -> str:
    """Validate every export line; write good points and the quarantine in one pass."""
    out = run_dir(spark, name)
    exports.write_ingested(_classified(spark, folder), out)
    return out


def ingested_points(spark: SparkSession, written: str) -> DataFrame:
    df = spark.read.parquet(f"{written}/status=good")
    return df.select("export_id", F.col("line_no").alias("point_idx"), *TEXT_COLUMNS)


def quarantine(spark: SparkSession, written: str) -> DataFrame:
    return spark.read.parquet(f"{written}/status=rejected").select("export_id", "line_no", "reason", "line")


def ingest_text_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Good export lines as points: export_id, point_idx (= line_no) and the five values."""
    written = ingest(spark, folder, "ingest_text_exports")
    return _good_or_empty(spark, written)


def _good_or_empty(spark: SparkSession, written: str) -> DataFrame:
    from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StructField, StructType

    from pyspark.errors import AnalysisException

    try:
        return ingested_points(spark, written)
    except AnalysisException:
        schema = StructType(
            [StructField("export_id", LongType()), StructField("point_idx", LongType())]
            + [StructField(n, t) for n, t in zip(TEXT_COLUMNS, [DoubleType()] * 3 + [IntegerType(), FloatType()])]
        )
        return spark.createDataFrame([], schema)


def text_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined export lines with the first failing reason."""
    return exports.rejected_lines(_classified(spark, folder))


def text_export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: header accepted, data lines, good, rejected and blank lines."""
    return exports.export_summary(_classified(spark, folder))


def clean_text_exports_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship cleaning run over ingested export points, written as Parquet."""
    pts = ingest_text_exports(spark, folder)  # also writes the rejected lines
    kept = dedup_xyz(apply_filters(pts, FLAGSHIP), order_by=EXPORT_ORDER)
    out = run_dir(spark, "clean_text_exports_flagship")
    kept.write.parquet(out)
    return spark.read.schema(kept.schema).parquet(out)
