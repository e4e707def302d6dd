"""A log of the points that a cleaning run had kept and a later day's arrivals replaced.

Per exact position, the cleaned cloud keeps the first point by file and
record. When a late file brings an earlier one, whoever has read the old point
needs to hear of it, once for each day on which the kept point changed.

The survivors so far lie in a `PositionTable`, each with its day and the
survivor of the days before. A micro-batch is compared only with the survivors
at its own positions. Days may be cut into micro-batches anywhere, and one
micro-batch may hold many days; days must come in order. A micro-batch that is
run again after a stop adds entries that the log already has, and `read` returns each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from pointsieve.operators.dedup import dedup_xyz
from pointsieve.plans.cleaning import FLAGSHIP, CleanSettings, apply_filters
from pointsieve.schema import KEY, POINT_SCHEMA, XYZ
from pointsieve.streaming.position_table import PositionTable

#: The day a point arrived (null: unknown, after all others), the point, and the survivor before that day.
CHANGE_SCHEMA = StructType([
    *[f for f in POINT_SCHEMA if f.name in (*KEY, *XYZ)],
    StructField("batch", DateType()), StructField("old_file_id", LongType()), StructField("old_point_idx", LongType()),
])
#: Days that sort before and after all others.
FIRST, NO_DAY = "0001-01-01", "9999-12-31"


def utc_day(moment: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


class CorrectionsLog:
    """The log and the survivors under one folder. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.arrived, self.changes = spark, f"{path.rstrip('/')}/arrived", f"{path.rstrip('/')}/changes"
        self.survivors = PositionTable(spark, f"{path.rstrip('/')}/survivors", CHANGE_SCHEMA)

    def add(self, points: DataFrame) -> None:
        """Log what `points` (with the day of arrival as `batch`) replace, and keep the new survivors."""
        number = self.survivors.manifest()["version"] + 1
        daily = dedup_xyz(points.select("batch", *KEY, *XYZ), within=("batch",))
        daily.write.mode("overwrite").parquet(f"{self.arrived}/{number}")
        daily = self.spark.read.schema(daily.schema).parquet(f"{self.arrived}/{number}")

        held = self.survivors.read_around(daily).join(daily.select(*XYZ).distinct(), list(XYZ), "left_semi")
        point, known = F.struct(*KEY), F.struct("old_file_id", "old_point_idx").cast("struct<file_id: bigint, point_idx: bigint>")
        rows = held.select(*XYZ, "batch", point.alias("point"), point.alias("held"))
        rows = rows.unionByName(daily.select(*XYZ, "batch", point.alias("point")), allowMissingColumns=True)
        days = rows.groupBy(*XYZ, "batch").agg(F.min("point").alias("point"), F.min("held").alias("held"))
        day = F.coalesce("batch", F.lit(NO_DAY).cast("date"))
        earlier = held.where("old_file_id IS NOT NULL").select(*XYZ, F.lit(FIRST).cast("date").alias("day"), known.alias("point"))
        steps = days.withColumn("day", day).unionByName(earlier, allowMissingColumns=True)
        before = Window.partitionBy(*XYZ).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("old", F.min("point").over(before)).where(F.col("day") > FIRST)
        lower = lambda than: F.col(than).isNull() | (F.col("point") < F.col(than))
        changed = steps.where(lower("old") & lower("held")).select(
            "point.*", *XYZ, "batch", F.col("old.file_id").alias("old_file_id"), F.col("old.point_idx").alias("old_point_idx"))
        changed.write.mode("overwrite").parquet(f"{self.changes}/number={number}")
        self.survivors.merge(self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.changes}/number={number}"))

    def read(self) -> DataFrame:
        """One row per replaced survivor: the day, the position, the old point and the new one."""
        if self.survivors.manifest()["version"] < 0:
            changes = self.spark.createDataFrame([], CHANGE_SCHEMA)
        else:
            changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes)
        new = F.min(F.struct(*KEY)).alias("new")  # the last word of a day that came in several parts
        place = [(F.col(c) + F.lit(0.0)).alias(c) for c in XYZ]  # a zero without a sign
        rows = changes.where("old_file_id IS NOT NULL").groupBy("batch", *place, "old_file_id", "old_point_idx").agg(new)
        return rows.select("batch", *XYZ, "old_file_id", "old_point_idx", F.col("new.file_id").alias("new_file_id"),
                           F.col("new.point_idx").alias("new_point_idx"))


def log_corrections(points_stream: DataFrame, files: DataFrame, path: str, checkpoint: str, settings: CleanSettings = FLAGSHIP,
                    trigger: dict | None = None):
    """Start logging the corrections of a stream of points; returns the StreamingQuery.

    A point's day is that of its file's `received_at` in `files`. Points of
    files missing there come last and have no day.
    """
    log = CorrectionsLog(points_stream.sparkSession, path)
    came = files.select("file_id", utc_day(F.col("received_at")).alias("batch"))

    def step(batch: DataFrame, batch_id: int) -> None:
        log.add(apply_filters(batch, settings).join(came, "file_id", "left"))

    writer = points_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
