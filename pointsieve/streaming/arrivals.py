"""Structured Streaming jobs over arriving scan files and export lines.

`clean_arrivals` keeps the flagship cleaning result current as points
stream in: each micro-batch is filtered (stateless) and merged into a
`PositionTable`, where a late point with a lower (file_id, point_idx)
replaces the survivor it precedes; every such change is appended to a
corrections log. Progress lives in the stream's checkpoint, and a replayed
micro-batch changes nothing in the table, so a restart neither repeats nor loses
points.

`arrival_day_counts` aggregates arriving file rows per UTC day with a
streaming aggregation; each update replaces the counts of the days it
touches. `ingest_lines` keeps field-export ingestion current: lines are
appended as they come, and every export touched by a batch is classified
again from all its lines, so data lines wait for a late header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.dedup import drop_repeats
from pointsieve.plans.cleaning import FLAGSHIP, CleanSettings, apply_filters
from pointsieve.schema import POINT_COLUMNS, POINT_SCHEMA
from pointsieve.streaming.position_table import PositionTable


def clean_arrivals(
    points_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    settings: CleanSettings = FLAGSHIP,
    corrections_path: str | None = None,
    trigger: dict | None = None,
):
    """Start the streaming cleaning run; returns the StreamingQuery."""
    spark = points_stream.sparkSession
    table = PositionTable(spark, table_path, POINT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        passing = apply_filters(batch.select(*POINT_COLUMNS), settings)
        table.merge(passing, corrections_path=corrections_path)

    w = points_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def arrival_day_counts(files_stream: DataFrame, per_file: DataFrame, table_path: str, checkpoint: str, trigger=None):
    """Start the per-day intake aggregation over a stream of file rows; returns the StreamingQuery.

    `per_file` is a static table of file_id, points and passing. Days are
    UTC calendar days of received_at.
    """
    joined = files_stream.select("file_id", "received_at").join(per_file, "file_id", "left")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    counts = joined.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum("passing"), F.lit(0)).cast("long").alias("passing"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)

    w = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def per_file_intake(files: DataFrame, points: DataFrame, settings: CleanSettings = FLAGSHIP) -> DataFrame:
    """Static per-file counts for the intake monitor: distinct points and points passing the tests."""
    from pointsieve.operators.filters import passes

    cond = F.lit(True)
    for t in settings.tests():
        cond = cond & passes(t)
    pts = drop_repeats(points.select("file_id", "point_idx", "X", "Y", "Z", "Intensity", "ScanAngleRank"))
    return pts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"), F.sum(cond.cast("long")).alias("passing")
    ).join(files.select("file_id"), "file_id", "left_semi")


# Received lines are stored in this many folders by export_id, so a batch rereads only its exports' folders.
LINE_BUCKETS = 64


def ingest_lines(lines_stream: DataFrame, lines_path: str, out_path: str, checkpoint: str, trigger=None):
    """Start streaming ingestion of export lines; returns the StreamingQuery.

    Output: every classified line under `out_path`, partitioned by export_id
    and rewritten for every export a batch touches; `status` tells good,
    rejected, header and blank lines apart.
    """
    from pointsieve.sources import exports

    spark = lines_stream.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.pmod(F.col("export_id"), F.lit(LINE_BUCKETS)).cast("int"))
        buckets = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
        if not buckets:
            return
        arrived = f"{lines_path}/batch_id={batch_id}"
        batch.select("bucket", "export_id", "line_no", "path", "line").write.mode("overwrite").partitionBy("bucket").parquet(arrived)
        ids = spark.read.parquet(arrived).select("export_id").distinct()
        held = spark.read.parquet(lines_path).where(F.col("bucket").isin(buckets))
        lines = held.drop("batch_id", "bucket").dropDuplicates(["export_id", "line_no"]).join(ids, "export_id", "left_semi")
        classified = exports.classify_lines(lines).select(
            "export_id", "line_no", "reason", "line", "X", "Y", "Z", "Intensity", "ScanAngleRank", "status"
        )
        classified.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "export_id"
        ).parquet(out_path)

    w = lines_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
