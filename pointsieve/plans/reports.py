"""Reports over the scanned points: counts, bounds, stage losses and repeats.

Functions take (spark, folder) and read the tables of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators import quality, summary
from pointsieve.operators.dedup import drop_repeats
from pointsieve.plans.cleaning import FLAGSHIP
from pointsieve.session import table


def _points(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    df = table(spark, folder, "scan_points")
    return df.select(*cols) if cols else df


def count_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the point table, and distinct points."""
    return summary.count_points(_points(spark, folder, "file_id", "point_idx"))


def cloud_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: distinct points and actual XYZ bounds."""
    return summary.cloud_metadata(_points(spark, folder, "file_id", "point_idx", "X", "Y", "Z"))


def cloud_metadata_total(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cloud: files, distinct points and actual XYZ bounds."""
    return summary.cloud_metadata_total(_points(spark, folder, "file_id", "point_idx", "X", "Y", "Z"))


def _flagship_accounting(spark: SparkSession, folder: str) -> DataFrame:
    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "X", "Y", "Z", "Intensity", "ScanAngleRank"))
    return quality.stage_accounting(pts, FLAGSHIP)


def filter_rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, how many points each stage of the flagship run removes, and how many stay."""
    return _flagship_accounting(spark, folder).select(
        "file_id", "points", "fail_angle", "fail_intensity", "fail_range", "duplicates", "kept"
    )


def clean_summary_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: files, points, points passing the flagship tests, and points kept."""
    flights = table(spark, folder, "flights").select("flight_id", "site")
    files = table(spark, folder, "scan_files").select("file_id", "flight_id")
    per_file = _flagship_accounting(spark, folder)
    per_flight = (
        files.join(per_file, "file_id", "left")
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("points").alias("points"),
            F.sum("passing").alias("passing"),
            F.sum("kept").alias("kept"),
        )
    )
    out = flights.join(per_flight, "flight_id", "left")
    return out.select(
        "flight_id",
        "site",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "points", "passing", "kept")],
    )


def dedup_loss_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, points removed by global deduplication, within the file or across files."""
    return quality.dedup_loss(_points(spark, folder)).select(
        "file_id", "points", "kept", "removed_within", "removed_across"
    )


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files that share exact positions, with the number shared."""
    return quality.shared_positions(_points(spark, folder, "file_id", "X", "Y", "Z"))


def top_repeated_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty positions held by the most points."""
    return quality.top_positions(_points(spark, folder, "file_id", "point_idx", "X", "Y", "Z"), 20)


def repeated_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose records were delivered more than once."""
    return quality.repeated_records(_points(spark, folder, "file_id", "point_idx"))


def points_outside_header_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, points outside the bounds its header declares."""
    return quality.outside_header_bounds(_points(spark, folder), table(spark, folder, "scan_files"))


# Reference SQL (DuckDB) for the reports above.
_PTS = "(SELECT DISTINCT ON (file_id, point_idx) * FROM scan_points)"
_NX = "CASE WHEN X = 0 THEN 0.0 ELSE X END"
_NY = "CASE WHEN Y = 0 THEN 0.0 ELSE Y END"
_NZ = "CASE WHEN Z = 0 THEN 0.0 ELSE Z END"
_D = "sqrt(X*X + Y*Y + Z*Z)"

COUNT_POINTS_SQL = "SELECT count(*) AS rows, count(DISTINCT (file_id, point_idx)) AS points FROM scan_points"
CLOUD_METADATA_SQL = (
    "SELECT file_id, count(DISTINCT point_idx) AS points, min(X) AS min_x, max(X) AS max_x, "
    "min(Y) AS min_y, max(Y) AS max_y, min(Z) AS min_z, max(Z) AS max_z FROM scan_points GROUP BY file_id"
)
CLOUD_METADATA_TOTAL_SQL = (
    "SELECT count(DISTINCT file_id) AS files, count(DISTINCT (file_id, point_idx)) AS points, "
    "min(X) AS min_x, max(X) AS max_x, min(Y) AS min_y, max(Y) AS max_y, min(Z) AS min_z, max(Z) AS max_z "
    "FROM scan_points"
)
_STAGED = (
    f"SELECT *, NOT coalesce(abs(ScanAngleRank) <= 15, FALSE) AS fa, "
    f"coalesce(abs(ScanAngleRank) <= 15, FALSE) AND NOT coalesce(Intensity >= 50 AND Intensity <= 1000, FALSE) AS fi, "
    f"coalesce(abs(ScanAngleRank) <= 15 AND Intensity >= 50 AND Intensity <= 1000, FALSE) "
    f"AND NOT coalesce({_D} >= 0.5 AND {_D} <= 100 AND NOT isnan({_D}), FALSE) AS fr, "
    f"coalesce(abs(ScanAngleRank) <= 15 AND Intensity >= 50 AND Intensity <= 1000 "
    f"AND {_D} >= 0.5 AND {_D} <= 100 AND NOT isnan({_D}), FALSE) AS ok FROM {_PTS} p"
)
_KEPT = (
    f"SELECT file_id, point_idx FROM (SELECT file_id, point_idx, row_number() OVER (PARTITION BY {_NX}, {_NY}, {_NZ} "
    f"ORDER BY file_id, point_idx) rn FROM ({_STAGED}) s WHERE ok) k WHERE rn = 1"
)
_ACCOUNTING = (
    "SELECT s.file_id, count(*) AS points, count(*) FILTER (WHERE fa) AS fail_angle, "
    "count(*) FILTER (WHERE fi) AS fail_intensity, count(*) FILTER (WHERE fr) AS fail_range, "
    "count(*) FILTER (WHERE ok) AS passing, count(*) FILTER (WHERE ok AND k.point_idx IS NULL) AS duplicates, "
    f"count(k.point_idx) AS kept FROM ({_STAGED}) s LEFT JOIN ({_KEPT}) k USING (file_id, point_idx) GROUP BY s.file_id"
)
FILTER_REJECTION_BREAKDOWN_SQL = (
    f"SELECT file_id, points, fail_angle, fail_intensity, fail_range, duplicates, kept FROM ({_ACCOUNTING}) a"
)
CLEAN_SUMMARY_PER_FLIGHT_SQL = (
    "SELECT fl.flight_id, fl.site, count(f.file_id) AS files, coalesce(sum(a.points), 0) AS points, "
    "coalesce(sum(a.passing), 0) AS passing, coalesce(sum(a.kept), 0) AS kept FROM flights fl "
    f"LEFT JOIN scan_files f ON f.flight_id = fl.flight_id LEFT JOIN ({_ACCOUNTING}) a ON a.file_id = f.file_id "
    "GROUP BY fl.flight_id, fl.site"
)
DEDUP_LOSS_PER_FILE_SQL = (
    f"WITH p AS (SELECT file_id, point_idx, {_NX} AS x, {_NY} AS y, {_NZ} AS z FROM {_PTS} q), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY x, y, z ORDER BY file_id, point_idx) AS g, "
    "row_number() OVER (PARTITION BY x, y, z, file_id ORDER BY point_idx) AS f FROM p) "
    "SELECT file_id, count(*) AS points, count(*) FILTER (WHERE g = 1) AS kept, "
    "count(*) FILTER (WHERE g > 1 AND f > 1) AS removed_within, "
    "count(*) FILTER (WHERE g > 1 AND f = 1) AS removed_across FROM r GROUP BY file_id"
)
CROSS_FILE_DUPLICATES_SQL = (
    f"WITH i AS (SELECT DISTINCT {_NX} AS x, {_NY} AS y, {_NZ} AS z, file_id FROM scan_points) "
    "SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared_positions FROM i a "
    "JOIN i b ON a.x = b.x AND a.y = b.y AND a.z = b.z AND a.file_id < b.file_id GROUP BY 1, 2"
)
TOP_REPEATED_POSITIONS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, x, y, z) AS INT) AS rank, x AS X, y AS Y, z AS Z, "
    f"count(*) AS points, count(DISTINCT file_id) AS files FROM (SELECT {_NX} AS x, {_NY} AS y, {_NZ} AS z, file_id "
    f"FROM {_PTS} q) p GROUP BY x, y, z ORDER BY rank LIMIT 20"
)
REPEATED_RECORD_REPORT_SQL = (
    "SELECT file_id, sum(c) AS rows, count(*) AS points, sum(c) - count(*) AS repeated, "
    "min(point_idx) FILTER (WHERE c > 1) AS first_repeated_idx FROM "
    "(SELECT file_id, point_idx, count(*) AS c FROM scan_points GROUP BY ALL) k GROUP BY file_id "
    "HAVING count(*) FILTER (WHERE c > 1) > 0"
)
POINTS_OUTSIDE_HEADER_BOUNDS_SQL = (
    "SELECT p.file_id, count(*) AS points, count(*) FILTER (WHERE p.X < f.min_x OR p.X > f.max_x "
    "OR p.Y < f.min_y OR p.Y > f.max_y OR p.Z < f.min_z OR p.Z > f.max_z) AS outside "
    f"FROM {_PTS} p JOIN scan_files f USING (file_id) GROUP BY p.file_id HAVING outside > 0"
)


def approx_distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct exact positions, to size deduplication."""
    from pointsieve.operators.approx import distinct_positions

    return distinct_positions(_points(spark, folder, "X", "Y", "Z"))


def approx_intensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate intensity percentiles over all points."""
    from pointsieve.operators.approx import quantiles

    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "Intensity"))
    return quantiles(pts, F.col("Intensity"), "intensity")


def approx_range_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of distance from the origin over all points."""
    from pointsieve.functions.geometry import point_range
    from pointsieve.operators.approx import quantiles

    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "X", "Y", "Z"))
    return quantiles(pts, point_range(), "distance")


def intensity_bit_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: largest intensity and the bit depth it implies (8, 12 or 16).

    Files record intensity with 8, 12 or 16 bits, so one intensity band means
    different things in different files; this tells which files a band fits.
    """
    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "Intensity"))
    per_file = pts.groupBy("file_id").agg(F.count(F.lit(1)).alias("points"), F.max("Intensity").alias("max_intensity"))
    depth = (
        F.when(F.col("max_intensity") < 256, 8).when(F.col("max_intensity") < 4096, 12).otherwise(16).cast("int")
    )
    return per_file.select("file_id", "points", "max_intensity", depth.alias("bit_depth"))


def return_number_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with any: points whose return numbering cannot be right.

    zero_return: ReturnNumber 0 or NumberOfReturns 0; return_above_count:
    ReturnNumber above NumberOfReturns (both non-zero).
    """
    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "ReturnNumber", "NumberOfReturns"))
    zero = (F.col("ReturnNumber") == 0) | (F.col("NumberOfReturns") == 0)
    above = ~zero & (F.col("ReturnNumber") > F.col("NumberOfReturns"))
    per_file = pts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(zero.cast("long")).alias("zero_return"),
        F.sum(above.cast("long")).alias("return_above_count"),
    )
    return per_file.where((F.col("zero_return") > 0) | (F.col("return_above_count") > 0))


def scan_angle_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with any: points whose scan angle lies beyond 90 degrees from nadir, and the extremes."""
    pts = drop_repeats(_points(spark, folder, "file_id", "point_idx", "ScanAngleRank"))
    out = F.abs(F.col("ScanAngleRank").cast("double")) > 90
    per_file = pts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(out.cast("long")).alias("outliers"),
        F.min("ScanAngleRank").alias("min_angle"),
        F.max("ScanAngleRank").alias("max_angle"),
    )
    return per_file.where(F.col("outliers") > 0)


INTENSITY_BIT_DEPTH_SQL = (
    f"SELECT file_id, count(*) AS points, max(Intensity) AS max_intensity, CAST(CASE WHEN max(Intensity) < 256 THEN 8 "
    f"WHEN max(Intensity) < 4096 THEN 12 ELSE 16 END AS INT) AS bit_depth FROM {_PTS} p GROUP BY file_id"
)
RETURN_NUMBER_ANOMALIES_SQL = (
    "SELECT file_id, count(*) AS points, count(*) FILTER (WHERE ReturnNumber = 0 OR NumberOfReturns = 0) AS zero_return, "
    "count(*) FILTER (WHERE ReturnNumber <> 0 AND NumberOfReturns <> 0 AND ReturnNumber > NumberOfReturns) "
    f"AS return_above_count FROM {_PTS} p GROUP BY file_id HAVING zero_return > 0 OR return_above_count > 0"
)
SCAN_ANGLE_OUTLIERS_SQL = (
    "SELECT file_id, count(*) AS points, count(*) FILTER (WHERE abs(CAST(ScanAngleRank AS DOUBLE)) > 90) AS outliers, "
    f"min(ScanAngleRank) AS min_angle, max(ScanAngleRank) AS max_angle FROM {_PTS} p GROUP BY file_id HAVING outliers > 0"
)
