"""Queries over the file headers of a LAS archive: validation, coordinate systems, formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators import headers
from pointsieve.session import table


def validate_las_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Check each file's header against the format rules and against its decoded points."""
    files = table(spark, folder, "scan_files")
    pts = table(spark, folder, "scan_points").select("file_id", "point_idx", "X", "Y", "Z")
    return headers.validate_headers(files, pts)


def file_crs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's coordinate-system records."""
    return headers.crs_catalog(table(spark, folder, "scan_files")).select("file_id", "vlr_count", "crs_kind", "crs_wkt")


def flight_crs_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose files disagree on their coordinate system."""
    return headers.crs_conflicts(table(spark, folder, "scan_files"))


def archive_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per point format: files, declared points, files with extra bytes and dimensions provided."""
    return headers.schema_inventory(table(spark, folder, "scan_files"))


# Reference SQL (DuckDB) for the queries above.
_BASE = "[20, 28, 26, 34, 57, 63, 30, 36, 38, 59, 67]"
VALIDATE_LAS_HEADERS_SQL = (
    "WITH a AS (SELECT file_id, count(DISTINCT point_idx) AS n, min(X) x0, max(X) x1, min(Y) y0, max(Y) y1, "
    "min(Z) z0, max(Z) z1 FROM scan_points GROUP BY file_id) "
    "SELECT f.file_id, f.signature = 'LASF' AS signature_ok, (f.point_format & 128) <> 0 AS compressed, "
    "(f.version_major = 1 AND ((f.version_minor = 2 AND (f.point_format & 127) <= 3) "
    "OR (f.version_minor = 3 AND (f.point_format & 127) <= 5) OR (f.version_minor = 4 AND (f.point_format & 127) <= 10)) "
    f"AND f.record_length >= {_BASE}[(f.point_format & 127) + 1] "
    "AND f.header_size = CASE f.version_minor WHEN 2 THEN 227 WHEN 3 THEN 235 WHEN 4 THEN 375 END) AS format_ok, "
    "(f.point_format & 128) = 0 AND f.file_bytes < f.offset_to_points + f.point_count * f.record_length AS truncated, "
    "coalesce(a.n, 0) AS points, coalesce(a.n, 0) = f.point_count AS count_ok, "
    "CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE f.min_x = a.x0 AND f.max_x = a.x1 AND f.min_y = a.y0 "
    "AND f.max_y = a.y1 AND f.min_z = a.z0 AND f.max_z = a.z1 END AS bounds_ok "
    "FROM scan_files f LEFT JOIN a USING (file_id)"
)
FILE_CRS_CATALOG_SQL = (
    "SELECT file_id, CAST(len(vlrs) AS INT) AS vlr_count, "
    "CASE WHEN len(list_filter(vlrs, lambda v: v.user_id = 'LASF_Projection' AND v.record_id = 2112)) > 0 THEN 'wkt' "
    "WHEN len(list_filter(vlrs, lambda v: v.user_id = 'LASF_Projection' AND v.record_id = 34735)) > 0 THEN 'geokeys' "
    "ELSE 'none' END AS crs_kind, "
    "rtrim(decode(list_filter(vlrs, lambda v: v.user_id = 'LASF_Projection' AND v.record_id = 2112)[1].payload), chr(0)) "
    "AS crs_wkt FROM scan_files"
)
ARCHIVE_SCHEMA_INVENTORY_SQL = (
    "SELECT CAST(point_format & 127 AS SMALLINT) AS format, count(*) AS files, sum(point_count) AS declared_points, "
    f"count(*) FILTER (WHERE record_length > {_BASE}[(point_format & 127) + 1]) AS extra_bytes_files "
    "FROM scan_files WHERE signature = 'LASF' GROUP BY 1"
)
