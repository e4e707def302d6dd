"""Checks and catalogs over LAS file headers, as held by the `scan_files` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.schema import (
    BASE_RECORD_LENGTH,
    COMPRESSED_BIT,
    FORMATS_BY_VERSION,
    HEADER_SIZE_BY_VERSION,
    format_dimensions,
)

PROJECTION_USER = "LASF_Projection"
WKT_RECORD = 2112
GEOKEY_RECORD = 34735


def point_format(col: str = "point_format") -> Column:
    """The point format without the compression bit."""
    return F.col(col).bitwiseAND(F.lit(COMPRESSED_BIT - 1)).cast("smallint")


def compressed(col: str = "point_format") -> Column:
    return F.col(col).bitwiseAND(F.lit(COMPRESSED_BIT)) != 0


def base_record_length(fmt: Column) -> Column:
    """Base record length of a point format, null for an unknown format."""
    return F.try_element_at(F.array(*[F.lit(n) for n in BASE_RECORD_LENGTH]), fmt.cast("int") + 1)


def format_allowed(fmt: Column, major: Column, minor: Column) -> Column:
    cond = F.lit(False)
    for m, formats in FORMATS_BY_VERSION.items():
        cond = cond | ((minor == m) & fmt.between(min(formats), max(formats)))
    return (major == 1) & cond


def expected_header_size(minor: Column) -> Column:
    out = F.lit(None).cast("int")
    for m, size in HEADER_SIZE_BY_VERSION.items():
        out = F.when(minor == m, F.lit(size)).otherwise(out)
    return out


def truncated() -> Column:
    """Not compressed, and shorter than the header promises (points start + count * record length)."""
    return ~compressed() & (
        F.col("file_bytes") < F.col("offset_to_points") + F.col("point_count") * F.col("record_length")
    )


def validate_headers(files: DataFrame, points: DataFrame) -> DataFrame:
    """One row per file: signature, compression, format rules, truncation, count and bounds checks.

    The actual counts and bounds come from one map-side combined aggregate
    of the points per file.
    """
    actual = points.groupBy("file_id").agg(
        F.count_distinct("point_idx").alias("points"),
        F.min("X").alias("ax0"),
        F.max("X").alias("ax1"),
        F.min("Y").alias("ay0"),
        F.max("Y").alias("ay1"),
        F.min("Z").alias("az0"),
        F.max("Z").alias("az1"),
    )
    fmt = point_format()
    j = files.join(actual, "file_id", "left")
    n = F.coalesce(F.col("points"), F.lit(0)).cast("long")
    fmt_ok = (
        format_allowed(fmt, F.col("version_major"), F.col("version_minor"))
        & F.coalesce(F.col("record_length") >= base_record_length(fmt), F.lit(False))
        & F.coalesce(F.col("header_size") == expected_header_size(F.col("version_minor")), F.lit(False))
    )
    bounds_equal = (
        (F.col("min_x") == F.col("ax0"))
        & (F.col("max_x") == F.col("ax1"))
        & (F.col("min_y") == F.col("ay0"))
        & (F.col("max_y") == F.col("ay1"))
        & (F.col("min_z") == F.col("az0"))
        & (F.col("max_z") == F.col("az1"))
    )
    return j.select(
        "file_id",
        (F.col("signature") == F.lit("LASF")).alias("signature_ok"),
        compressed().alias("compressed"),
        fmt_ok.alias("format_ok"),
        truncated().alias("truncated"),
        n.alias("points"),
        (n == F.col("point_count")).alias("count_ok"),
        F.when(n == 0, F.lit(None).cast("boolean")).otherwise(bounds_equal).alias("bounds_ok"),
    )


def _is_projection(v: Column, record: int) -> Column:
    return (v["user_id"] == F.lit(PROJECTION_USER)) & (v["record_id"] == F.lit(record))


def crs_catalog(files: DataFrame) -> DataFrame:
    """Per file: number of VLRs, kind of coordinate-system record, and its WKT text."""
    has_wkt = F.exists("vlrs", lambda v: _is_projection(v, WKT_RECORD))
    has_keys = F.exists("vlrs", lambda v: _is_projection(v, GEOKEY_RECORD))
    first_wkt = F.filter("vlrs", lambda v: _is_projection(v, WKT_RECORD))[0]["payload"]
    wkt_bytes = F.unhex(F.regexp_replace(F.hex(first_wkt), r"(00)+\z", ""))  # without trailing NULs
    wkt_text = F.make_valid_utf8(wkt_bytes.cast("string"))
    kind = F.when(has_wkt, "wkt").when(has_keys, "geokeys").otherwise("none")
    return files.select(
        "file_id",
        F.size("vlrs").cast("int").alias("vlr_count"),
        kind.alias("crs_kind"),
        F.when(has_wkt, wkt_text).alias("crs_wkt"),
        F.when(has_wkt, wkt_bytes)
        .when(has_keys, F.filter("vlrs", lambda v: _is_projection(v, GEOKEY_RECORD))[0]["payload"])
        .alias("crs_payload"),
        *[c for c in ("flight_id",) if c in files.columns],
    )


def crs_conflicts(files: DataFrame) -> DataFrame:
    """Per flight: files, distinct coordinate systems among them, and whether they conflict."""
    cat = crs_catalog(files)
    per_flight = cat.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.col("crs_kind"), F.coalesce(F.col("crs_payload"), F.lit(b"").cast("binary"))).alias(
            "crs_variants"
        ),
    )
    return per_flight.select("flight_id", "files", "crs_variants", (F.col("crs_variants") > 1).alias("conflict"))


def schema_inventory(files: DataFrame) -> DataFrame:
    """Per point format of readable files: files, declared points, files with extra bytes, dimensions."""
    dims = F.array(*[F.array(*[F.lit(d) for d in format_dimensions(f)]) for f in range(len(BASE_RECORD_LENGTH))])
    fmt = point_format()
    valid = files.where(F.col("signature") == F.lit("LASF")).withColumn("format", fmt)
    per_format = valid.groupBy("format").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("point_count").cast("long").alias("declared_points"),
        F.sum(
            F.coalesce(F.col("record_length") > base_record_length(F.col("format")), F.lit(False)).cast("long")
        ).alias("extra_bytes_files"),
    )
    return per_format.select(
        "format",
        "files",
        "declared_points",
        "extra_bytes_files",
        F.coalesce(F.try_element_at(dims, F.col("format").cast("int") + 1), F.array().cast("array<string>")).alias(
            "dimensions"
        ),
    )
