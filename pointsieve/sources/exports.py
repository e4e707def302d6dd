"""Ingestion of delimited field exports held as lines: validation and quarantine.

Each export's line 1 is its header; later lines are data. The header names
the columns (X, Y, Z, Intensity and ScanAngleRank, in any order and case,
possibly quoted, other names ignored). A data line is good when it has as
many fields as the header and its five fields are numbers, Intensity a whole
number from 0 to 65535. Rejected lines keep their text and the first failing
reason: header, field_count, empty_field, bad_number, intensity_range.

All of it is built-in column expressions; the header of each export is
joined to its lines, one row per export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.text import (
    header_names,
    intensity_ok,
    is_number,
    name_position,
    split_fields,
    strip_bom,
    strip_line_end,
)
from pointsieve.schema import TEXT_COLUMNS

EXPORT_KEY = ("export_id", "line_no")


def export_headers(lines: DataFrame) -> DataFrame:
    """Per export: header_ok, the field count and the position of each of the five columns."""
    head = lines.where(F.col("line_no") == 1).select(
        "export_id", split_fields(strip_bom(strip_line_end(F.col("line")))).alias("hf")
    )
    names = header_names(F.col("hf"))
    pos = {c: name_position(names, c) for c in TEXT_COLUMNS}
    ok = None
    for c in TEXT_COLUMNS:
        ok = (pos[c] > 0) if ok is None else ok & (pos[c] > 0)
    return head.select(
        "export_id",
        ok.alias("header_ok"),
        F.size("hf").alias("n_fields"),
        *[pos[c].alias(f"pos_{c}") for c in TEXT_COLUMNS],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its status: header, blank, good or rejected, and parsed values."""
    heads = export_headers(lines)
    text = strip_line_end(F.col("line"))
    j = lines.join(heads, "export_id", "left").withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
    j = j.withColumn("__t", text).withColumn("__f", split_fields(F.col("__t")))
    field = {c: F.try_element_at(F.col("__f"), F.col(f"pos_{c}")) for c in TEXT_COLUMNS}
    blank = (F.col("line_no") > 1) & (F.col("__t") == "")
    count_bad = F.size("__f") != F.col("n_fields")
    empty = None
    bad = None
    for c in TEXT_COLUMNS:
        e = F.trim(field[c]) == ""
        b = ~is_number(field[c])
        empty = e if empty is None else empty | e
        bad = b if bad is None else bad | b
    reason = (
        F.when(~F.col("header_ok"), "header")
        .when(F.col("line_no") == 1, None)
        .when(blank, None)
        .when(count_bad, "field_count")
        .when(empty, "empty_field")
        .when(bad, "bad_number")
        .when(~intensity_ok(field["Intensity"]), "intensity_range")
    )
    status = (
        F.when(reason.isNotNull(), "rejected")
        .when(F.col("line_no") == 1, "header")
        .when(blank, "blank")
        .otherwise("good")
    )
    good = status == "good"
    values = [
        F.when(good, F.trim(field["X"])).cast("double").alias("X"),
        F.when(good, F.trim(field["Y"])).cast("double").alias("Y"),
        F.when(good, F.trim(field["Z"])).cast("double").alias("Z"),
        F.when(good, F.trim(field["Intensity"])).cast("int").alias("Intensity"),
        F.when(good, F.trim(field["ScanAngleRank"])).cast("float").alias("ScanAngleRank"),
    ]
    return j.select(
        "export_id",
        "line_no",
        "path",
        "line",
        "header_ok",
        blank.alias("blank"),
        status.alias("status"),
        reason.alias("reason"),
        *values,
    )


def good_points(classified: DataFrame) -> DataFrame:
    """Ingested points: export_id, point_idx (= line_no) and the five values."""
    return classified.where(F.col("status") == "good").select(
        "export_id", F.col("line_no").alias("point_idx"), *TEXT_COLUMNS
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: export_id, line_no, reason and the stored line."""
    return classified.where(F.col("status") == "rejected").select("export_id", "line_no", "reason", "line")


def export_summary(classified: DataFrame) -> DataFrame:
    """Per export: path, header_ok, data_lines, good, rejected and blank lines."""
    data = F.col("line_no") > 1
    return classified.groupBy("export_id").agg(
        F.min("path").alias("path"),
        F.bool_or("header_ok").alias("header_ok"),
        F.sum((data & ~F.col("blank")).cast("long")).alias("data_lines"),
        F.sum((F.col("status") == "good").cast("long")).alias("good"),
        F.sum((data & ~F.col("blank") & (F.col("status") == "rejected")).cast("long")).alias("rejected"),
        F.sum(F.col("blank").cast("long")).alias("blank"),
    )


def write_ingested(classified: DataFrame, path: str) -> None:
    """Write good points and quarantined lines in one pass, one folder per status."""
    classified.where(F.col("status").isin("good", "rejected")).select(
        "export_id", "line_no", "reason", "line", *TEXT_COLUMNS, "status"
    ).write.mode("errorifexists").partitionBy("status").parquet(path)
