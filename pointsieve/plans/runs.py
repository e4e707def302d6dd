"""Named cleaning runs over the scanned point table.

Each run reads `scan_points` from a table folder, cleans it with fixed
settings, writes the kept points and returns them as read back from what was
written. Functions here take (spark, folder) so that a scheduler can call them
by name; the cleaning itself lives in `pointsieve.plans.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.geometry import point_range as point_range_expr
from pointsieve.operators import dedup as dedup_ops
from pointsieve.operators.dedup import drop_repeats
from pointsieve.operators.filters import angle_test, intensity_test, passes, range_test
from pointsieve.plans.cleaning import FLAGSHIP, TEST_SETTINGS, CleanSettings, clean_points
from pointsieve.plans.jobs import RunReport, observed, report_from, run_job
from pointsieve.schema import POINT_COLUMNS, POINT_SCHEMA
from pointsieve.session import run_dir, table

DEDUP_ONLY = CleanSettings(dedup=True)
INTENSITY_BAND = CleanSettings(intensity=(100.0, 500.0))
ANGLE_LIMIT = CleanSettings(max_angle=15.0)
INTENSITY_FLOOR = CleanSettings(intensity=(100.0, None))
INTENSITY_FLOOR_DEDUP = CleanSettings(intensity=(100.0, None), dedup=True)

# Reports of the latest run of each named job in this process; per-file counts as lazy DataFrames.
LAST_REPORTS: dict[str, RunReport] = {}
LAST_PER_FILE: dict[str, DataFrame] = {}


def points(spark: SparkSession, folder: str) -> DataFrame:
    """The scanned point table, columns in table order."""
    return table(spark, folder, "scan_points").select(*POINT_COLUMNS)


def named_run(spark: SparkSession, folder: str, settings: CleanSettings, name: str) -> DataFrame:
    """Clean all scan points with `settings`, write them as Parquet, return what was written."""
    out = run_dir(spark, name)
    LAST_REPORTS[name] = run_job(points(spark, folder), out, settings, format="parquet")
    return spark.read.schema(POINT_SCHEMA).parquet(out)


def clean_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """Angle at most 15, intensity 50 to 1000, distance 0.5 to 100, then deduplication."""
    return named_run(spark, folder, FLAGSHIP, "clean_flagship")


def clean_test_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Angle at most 15, intensity 10 to 500, distance 0.5 to 100, then deduplication."""
    return named_run(spark, folder, TEST_SETTINGS, "clean_test_settings")


def dedup_only(spark: SparkSession, folder: str) -> DataFrame:
    """One point per exact XYZ position, the first by (file_id, point_idx)."""
    return named_run(spark, folder, DEDUP_ONLY, "dedup_only")


def intensity_band_run(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose intensity lies from 100 to 500."""
    return named_run(spark, folder, INTENSITY_BAND, "intensity_band_run")


def angle_limit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose absolute scan angle is at most 15 degrees."""
    return named_run(spark, folder, ANGLE_LIMIT, "angle_limit_run")


def intensity_floor_run(spark: SparkSession, folder: str) -> DataFrame:
    """Points with intensity at least 100."""
    return named_run(spark, folder, INTENSITY_FLOOR, "intensity_floor_run")


def intensity_floor_dedup_run(spark: SparkSession, folder: str) -> DataFrame:
    """Points with intensity at least 100, then deduplication."""
    return named_run(spark, folder, INTENSITY_FLOOR_DEDUP, "intensity_floor_dedup_run")


def filter_intensity_max(spark: SparkSession, folder: str) -> DataFrame:
    """Points with intensity at most 500, no lower bound."""
    return clean_points(points(spark, folder), CleanSettings(intensity=(None, 500.0)))


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Points from 0.5 to 100 away from the coordinate origin."""
    return clean_points(points(spark, folder), CleanSettings(distance=(0.5, 100.0)))


def filter_range_min(spark: SparkSession, folder: str) -> DataFrame:
    """Points at least 0.5 away from the coordinate origin."""
    return clean_points(points(spark, folder), CleanSettings(distance=(0.5, None)))


def filter_range_max(spark: SparkSession, folder: str) -> DataFrame:
    """Points at most 100 away from the coordinate origin."""
    return clean_points(points(spark, folder), CleanSettings(distance=(None, 100.0)))


def point_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every point from the coordinate origin."""
    pts = drop_repeats(table(spark, folder, "scan_points").select("file_id", "point_idx", "X", "Y", "Z"))
    return pts.select("file_id", "point_idx", point_range_expr().alias("distance"))


def clean_each_tile(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship settings applied to each file on its own, one output per file.

    Deduplication is per file, so a position may survive once in every file.
    The output is partitioned by file_id, one folder with one file per input file.
    """
    out = run_dir(spark, "clean_each_tile")
    kept = clean_points(points(spark, folder), FLAGSHIP, within=("file_id",)).repartition("file_id")
    kept, obs = observed(kept)
    kept.write.partitionBy("file_id").parquet(out)
    LAST_REPORTS["clean_each_tile"] = report_from(obs)
    LAST_PER_FILE["clean_each_tile"] = per_file_counts(spark, out)
    return spark.read.schema(POINT_SCHEMA).parquet(out).select(*POINT_COLUMNS)


def per_file_counts(spark: SparkSession, written: str) -> DataFrame:
    """Points processed per file of a per-file output."""
    return spark.read.schema(POINT_SCHEMA).parquet(written).groupBy("file_id").agg(F.count(F.lit(1)).alias("points_processed"))


def merge_flight_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """All tiles of each flight merged into one cloud without exact XYZ duplicates.

    Points of a file that `scan_files` does not list are left out. The output
    has one folder per flight, with at most one file for each of its tiles.
    """
    files = table(spark, folder, "scan_files").select("file_id", "flight_id")
    pts = points(spark, folder).join(files, "file_id", "inner")
    kept = dedup_ops.dedup_xyz(pts, within=("flight_id",)).select("flight_id", *POINT_COLUMNS)
    out = run_dir(spark, "merge_flight_tiles")
    kept.repartition("flight_id", "file_id").write.partitionBy("flight_id").parquet(out)
    return spark.read.schema(kept.schema).parquet(out).select("flight_id", *POINT_COLUMNS)


def clean_points_all_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Result size of every on/off combination of the four cleaning stages.

    One scan serves all sixteen combinations. Per position, an aggregate
    (combined on the map side, so hot positions cost nothing extra) keeps,
    for each of the eight filter subsets, how many distinct points pass, the
    sum of their point_idx and the first passing point; the first point is
    what deduplication would keep.
    """
    pts = drop_repeats(
        table(spark, folder, "scan_points").select("file_id", "point_idx", "X", "Y", "Z", "Intensity", "ScanAngleRank")
    )
    flags = {
        "a": passes(angle_test(FLAGSHIP.max_angle)),
        "i": passes(intensity_test(*FLAGSHIP.intensity)),
        "r": passes(range_test(*FLAGSHIP.distance)),
    }
    subsets = [(a, i, r) for a in (False, True) for i in (False, True) for r in (False, True)]
    aggs = []
    for a, i, r in subsets:
        cond = F.lit(True)
        for on, name in ((a, "a"), (i, "i"), (r, "r")):
            if on:
                cond = cond & flags[name]
        tag = f"{int(a)}{int(i)}{int(r)}"
        aggs += [
            F.sum(F.when(cond, 1).otherwise(0)).alias(f"n_{tag}"),
            F.sum(F.when(cond, F.col("point_idx")).otherwise(0)).alias(f"s_{tag}"),
            F.min(F.when(cond, F.struct("file_id", "point_idx"))).alias(f"m_{tag}"),
        ]
    per_pos = pts.groupBy("X", "Y", "Z").agg(*aggs)
    totals = []
    for a, i, r in subsets:
        tag = f"{int(a)}{int(i)}{int(r)}"
        totals += [
            F.sum(f"n_{tag}").alias(f"n_{tag}"),
            F.sum(f"s_{tag}").alias(f"s_{tag}"),
            F.count(f"m_{tag}").alias(f"dn_{tag}"),
            F.sum(F.col(f"m_{tag}.point_idx")).alias(f"ds_{tag}"),
        ]
    row = per_pos.agg(*totals)
    entries = []
    for a, i, r in subsets:
        tag = f"{int(a)}{int(i)}{int(r)}"
        for d in (False, True):
            n, s = (f"dn_{tag}", f"ds_{tag}") if d else (f"n_{tag}", f"s_{tag}")
            entries.append(
                F.struct(
                    F.lit(a).alias("angle_on"),
                    F.lit(i).alias("intensity_on"),
                    F.lit(r).alias("range_on"),
                    F.lit(d).alias("dedup_on"),
                    F.coalesce(F.col(n).cast("long"), F.lit(0).cast("long")).alias("points"),
                    F.coalesce(F.col(s).cast("long"), F.lit(0).cast("long")).alias("sum_point_idx"),
                )
            )
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def flagship_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the flagship run: points written and their XYZ bounds."""
    out = run_dir(spark, "flagship_run")
    report = run_job(points(spark, folder), out, FLAGSHIP, format="parquet")
    return report.to_frame(spark)



# Reference SQL (DuckDB) for the runs above, over the table `scan_points`.
# A point is one (file_id, point_idx); positions compare with -0.0 equal to 0.0.
_POINTS_SQL = "(SELECT DISTINCT ON (file_id, point_idx) * FROM scan_points)"
_DIST_SQL = "sqrt(X*X + Y*Y + Z*Z)"


def _filtered_sql(where: str) -> str:
    return f"SELECT * FROM {_POINTS_SQL} p WHERE {where}"


def _dedup_sql(where: str) -> str:
    return (
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
        "PARTITION BY CASE WHEN X = 0 THEN 0.0 ELSE X END, CASE WHEN Y = 0 THEN 0.0 ELSE Y END, "
        "CASE WHEN Z = 0 THEN 0.0 ELSE Z END ORDER BY file_id, point_idx) AS rn "
        f"FROM ({_filtered_sql(where)}) q) r WHERE rn = 1"
    )


_FLAGSHIP_WHERE = (
    f"abs(ScanAngleRank) <= 15 AND Intensity >= 50 AND Intensity <= 1000 "
    f"AND {_DIST_SQL} >= 0.5 AND {_DIST_SQL} <= 100 AND NOT isnan({_DIST_SQL})"
)
_TEST_WHERE = (
    f"abs(ScanAngleRank) <= 15 AND Intensity >= 10 AND Intensity <= 500 "
    f"AND {_DIST_SQL} >= 0.5 AND {_DIST_SQL} <= 100 AND NOT isnan({_DIST_SQL})"
)

CLEAN_FLAGSHIP_SQL = _dedup_sql(_FLAGSHIP_WHERE)
CLEAN_TEST_SETTINGS_SQL = _dedup_sql(_TEST_WHERE)
DEDUP_ONLY_SQL = _dedup_sql("TRUE")
INTENSITY_BAND_RUN_SQL = _filtered_sql("Intensity >= 100 AND Intensity <= 500")
ANGLE_LIMIT_RUN_SQL = _filtered_sql("abs(ScanAngleRank) <= 15")
INTENSITY_FLOOR_RUN_SQL = _filtered_sql("Intensity >= 100")
INTENSITY_FLOOR_DEDUP_RUN_SQL = _dedup_sql("Intensity >= 100")
FILTER_INTENSITY_MAX_SQL = _filtered_sql("Intensity <= 500")
FILTER_RANGE_SQL = _filtered_sql(f"{_DIST_SQL} >= 0.5 AND {_DIST_SQL} <= 100 AND NOT isnan({_DIST_SQL})")
FILTER_RANGE_MIN_SQL = _filtered_sql(f"{_DIST_SQL} >= 0.5 AND NOT isnan({_DIST_SQL})")
FILTER_RANGE_MAX_SQL = _filtered_sql(f"{_DIST_SQL} <= 100")
POINT_RANGE_SQL = f"SELECT file_id, point_idx, {_DIST_SQL} AS distance FROM {_POINTS_SQL} p"
CLEAN_EACH_TILE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY file_id, CASE WHEN X = 0 THEN 0.0 ELSE X END, CASE WHEN Y = 0 THEN 0.0 ELSE Y END, "
    "CASE WHEN Z = 0 THEN 0.0 ELSE Z END ORDER BY point_idx) AS rn "
    f"FROM ({_filtered_sql(_FLAGSHIP_WHERE)}) q) r WHERE rn = 1"
)
MERGE_FLIGHT_TILES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT f.flight_id, p.*, row_number() OVER ("
    "PARTITION BY f.flight_id, CASE WHEN X = 0 THEN 0.0 ELSE X END, CASE WHEN Y = 0 THEN 0.0 ELSE Y END, "
    "CASE WHEN Z = 0 THEN 0.0 ELSE Z END ORDER BY p.file_id, p.point_idx) AS rn "
    f"FROM {_POINTS_SQL} p JOIN scan_files f USING (file_id)) r WHERE rn = 1"
)
FLAGSHIP_RUN_REPORT_SQL = (
    "SELECT count(*) AS points_processed, min(X) AS min_x, max(X) AS max_x, min(Y) AS min_y, "
    f"max(Y) AS max_y, min(Z) AS min_z, max(Z) AS max_z FROM ({CLEAN_FLAGSHIP_SQL}) k"
)


def _subsets_sql() -> str:
    tests = {
        "a": "abs(ScanAngleRank) <= 15",
        "i": "Intensity >= 50 AND Intensity <= 1000",
        "r": f"{_DIST_SQL} >= 0.5 AND {_DIST_SQL} <= 100 AND NOT isnan({_DIST_SQL})",
    }
    parts = []
    for a in (False, True):
        for i in (False, True):
            for r in (False, True):
                conds = [tests[k] for k, on in (("a", a), ("i", i), ("r", r)) if on] or ["TRUE"]
                where = " AND ".join(f"({c})" for c in conds)
                for d in (False, True):
                    body = _dedup_sql(where) if d else _filtered_sql(where)
                    parts.append(
                        f"SELECT {str(a).upper()} AS angle_on, {str(i).upper()} AS intensity_on, "
                        f"{str(r).upper()} AS range_on, {str(d).upper()} AS dedup_on, "
                        f"count(*) AS points, coalesce(sum(point_idx), 0) AS sum_point_idx FROM ({body}) s"
                    )
    return " UNION ALL ".join(parts)


CLEAN_POINTS_ALL_SUBSETS_SQL = _subsets_sql()


def filter_scan_angle(spark: SparkSession, folder: str) -> DataFrame:
    """Points with absolute scan angle at most 15 degrees, as a lazy DataFrame (nothing written)."""
    return clean_points(points(spark, folder), ANGLE_LIMIT)


def filter_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Points with intensity from 100 to 500, as a lazy DataFrame."""
    return clean_points(points(spark, folder), INTENSITY_BAND)


def filter_intensity_min(spark: SparkSession, folder: str) -> DataFrame:
    """Points with intensity at least 100, no upper bound, as a lazy DataFrame."""
    return clean_points(points(spark, folder), INTENSITY_FLOOR)


def dedup_xyz(spark: SparkSession, folder: str) -> DataFrame:
    """One point per exact position, the first by (file_id, point_idx), as a lazy DataFrame."""
    return clean_points(points(spark, folder), DEDUP_ONLY)


def clean_points_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The standard combined cleaning chain as a lazy DataFrame, for callers that write it themselves."""
    return clean_points(points(spark, folder), FLAGSHIP)


def convert_format(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every point, unfiltered, to comma-separated text chosen by the output suffix; read it back."""
    from pointsieve.sources.text import TEXT_WRITE_COLUMNS, read_text

    out = run_dir(spark, "convert_format") + ".csv"
    LAST_REPORTS["convert_format"] = run_job(points(spark, folder), out, CleanSettings())
    return read_text(spark, out).select("file_id", "point_idx", *TEXT_WRITE_COLUMNS)


def run_job_las(spark: SparkSession, folder: str) -> DataFrame:
    """The standard run written as LAS (one file per input file, source settings kept); its report row."""
    from pointsieve.sources.las import settings_from_catalog

    files = table(spark, folder, "scan_files")
    out = run_dir(spark, "run_job") + ".las"
    report = run_job(points(spark, folder), out, FLAGSHIP, settings=settings_from_catalog(files), keep_index=True)
    return report.to_frame(spark)


CONVERT_FORMAT_SQL = f"SELECT * EXCLUDE (ExtraBytes) FROM {_POINTS_SQL} p"
