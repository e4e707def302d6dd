"""Run a cleaning job: clean a point table, write it, and report on what was written."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pointsieve.plans.cleaning import CleanSettings, clean_points
from pointsieve.sources.sinks import write_points

REPORT_SCHEMA = StructType(
    [StructField("points_processed", LongType())]
    + [StructField(f"{m}_{a}", DoubleType()) for a in ("x", "y", "z") for m in ("min", "max")]
)


@dataclass(frozen=True)
class RunReport:
    """What a run wrote: the number of points and their XYZ bounds (None if empty)."""

    points_processed: int
    min_x: float | None
    max_x: float | None
    min_y: float | None
    max_y: float | None
    min_z: float | None
    max_z: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(asdict(self).values())], REPORT_SCHEMA)


def report_metrics():
    return [
        F.count(F.lit(1)).alias("points_processed"),
        F.min("X").alias("min_x"),
        F.max("X").alias("max_x"),
        F.min("Y").alias("min_y"),
        F.max("Y").alias("max_y"),
        F.min("Z").alias("min_z"),
        F.max("Z").alias("max_z"),
    ]


def observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the report's metrics to `df`, to be counted by the pass that writes it."""
    obs = Observation("run_report")
    return df.observe(obs, *report_metrics()), obs


def report_from(obs: Observation) -> RunReport:
    m = obs.get
    return RunReport(
        points_processed=int(m.get("points_processed") or 0),
        **{k: m.get(k) for k in ("min_x", "max_x", "min_y", "max_y", "min_z", "max_z")},
    )


def run_job(
    points: DataFrame,
    dst: str,
    cleaning: CleanSettings,
    format: str | None = None,
    unique_keys: bool = False,
    **writer_options,
) -> RunReport:
    """Clean `points`, write the result to `dst`, and report on it in the same pass.

    The writer is chosen from `format`, or from the suffix of `dst`.
    """
    cleaned = clean_points(points, cleaning, unique_keys=unique_keys)
    report: dict = {}

    def attach(df: DataFrame) -> DataFrame:
        out, obs = observed(df)
        report["obs"] = obs
        return out

    write_points(cleaned, dst, format=format, before_write=attach, **writer_options)
    result = report_from(report["obs"])
    save_report(result, dst)
    return result


REPORT_FILE = "_run_report.json"


def save_report(report: RunReport, dst: str) -> None:
    """Store the report with the output (Spark readers skip files starting with `_`)."""
    import json

    fs, path = _report_path(dst)
    with fs.open_output_stream(path) as out:
        out.write(json.dumps(asdict(report)).encode())


def _report_path(dst: str):
    """In the output's folder, or beside an output that is one file."""
    import os

    import pyarrow.fs as pafs

    from pointsieve.sources.las import _fs

    fs, root = _fs(dst)
    if fs.get_file_info(root).type == pafs.FileType.File:
        return fs, f"{os.path.dirname(root)}/_{os.path.basename(root)}{REPORT_FILE}"
    fs.create_dir(root, recursive=True)
    return fs, f"{root}/{REPORT_FILE}"


def load_report(dst: str) -> RunReport:
    import json

    fs, path = _report_path(dst)
    with fs.open_input_stream(path) as f:
        return RunReport(**json.loads(f.read().decode()))


def convert(spark: SparkSession, src: str, dst: str, cleaning: CleanSettings | None = None, **writer_options) -> RunReport:
    """Copy the points of `src` (a file, or a folder read by extension) to `dst`, the sink chosen by its suffix.

    One file becomes one text file named `dst`, a folder a folder with a text file for each.

    One LAS file becomes one LAS file named `dst`, and a folder of them a
    folder with a file for each, also for those without points. Without
    `cleaning` they are copied byte for byte. With it, only the points that
    pass are written, in input order; every file keeps its version, point
    format, scale, offset, record length, flags and the records before and
    behind its points.
    """
    from pointsieve.sources.auto import list_point_files, read_points
    from pointsieve.sources.las import catalog, read_las
    from pointsieve.sources.las_files import copy_las, is_file
    from pointsieve.sources.sinks import sink_format

    files = list_point_files(src)
    if set(files) == {"las"} and sink_format(dst) == "las":
        if cleaning is None and not writer_options:
            copy_las(spark, src, dst)
            report = RunReport(**read_las(spark, dst, columns=["X", "Y", "Z"]).agg(*report_metrics()).first().asDict())
            save_report(report, dst)
            return report
        writer_options.setdefault("settings", catalog(spark, sorted(files["las"])))
        writer_options.update(every_file=True, one_file=is_file(src))
    elif sink_format(dst) == "text":
        writer_options.update(one_file=is_file(src))
    return run_job(read_points(spark, src), dst, cleaning or CleanSettings(), unique_keys=True, **writer_options)


def clean_archive(spark: SparkSession, src: str, dst: str, cleaning: CleanSettings) -> DataFrame:
    """Clean the readable LAS files of a folder together, and set the others aside with a reason.

    Returns (file_id, path, status, kept) for every file: `status` is ok or why
    the file was set aside (see `check_files`), `kept` the points written for
    it. Every ok file gets its cleaned file under `dst`, with its own settings
    and each point's record number. The files set aside are also listed in
    `dst/_set_aside`, as Parquet. Removing them from `src` changes nothing else.
    """
    from pointsieve.session import run_dir
    from pointsieve.sources.las import catalog, read_las
    from pointsieve.sources.las_files import check_files

    listing = run_dir(spark, "archive-files")
    check_files(spark, src).write.parquet(listing)
    files = spark.read.parquet(listing)
    good = [r.path for r in files.where("status = 'ok'").select("path").orderBy("path").toLocalIterator()]
    kept = files.select("file_id", F.lit(None).cast("long").alias("kept")).limit(0)
    if good:
        run_job(read_las(spark, good), dst, cleaning, format="las", unique_keys=True, settings=catalog(spark, good),
                keep_index=True, every_file=True)
        kept = check_files(spark, dst).select("file_id", F.col("points").alias("kept"))
    files.where("status != 'ok'").select("file_id", "path", "status").write.parquet(f"{dst}/_set_aside")
    return files.join(kept, "file_id", "left").select("file_id", "path", "status", "kept")


def clean_near(spark: SparkSession, src: str, dst: str, cleaning: CleanSettings) -> DataFrame:
    """Clean a folder of LAS files by a distance limit, leaving unread those that, by their header, hold no point within it.

    Returns (file_id, opened, kept) for every file: whether its records were
    read, and how many points were written for it. Every file gets its cleaned
    file under `dst`, if need be without points, with its own settings and each
    point's record number. The bounds in the headers must be true.
    """
    from pointsieve.sources.las import catalog, read_las
    from pointsieve.sources.las_files import check_files, files_to_open

    near = read_las(spark, src, distance=cleaning.distance)
    run_job(near, dst, cleaning, format="las", unique_keys=True, settings=catalog(spark, src), keep_index=True, every_file=True)
    kept = check_files(spark, dst).select("file_id", F.col("points").alias("kept"))
    return files_to_open(spark, src, *cleaning.distance).join(kept, "file_id")
