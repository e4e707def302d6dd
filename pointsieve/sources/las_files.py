"""LAS files as wholes: copies that lose nothing, what their headers say, and which of them can be read.

Every file is handled by one task, which streams it in bounded pieces. Only
the names and sizes of the files pass through the Spark driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pointsieve.session import ship_packages
from pointsieve.sources.las import _NAME, EXTENDED_HEADER_SIZE, _fs, box_meets, copy_bytes, extended_ranges, list_las, numbered_files, read_header, refuse_existing
from pointsieve.sources.las_format import LasError


def is_file(path: str) -> bool:
    """Whether `path` is one file, not a folder."""
    import pyarrow.fs as pafs

    fs, root = _fs(path)
    return fs.get_file_info(root).type == pafs.FileType.File


def _per_file(spark: SparkSession, files: list[tuple], columns: str, work, schema: str) -> DataFrame:
    """One row for each file, from `work(*columns)`, run by tasks."""
    import pandas as pd

    ship_packages(spark)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame([work(*row) for row in pdf.itertuples(index=False)], columns=names)

    return spark.createDataFrame(files, columns).repartition(spark.sparkContext.defaultParallelism).mapInPandas(run, schema)


def copy_las(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one LAS file to the file `dst`, or every one in a folder to the same place under `dst`, byte for byte.

    Each copy appears under its name only when it is whole. A file that cannot
    be read, or is shorter than its header promises, ends the run; LAS files
    at `dst` are refused.
    """
    refuse_existing(dst)
    root = _fs(src)[1]
    base = dst.rstrip("/")
    files = [(p, size, base if p == root else base + p[len(root.rstrip("/")) :]) for p, size in list_las(src)]

    def copy(path: str, size: int, target: str) -> tuple:
        origin, path = _fs(path)
        extended_ranges(path, read_header(path, size, origin), origin)
        fs, target = _fs(target)
        folder, name = os.path.split(target)
        fs.create_dir(folder, recursive=True)
        temp = f"{folder}/_{name}-{uuid.uuid4().hex[:8]}"
        with origin.open_input_file(path) as f, fs.open_output_stream(temp) as out:
            copy_bytes(f, out)
        fs.move(temp, target)
        return (target,)

    _per_file(spark, files, "path string, size long, target string", copy, "target string").write.format("noop").mode("overwrite").save()


def describe_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per LAS file with its header's settings and the payloads of its records before and behind the points.

    Payloads are read whole, so this is for archives without waveforms.
    """

    def describe(path: str, size: int, file_id: int) -> tuple:
        fs = _fs(path)[0]
        h, behind = read_header(path, size, fs), []
        with fs.open_input_file(path) as f:
            for start, length in extended_ranges(path, h, fs):
                f.seek(start + EXTENDED_HEADER_SIZE)
                behind.append(f.read(length))
        return (file_id, h.global_encoding, h.point_format, h.record_length, *h.scale, *h.offset, h.point_count,
                [v.payload for v in h.vlrs], behind)

    return _per_file(spark, numbered_files(path), "path string, size long, file_id long", describe,
                     "file_id long, global_encoding int, point_format short, record_length int, scale_x double, scale_y double, "
                     "scale_z double, offset_x double, offset_y double, offset_z double, points long, "
                     "vlr_payloads array<binary>, evlr_payloads array<binary>")


def check_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_id, path, status, points) of every .las and .laz file in a folder or list, whatever state it is in.

    `status` is ok, or the first reason why the file cannot be read: signature
    (not a LAS file), compressed, truncated (shorter than its header promises)
    or header (one that contradicts itself). `points` is what an ok file's
    header declares. File ids come from numbers as names; others have none.
    """

    def check(path: str, size: int) -> tuple:
        number = _NAME.match(os.path.basename(path).replace(".laz", ".las"))
        file_id = int(number[1]) if number else None
        try:
            return file_id, path, "ok", read_header(path, size, _fs(path)[0]).point_count
        except LasError as error:
            return file_id, path, error.reason, None

    files = [f for p in (path if isinstance(path, list) else [path]) for f in list_las(p, compressed=True)]
    return _per_file(spark, files, "path string, size long", check,
                     "file_id long, path string, status string, points long")


def files_to_open(spark: SparkSession, path: str, low: float | None, high: float | None) -> DataFrame:
    """(file_id, opened): whether a LAS file has points and, by its header's bounds, any at that distance from the origin."""

    def judge(path: str, size: int, file_id: int) -> tuple:
        h = read_header(path, size, _fs(path)[0])
        return file_id, h.point_count > 0 and box_meets(h.bounds, low, high)

    return _per_file(spark, numbered_files(path), "path string, size long, file_id long", judge, "file_id long, opened boolean")
