"""Reading a mixed folder of point files, with the reader chosen by each file's extension."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.schema import TEXT_COLUMNS

from pointsieve.schema import POINT_FIELDS

_TYPES = dict(POINT_FIELDS)

READERS = {".las": "las", ".csv": "text", ".txt": "text", ".parquet": "parquet"}


def _extension(name: str) -> str:
    return os.path.splitext(name)[1].lower()


def list_point_files(path: str) -> dict[str, list[str]]:
    """The file `path`, or the files in that folder, grouped by reader; an unknown extension raises."""
    import pyarrow.fs as pafs

    from pointsieve.sources.las import _fs

    fs, root = _fs(path)
    groups: dict[str, list[str]] = {}
    found = fs.get_file_info(root)
    for f in [found] if found.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(root, recursive=False)):
        name = os.path.basename(f.path)
        if name.startswith(("_", ".")):
            continue
        ext = _extension(name)
        if ext not in READERS:
            raise ValueError(f"{f.path}: no reader for extension {ext or '(none)'}")
        groups.setdefault(READERS[ext], []).append(f.path)
    return groups


def read_points(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One table of file_id, point_idx and `columns` over every file of a mixed folder.

    Without `columns`, a folder of LAS and Parquet files gives every point
    column, and one with text files the five columns text exports carry.
    """
    from pointsieve.sources.las import read_las
    from pointsieve.sources.text import read_text

    cols = columns or TEXT_COLUMNS
    parts = []
    groups = list_point_files(path)
    if columns is None and set(groups) <= {"las", "parquet"}:
        from pointsieve.schema import POINT_COLUMNS

        cols = POINT_COLUMNS[2:]
    for reader, files in sorted(groups.items()):
        if reader == "las":
            df = read_las(spark, sorted(files))
        elif reader == "text":
            df = read_text(spark, sorted(files), columns=cols)
        else:
            df = spark.read.parquet(*sorted(files))
        parts.append(df.select(*[F.col(c).cast(_TYPES[c]).alias(c) for c in ("file_id", "point_idx", *cols)]))
    if not parts:
        raise FileNotFoundError(f"no point files under {path}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("file_id").cast("long"), F.col("point_idx").cast("long"), *cols)
