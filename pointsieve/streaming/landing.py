"""Cleaning LAS files one by one as they land in a folder.

The cleaned files themselves are the saved progress. Each appears under its
name at once and whole, so a file without one is still to be cleaned, whenever
and however often the service was stopped.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import SparkSession

from pointsieve.plans.cleaning import CleanSettings, clean_points
from pointsieve.session import run_dir
from pointsieve.sources.las import _NAME, catalog, list_las, read_las, write_las
from pointsieve.sources.las_files import check_files


def clean_landed(spark: SparkSession, src: str, dst: str, cleaning: CleanSettings) -> int:
    """Clean every whole LAS file in `src` that has no cleaned file in `dst` yet, and return how many there were.

    Files are numbered by their names, `<id>.las`, and cleaned each by itself; files of other names are let be.
    Each keeps its settings, and each point its record number. A file that can't be
    read or has fewer bytes than its header promises is taken to be still on
    its way: it waits for a later call and holds up no other.
    """
    done = _numbered(dst)
    landed = [path for file_id, path in _numbered(src).items() if file_id not in done]
    if not landed:
        return 0
    checked = run_dir(spark, "landed-files")
    check_files(spark, landed).write.parquet(checked)
    whole = [r.path for r in spark.read.parquet(checked).where("status = 'ok'").select("path").orderBy("path").toLocalIterator()]
    if whole:
        kept = clean_points(read_las(spark, whole), cleaning, within=("file_id",), unique_keys=True)
        write_las(kept, dst, settings=catalog(spark, whole), keep_index=True, every_file=True, add=True)
    return len(whole)


def watch_folder(spark: SparkSession, src: str, dst: str, cleaning: CleanSettings, every: float = 10.0,
                 stop: Callable[[], bool] = lambda: False) -> None:
    """Clean LAS files as they land in `src`, looking again after `every` seconds without news, until `stop` says so."""
    while not stop():
        if not clean_landed(spark, src, dst, cleaning):
            time.sleep(every)


def _numbered(folder: str) -> dict[int, str]:
    """The LAS files of a folder by their number; none if there is no such folder yet."""
    try:
        files = list_las(folder, compressed=True)
    except FileNotFoundError:
        return {}
    names = [(_NAME.match(os.path.basename(path)), path) for path, _ in files]
    return {int(name[1]): path for name, path in names if name}
