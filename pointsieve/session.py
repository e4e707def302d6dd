"""Where jobs put their output, and reading the service's tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the service, `folder/name.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, as named by `spark.checkpoint.dir`.

    Every executor must reach the folder, so it is read from the session. Only
    a local-mode session without one gets a fresh folder of its own, since on
    one machine a local folder is shared by every task.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    found = tempfile.mkdtemp(prefix="pointsieve-")
    spark.conf.set("spark.checkpoint.dir", found)
    spark.sparkContext.setCheckpointDir(found)
    return found


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one run of job `name`."""
    return f"{shared_dir(spark)}/pointsieve-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_packages(spark: SparkSession, *packages) -> None:
    """Make packages importable in the executors' Python workers.

    Code that runs in Python workers (data sources, pandas UDFs) must be
    importable there. Each package directory is zipped once per application,
    stored in the shared folder and handed to `addPyFile`; an installed or
    already zipped package is left alone.
    """
    import io
    import zipfile

    from pointsieve.sources.las import _fs

    sc = spark.sparkContext
    for pkg in packages or (__import__("pointsieve"),):
        key = (sc.applicationId, pkg.__name__)
        if key in _SHIPPED:
            continue
        root = os.path.dirname(os.path.abspath(pkg.__file__))
        if not os.path.isdir(root):
            _SHIPPED.add(key)
            continue
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, names in os.walk(root):
                for n in names:
                    if n.endswith(".py") or n.endswith(".sql"):
                        full = os.path.join(folder, n)
                        z.write(full, os.path.relpath(full, os.path.dirname(root)))
        target = f"{shared_dir(spark)}/pointsieve-code/{pkg.__name__}-{uuid.uuid4().hex[:10]}.zip"
        fs, path = _fs(target)
        fs.create_dir(os.path.dirname(path), recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(buf.getvalue())
        sc.addPyFile(target)
        _SHIPPED.add(key)
