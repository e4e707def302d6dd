"""A cleaned point table keyed by exact position, updated by merging arrivals.

A merge writes only the arrival's own winners per position, as one more part
of the table, and publishes the list of parts by an atomic rename. Reading
keeps the lowest (file_id, point_idx) per position over all parts. After a
number of merges the parts are written together as one.

Keeping the lowest is commutative and idempotent: arrivals may come in any
order, and merging one again after a restart changes nothing. So every merge
is carried out, whoever numbers it; the table counts its own merges.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.operators.dedup import dedup_xyz
from pointsieve.schema import KEY, XYZ

#: Parts after which the table is written as one again.
MOST_PARTS = 16


class PositionTable:
    """Parquet parts plus a manifest that lists the current ones. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema, order_by=KEY):
        from pointsieve.sources.las import _fs

        self.spark, self.path, self.schema, self.order_by = spark, path.rstrip("/"), schema, order_by
        self.fs, self.root = _fs(self.path)
        self.fs.create_dir(f"{self.root}/_manifest", recursive=True)

    def manifest(self) -> dict:
        """The number of the last merge and the names of the parts."""
        import pyarrow.fs as pafs

        infos = self.fs.get_file_info(pafs.FileSelector(f"{self.root}/_manifest"))
        names = sorted(i.base_name for i in infos if i.base_name.endswith(".json"))
        if not names:
            return {"version": -1, "parts": []}
        with self.fs.open_input_stream(f"{self.root}/_manifest/{names[-1]}") as f:
            return json.loads(f.read().decode())

    def read(self) -> DataFrame:
        """The current table: the first point of every position."""
        parts = self.manifest()["parts"]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in parts])
        return rows if len(parts) == 1 else dedup_xyz(rows, order_by=self.order_by)

    def merge(self, arrival: DataFrame, corrections_path: str | None = None) -> None:
        """Merge an arrival of points into the table.

        With `corrections_path`, the survivors that this arrival displaces are
        written there (position, old key, new key) under `merge=<number>`.
        """
        current = self.manifest()
        version, part = current["version"] + 1, f"part-{uuid.uuid4().hex}"
        dedup_xyz(arrival.select(*self.schema.names), order_by=self.order_by).write.parquet(f"{self.path}/{part}")
        if corrections_path is not None and current["parts"]:
            new = self.spark.read.schema(self.schema).parquet(f"{self.path}/{part}")
            self._displaced(new).write.mode("overwrite").parquet(f"{corrections_path}/merge={version}")
        self._publish(version, [*current["parts"], part])
        if len(current["parts"]) + 1 >= MOST_PARTS:
            whole = f"part-{uuid.uuid4().hex}"
            self.read().write.parquet(f"{self.path}/{whole}")
            self._publish(version + 1, [whole])

    def read_around(self, points: DataFrame) -> DataFrame:
        """The table inside the box around some points, so that no other ground is read."""
        bounds = points.agg(*[f(axis) for axis in XYZ for f in (F.min, F.max)]).first()
        rows = self.read()
        for axis, low, high in zip(XYZ, bounds[::2], bounds[1::2]):
            rows = rows.where(F.col(axis).between(low, high))
        return rows

    def _displaced(self, new: DataFrame) -> DataFrame:
        """Survivors in the table that a new point at the same position precedes."""
        old = self.read_around(new)
        key = F.struct(*self.order_by)
        both = new.select("X", "Y", "Z", key.alias("new")).join(old.select("X", "Y", "Z", key.alias("old")), ["X", "Y", "Z"])
        return both.where(F.col("new") < F.col("old"))

    def _publish(self, version: int, parts: list[str]) -> None:
        tmp = f"{self.root}/_manifest/.{uuid.uuid4().hex}.tmp"
        with self.fs.open_output_stream(tmp) as f:
            f.write(json.dumps({"version": version, "parts": parts}).encode())
        self.fs.move(tmp, f"{self.root}/_manifest/{version:012d}.json")
