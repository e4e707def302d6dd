"""An octree layout that grows as points arrive, without rewriting what is stored.

Space is cut into cubes whose side halves with each depth, from fixed planes, so a
cloud may grow in any direction. A point's level is the smallest depth at
which its cell held no earlier point, or one more than the last depth. So the
points up to a level are exactly one for each occupied cell of that depth, and
no later point changes the level of a stored one.

Beside the points, the layout stores each occupied cell once, with the batch
that first filled it. A new batch is compared only with cells around its own
ground, and by the first point of each of its smallest cells alone, so a
crowded spot costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pointsieve.operators.dedup import drop_repeats
from pointsieve.operators.surroundings import cell
from pointsieve.schema import KEY, POINT_COLUMNS, POINT_SCHEMA, XYZ
from pointsieve.sources.las import _fs

CELL_SCHEMA = "depth int, _X double, _Y double, _Z double, x_from double, x_to double, y_from double, y_to double"
LAST = 2**63 - 1


class GrowingOctree:
    """Points by level and occupied cells under one folder, batch by batch. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, depths: int = 20, smallest: float = 1.0):
        """`smallest` is the side of a cell at the last depth, `depths`, in metres."""
        self.spark, self.path, self.depths, self.smallest = spark, path.rstrip("/"), depths, smallest
        self.fs, root = _fs(self.path)
        self.added = f"{root}/_added"
        self.fs.create_dir(self.added, recursive=True)

    def _stored(self, what: str, schema, before: int | None = None) -> DataFrame:
        """`what` of all batches that were added whole, or of those numbered below `before`."""
        import pyarrow.fs as pafs

        numbers = sorted(int(i.base_name) for i in self.fs.get_file_info(pafs.FileSelector(self.added)))
        paths = [f"{self.path}/{what}/batch={n}" for n in numbers if before is None or n < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{what}").parquet(*paths).drop("batch")

    def read(self, max_level: int | None = None) -> DataFrame:
        """All points with their `level`, or only the folders of those up to `max_level`; also while a batch is being added."""
        rows = self._stored("points", StructType([*POINT_SCHEMA.fields, StructField("level", IntegerType())]))
        return rows if max_level is None else rows.where(F.col("level") <= max_level)

    def add(self, points: DataFrame, number: int) -> None:
        """Add a batch of points, which come in the order of the column `came` (a bigint; null: last), then file and record.

        Batches are numbered upwards; adding the last one again replaces it by the same.
        Points that are stored already and those with a null, NaN or infinite coordinate are left out.
        """
        finite = reduce(lambda a, b: a & b, (F.abs(F.col(c)) < float("inf") for c in XYZ))
        staged = f"{self.path}/_arrived/{number}"
        drop_repeats(points.where(finite).select("came", *POINT_COLUMNS)).write.mode("overwrite").parquet(staged)
        new = self.spark.read.schema(f"came bigint, {_ddl()}").parquet(staged)
        first, last, west, east, south, north = new.agg(*[f(c) for c in ("file_id", "X", "Y") for f in (F.min, F.max)]).first()
        if first is None:
            return
        known = self._stored("points", POINT_SCHEMA, before=number).where(F.col("file_id").between(first, last)).select(*KEY)
        new = new.join(known, list(KEY), "left_anti")

        names = [f"_{c}" for c in XYZ]
        order = F.struct(F.coalesce("came", F.lit(LAST)).alias("came"), *KEY)
        smallest = [cell(F.col(c) / self.smallest).alias(name) for c, name in zip(XYZ, names)]
        firsts = new.groupBy(*smallest).agg(F.min(order).alias("first"))
        depth = F.explode(F.sequence(F.lit(0), F.lit(self.depths))).alias("depth")
        side = F.pow(F.lit(2.0), F.lit(self.depths) - F.col("depth"))  # in smallest cells
        cells = firsts.select("*", depth).withColumns({name: cell(F.col(name) / side) for name in names})
        cells = cells.groupBy("depth", *names).agg(F.min("first").alias("first"))
        taken = self._stored("cells", CELL_SCHEMA, before=number).where(
            (F.col("x_to") >= west) & (F.col("x_from") <= east) & (F.col("y_to") >= south) & (F.col("y_from") <= north))
        fresh = f"{self.path}/_fresh/{number}"
        cells.join(taken, ["depth", *names], "left_anti").write.mode("overwrite").parquet(fresh)
        cells = self.spark.read.parquet(fresh)

        levels = cells.groupBy("first").agg(F.min("depth").alias("level")).select("first.file_id", "first.point_idx", "level")
        level = F.coalesce("level", F.lit(self.depths + 1))
        laid = new.join(levels, list(KEY), "left").select(*POINT_COLUMNS, level.alias("level"))
        laid.repartitionByRange("level", *XYZ, *KEY).write.mode("overwrite").partitionBy("level").parquet(f"{self.path}/points/batch={number}")
        metres = side * self.smallest
        bounds = [b for name, axis in (("_X", "x"), ("_Y", "y")) for b in (
            (F.col(name) * metres).alias(f"{axis}_from"), ((F.col(name) + 1) * metres).alias(f"{axis}_to"))]
        cells.select("depth", *names, *bounds).write.mode("overwrite").parquet(f"{self.path}/cells/batch={number}")
        with self.fs.open_output_stream(f"{self.added}/{number}"):
            pass  # from here on, readers see the batch


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POINT_SCHEMA)


def grow_octree(points_stream: DataFrame, files: DataFrame, path: str, trigger: dict | None = None):
    """Start adding a stream of points to the layout at `path`; returns the StreamingQuery.

    Points come in the order in which `files` received their files. The
    stream's progress is kept with the layout, so that neither is used without the other.
    """
    octree = GrowingOctree(points_stream.sparkSession, path)
    came = files.select("file_id", F.unix_micros("received_at").alias("came"))

    def step(batch: DataFrame, number: int) -> None:
        octree.add(batch.join(came, "file_id", "left"), number)

    writer = points_stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{octree.path}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
