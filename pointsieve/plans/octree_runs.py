"""Octree layout runs over the scanned points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators import octree
from pointsieve.plans.cleaning import CleanSettings
from pointsieve.plans.jobs import run_job
from pointsieve.plans.runs import LAST_REPORTS, points
from pointsieve.session import run_dir

_LAYOUT = ["file_id", "point_idx", "level", "kx", "ky", "kz"]


def _read_layout(spark: SparkSession, path: str) -> DataFrame:
    """A written layout, read with its schema so that an empty layout reads as empty."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    from pointsieve.schema import POINT_SCHEMA

    schema = StructType(POINT_SCHEMA.fields + [StructField(c, IntegerType()) for c in ("level", "kx", "ky", "kz")])
    return spark.read.schema(schema).parquet(path)


def sink_octree(spark: SparkSession, folder: str) -> DataFrame:
    """All points (repeated rows once) written as an octree layout partitioned by level."""
    out = run_dir(spark, "sink_octree")
    LAST_REPORTS["sink_octree"] = run_job(points(spark, folder), out, CleanSettings(), format="octree")
    return _read_layout(spark, out).select(*_LAYOUT)


def dedup_to_octree_run(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate, then write the kept points as an octree layout."""
    out = run_dir(spark, "dedup_to_octree")
    LAST_REPORTS["dedup_to_octree_run"] = run_job(points(spark, folder), out, CleanSettings(dedup=True), format="octree")
    return _read_layout(spark, out).select(*_LAYOUT)


def octree_lod_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied cells and points available per depth of the octree layout."""
    from pointsieve.operators.summary import count_points

    raw = points(spark, folder).select("file_id", "point_idx", "X", "Y", "Z")
    total = count_points(raw.select("file_id", "point_idx")).first()["points"]
    return octree.lod_counts(raw.select("X", "Y", "Z"), total=total)


#: Level of detail of the partial read; the layout goes on to octree.DEFAULT_DEPTH.
REGION_LEVEL = 6


def octree_region_lod_read(spark: SparkSession, folder: str) -> DataFrame:
    """Partial read of the layout: the points of one depth-4 node down to level REGION_LEVEL.

    The layout is written first. The node is the one holding the root point
    (level 0), so the region is never empty. The read touches only the row
    groups whose bounds meet the node's box.
    """
    out = run_dir(spark, "octree_region")
    run_job(points(spark, folder), out, CleanSettings(), format="octree")
    layout = _read_layout(spark, out)
    cube = octree.root_cube(layout)
    root = layout.where("level = 0").select("X", "Y", "Z").first()
    if cube is None or root is None:
        return layout
    box = octree.node_box(cube, 4, root["X"], root["Y"], root["Z"])
    return octree.read_region(layout, box=box, max_level=REGION_LEVEL)


# Reference SQL (DuckDB): distinct cells per depth from the root cube of all points.
OCTREE_LOD_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_id, point_idx) X, Y, Z FROM scan_points),
b AS (SELECT min(X) AS x0, min(Y) AS y0, min(Z) AS z0,
             greatest(max(X) - min(X), max(Y) - min(Y), max(Z) - min(Z)) AS s FROM p),
c AS (SELECT x0, y0, z0, CASE WHEN s = 0 THEN 1.0 ELSE s END AS side FROM b),
d AS (SELECT CAST(range AS INT) AS depth FROM range(0, 9)),
cells AS (
  SELECT d.depth,
         least(floor((p.X - c.x0) / c.side * pow(2, d.depth)), pow(2, d.depth) - 1) AS kx,
         least(floor((p.Y - c.y0) / c.side * pow(2, d.depth)), pow(2, d.depth) - 1) AS ky,
         least(floor((p.Z - c.z0) / c.side * pow(2, d.depth)), pow(2, d.depth) - 1) AS kz
  FROM p, c, d)
SELECT depth, count(DISTINCT (kx, ky, kz)) AS occupied_cells,
       CASE WHEN depth = 8 THEN (SELECT count(*) FROM p) ELSE count(DISTINCT (kx, ky, kz)) END AS points_up_to
FROM cells GROUP BY depth
"""
