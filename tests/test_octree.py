from helpers import points_frame
from pyspark.sql import functions as F

from pointsieve.operators.octree import lod_counts, octree_layout, read_region, root_cube, with_cells, write_octree


def _cloud(spark):
    # made-up cloud: a crowded cell (many points at one position), a spread of points and a far point
    rows = [(1, i, 31.25, -18.5, 2.75) for i in range(200)]
    rows += [(2, i, float(i % 13), float(i % 7) * 1.5, float(i % 5) * 0.75) for i in range(300)]
    rows += [(3, 0, 400.0, 400.0, 400.0)]
    return points_frame(spark, rows)


def test_layout_laws(spark):
    df = _cloud(spark)
    laid = octree_layout(df, max_depth=8).cache()
    assert laid.count() == df.count() == laid.select("file_id", "point_idx").distinct().count()
    cube = root_cube(df)
    for d in range(8):
        c = with_cells(laid, cube, d)
        occupied = c.select("cx", "cy", "cz").distinct().count()
        per_cell = c.where(F.col("level") <= d).groupBy("cx", "cy", "cz").count()
        assert per_cell.count() == occupied and per_cell.where("count != 1").count() == 0
    f = with_cells(laid, cube, 8, "f")
    assert f.where(F.expr("shiftright(fx, 8 - level) != kx OR shiftright(fy, 8 - level) != ky")).count() == 0


def test_zero_extent_cloud_uses_unit_cube(spark):
    df = points_frame(spark, [(1, i, 5.0, 5.0, 5.0) for i in range(4)])
    assert root_cube(df).side == 1.0
    levels = sorted(r.level for r in octree_layout(df, max_depth=3).collect())
    assert levels == [0, 3, 3, 3]


def test_depth_profile_and_partition_pruned_reads(spark, scratch):
    df = _cloud(spark)
    counts = {r.depth: (r.occupied_cells, r.points_up_to) for r in lod_counts(df).collect()}
    assert counts[8][1] == 501 and all(counts[d][0] == counts[d][1] for d in range(8))
    write_octree(df, f"{scratch}/tree")
    coarse = read_region(spark, f"{scratch}/tree", max_level=2)
    assert coarse.count() == counts[2][1]
    plan = coarse._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in plan
    box = read_region(spark, f"{scratch}/tree", box=(31, 32, -19, -18, 2, 3))
    assert box.count() == 200
