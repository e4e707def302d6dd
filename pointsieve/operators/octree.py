"""Octree layout of a point cloud, for partial reads by region and level of detail.

Definition. The root cube starts at the cloud's minimum corner; its side is
the largest of the three extents, or 1 if that is 0. At depth d each axis has
2**d cells and a point's cell index is min(floor((v - min) / side * 2**d),
2**d - 1). A point's `level` is the smallest depth d < max_depth at which it
stands for its cell (it is the first point of the cell by the order
columns); a point that never does gets level max_depth. Its node (kx, ky, kz)
is its cell at depth `level`. Reading `level <= d` then yields exactly one
point per occupied cell at depth d, and every point is stored once.

Plan. Cells nest exactly (multiplying by a power of two is exact), and a
point that is first in a cell is first in every smaller cell holding it. So
the winners are computed at the finest depth below max_depth with one
map-side combined aggregate; each finest winner is then repeated once per
coarser depth and a second aggregate finds the winners of all depths at
once, and a third gives each winner its smallest depth. The winners table
has at most 8**(max_depth-1) rows whatever the data size, which bounds the
broadcast that assigns levels. The hot calibration cell is combined on the
map side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import octree_cell
from pointsieve.schema import KEY

DEFAULT_DEPTH = 8
# Largest winners table (in rows) that is broadcast to assign levels.
BROADCAST_ROW_LIMIT = 1 << 22


@dataclass(frozen=True)
class RootCube:
    min_x: float
    min_y: float
    min_z: float
    side: float


def root_cube(df: DataFrame) -> RootCube | None:
    """The root cube of a cloud, from one aggregate; None for an empty cloud."""
    r = df.agg(
        F.min("X").alias("x0"),
        F.max("X").alias("x1"),
        F.min("Y").alias("y0"),
        F.max("Y").alias("y1"),
        F.min("Z").alias("z0"),
        F.max("Z").alias("z1"),
    ).first()
    if r is None or r["x0"] is None:
        return None
    side = max(r["x1"] - r["x0"], r["y1"] - r["y0"], r["z1"] - r["z0"])
    return RootCube(r["x0"], r["y0"], r["z0"], side if side > 0 else 1.0)


def with_cells(df: DataFrame, cube: RootCube | None, depth: int, prefix: str = "c") -> DataFrame:
    """Add the cell indices `{prefix}x, {prefix}y, {prefix}z` at `depth`.

    With `cube` None the cube comes from the columns `__x0, __y0, __z0, __side`
    of each row (one cube per group).
    """
    if cube is None:
        lows = (F.col("__x0"), F.col("__y0"), F.col("__z0"))
        side = F.col("__side")
    else:
        lows = (cube.min_x, cube.min_y, cube.min_z)
        side = cube.side
    return df.withColumns(
        {
            f"{prefix}x": octree_cell(F.col("X"), lows[0], side, depth),
            f"{prefix}y": octree_cell(F.col("Y"), lows[1], side, depth),
            f"{prefix}z": octree_cell(F.col("Z"), lows[2], side, depth),
        }
    )


def group_cubes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The root cube of every group: by-columns, __x0, __y0, __z0 and __side."""
    b = df.groupBy(*by).agg(
        F.min("X").alias("__x0"),
        F.max("X").alias("x1"),
        F.min("Y").alias("__y0"),
        F.max("Y").alias("y1"),
        F.min("Z").alias("__z0"),
        F.max("Z").alias("z1"),
    )
    side = F.greatest(F.col("x1") - F.col("__x0"), F.col("y1") - F.col("__y0"), F.col("z1") - F.col("__z0"))
    return b.select(*by, "__x0", "__y0", "__z0", F.when(side > 0, side).otherwise(F.lit(1.0)).alias("__side"))


def level_table(
    df: DataFrame, cube: RootCube | None, max_depth: int, order_by: Sequence[str] = KEY, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., order columns..., level) for every point that stands for a cell at some depth < max_depth."""
    key = F.struct(*order_by)
    finest = max_depth - 1
    extra = ["__x0", "__y0", "__z0", "__side"] if cube is None else []
    cells = with_cells(df.select(*by, *order_by, "X", "Y", "Z", *extra), cube, finest, "w")
    winners = cells.groupBy(*by, "wx", "wy", "wz").agg(F.min(key).alias("k"))
    # Every finest winner stands in once per coarser depth; one aggregate finds all coarser winners.
    per_depth = F.array(
        *[
            F.struct(
                F.lit(d).alias("d"),
                F.shiftright("wx", finest - d).alias("cx"),
                F.shiftright("wy", finest - d).alias("cy"),
                F.shiftright("wz", finest - d).alias("cz"),
            )
            for d in range(finest + 1)
        ]
    )
    exploded = winners.select(*by, "k", F.explode(per_depth).alias("c")).select(*by, "k", "c.*")
    at_depth = exploded.groupBy(*by, "d", "cx", "cy", "cz").agg(F.min("k").alias("k"))
    best = at_depth.groupBy(*by, "k").agg(F.min("d").alias("level"))
    return best.select(*by, *[F.col(f"k.{c}").alias(c) for c in order_by], F.col("level").cast("int"))


def octree_layout(
    df: DataFrame,
    max_depth: int = DEFAULT_DEPTH,
    order_by: Sequence[str] = KEY,
    cube: RootCube | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every row of `df` with its `level` and node `kx, ky, kz` added.

    With `by`, every group of rows gets its own octree (its own root cube),
    all in one job.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    if by:
        cubes = group_cubes(df, by)
        src = df.join(cubes, list(by))
        levels = level_table(src, None, max_depth, order_by, by)
        out = with_cells(src, None, max_depth, "__f").join(levels, [*by, *order_by], "left")
    else:
        cube = cube or root_cube(df)
        if cube is None:
            return df.select("*", *[F.lit(None).cast("int").alias(c) for c in ("level", "kx", "ky", "kz")])
        levels = level_table(df, cube, max_depth, order_by)
        if 8 ** (max_depth - 1) <= BROADCAST_ROW_LIMIT:
            levels = F.broadcast(levels)
        out = with_cells(df, cube, max_depth, "__f").join(levels, list(order_by), "left")
    lvl = F.coalesce(F.col("level"), F.lit(max_depth)).cast("int")
    out = out.withColumn("level", lvl)
    return out.select(
        *df.columns,
        "level",
        *[F.expr(f"shiftright(__f{a}, {max_depth} - level)").alias(f"k{a}") for a in ("x", "y", "z")],
    )


def write_octree(
    df: DataFrame,
    path: str,
    max_depth: int = DEFAULT_DEPTH,
    order_by: Sequence[str] = KEY,
    before_write=None,
    partitions: int | None = None,
    by: Sequence[str] = (),
) -> None:
    """Write the octree layout of `df` as Parquet partitioned by level.

    Rows are range-partitioned by (level, node, order columns) so that every
    file covers a compact block of nodes and a region filter skips most row
    groups; the order columns split a crowded cell across tasks.
    """
    laid = octree_layout(df, max_depth, order_by, by=by)
    lead = [partitions] if partitions else []
    laid = laid.repartitionByRange(*lead, *by, "level", "kx", "ky", "kz", *order_by)
    if before_write is not None:
        laid = before_write(laid)
    laid.write.mode("errorifexists").partitionBy(*by, "level").parquet(path)


def node_box(cube: RootCube, depth: int, x: float, y: float, z: float) -> tuple:
    """Bounds (x0, x1, y0, y1, z0, z1) of the node at `depth` that holds point (x, y, z)."""
    n = 1 << depth
    size = cube.side / n
    out = []
    for v, low in ((x, cube.min_x), (y, cube.min_y), (z, cube.min_z)):
        k = min(int((v - low) / cube.side * n // 1), n - 1)
        out += [low + k * size, low + (k + 1) * size]
    return tuple(out)


def read_region(
    spark_or_df,
    path: str | None = None,
    box: tuple[float, float, float, float, float, float] | None = None,
    max_level: int | None = None,
) -> DataFrame:
    """Read an octree layout down to `max_level`, inside an XYZ `box` (x0, x1, y0, y1, z0, z1).

    The level filter prunes partitions; the box is pushed to the Parquet scan.
    """
    df = spark_or_df.read.parquet(path) if path is not None else spark_or_df
    if max_level is not None:
        df = df.where(F.col("level") <= F.lit(int(max_level)))
    if box is not None:
        x0, x1, y0, y1, z0, z1 = box
        df = df.where(F.col("X").between(x0, x1) & F.col("Y").between(y0, y1) & F.col("Z").between(z0, z1))
    return df


def lod_counts(
    df: DataFrame, max_depth: int = DEFAULT_DEPTH, cube: RootCube | None = None, total: int | None = None
) -> DataFrame:
    """Per depth 0..max_depth: occupied cells, and points a reader gets with level <= depth.

    Computed from the distinct finest cells (at most 8**max_depth rows), so a
    crowded cell costs nothing extra. Repeated rows change neither the cube
    nor the cells, so `df` may hold them when `total`, the number of
    distinct points, is given.
    """
    cube = cube or root_cube(df)
    spark = df.sparkSession
    if cube is None:
        return spark.createDataFrame(
            [(d, 0, 0) for d in range(max_depth + 1)], "depth int, occupied_cells bigint, points_up_to bigint"
        )
    total = df.count() if total is None else total
    cells = with_cells(df.select("X", "Y", "Z"), cube, max_depth).select("cx", "cy", "cz").distinct()
    depths = F.array(*[F.lit(d) for d in range(max_depth + 1)])
    per_depth = (
        cells.select(F.explode(depths).alias("depth"), "cx", "cy", "cz")
        .select(
            "depth",
            *[F.expr(f"shiftright({c}, {max_depth} - depth)").alias(c) for c in ("cx", "cy", "cz")],
        )
        .distinct()
        .groupBy("depth")
        .agg(F.count(F.lit(1)).alias("occupied_cells"))
    )
    return per_depth.select(
        F.col("depth").cast("int"),
        "occupied_cells",
        F.when(F.col("depth") == max_depth, F.lit(total)).otherwise(F.col("occupied_cells")).cast("long").alias(
            "points_up_to"
        ),
    )
