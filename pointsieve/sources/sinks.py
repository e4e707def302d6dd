"""Writer selection by output path, and the Parquet point sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Hook = Callable[[DataFrame], DataFrame]


def command_line_writer(path: str) -> str:
    """The writer stage the command line picks for an output path.

    Only the end of the path counts and case matters: `.copc.laz` selects
    the COPC writer, `.txt` or `.csv` the text writer, anything else
    (`.CSV`, `.xyz`, `.parquet`, no suffix) the LAS writer.
    """
    if path.endswith(".copc.laz"):
        return "writers.copc"
    if path.endswith(".txt") or path.endswith(".csv"):
        return "writers.text"
    return "writers.las"


def sink_format(path: str) -> str:
    """Our sink for an output path: las, text, parquet or octree.

    Compressed outputs are refused rather than written as other bytes.
    """
    if path.endswith(".copc.laz"):
        raise ValueError("COPC output is not supported; write an .octree layout instead")
    if path.endswith(".laz"):
        raise ValueError("LAZ compression is not supported; write .las instead")
    if path.endswith(".parquet"):
        return "parquet"
    if path.endswith(".octree"):
        return "octree"
    if command_line_writer(path) == "writers.text":
        return "text"
    return "las"


def write_parquet(df: DataFrame, path: str, before_write: Hook | None = None) -> None:
    """Write a point table as a Parquet folder, published by the job commit."""
    if before_write is not None:
        df = before_write(df)
    df.write.mode("errorifexists").parquet(path)


def write_points(
    df: DataFrame,
    path: str,
    format: str | None = None,
    before_write: Hook | None = None,
    **options,
) -> None:
    """Write a point table with the sink chosen by `format` or by the suffix of `path`.

    `before_write` is applied to the final DataFrame just before the write,
    after any repartitioning, e.g. to attach an observation that counts rows.
    """
    fmt = format or sink_format(path)
    if fmt == "parquet":
        write_parquet(df, path, before_write=before_write)
    elif fmt == "las":
        from pointsieve.sources.las import write_las

        write_las(df, path, before_write=before_write, **options)
    elif fmt == "text":
        from pointsieve.sources.text import write_text

        write_text(df, path, before_write=before_write, **options)
    elif fmt == "octree":
        from pointsieve.operators.octree import write_octree
        from pointsieve.session import run_dir

        # The layout reads its points for the root cube, the levels, the ranges and the write.
        once = run_dir(df.sparkSession, "octree-points")
        write_parquet(df, once)
        df = df.sparkSession.read.schema(df.schema).parquet(once)
        write_octree(df, path, before_write=before_write, **options)
    else:
        raise ValueError(f"unknown point format {fmt!r}")
