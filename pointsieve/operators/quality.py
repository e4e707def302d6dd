"""Quality reports over a point table: where points go, and which positions repeat.

Every report aggregates before it shuffles: per position or per file, a
map-side combined aggregate turns a hot position (one calibration target
held by a third of all rows) into one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.operators.dedup import drop_repeats
from pointsieve.operators.filters import passes
from pointsieve.plans.cleaning import CleanSettings


def stage_accounting(points: DataFrame, settings: CleanSettings) -> DataFrame:
    """Per file, where its points go in a cleaning run with deduplication.

    Columns: file_id, points, fail_angle (fails the angle test),
    fail_intensity (passes the angle test, fails intensity), fail_range
    (passes both, fails distance), passing, duplicates (passes all three
    but another point keeps the position) and kept. Deduplication spans
    all files. `points` must hold one row per point.
    """
    a = passes(_angle(settings))
    i = passes(_intensity(settings))
    r = passes(_range(settings))
    staged = points.select(
        "file_id",
        "point_idx",
        "X",
        "Y",
        "Z",
        (~a).alias("fa"),
        (a & ~i).alias("fi"),
        (a & i & ~r).alias("fr"),
        (a & i & r).alias("ok"),
    )
    per_file = staged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.col("fa").cast("long")).alias("fail_angle"),
        F.sum(F.col("fi").cast("long")).alias("fail_intensity"),
        F.sum(F.col("fr").cast("long")).alias("fail_range"),
        F.sum(F.col("ok").cast("long")).alias("passing"),
    )
    winners = (
        staged.where("ok")
        .groupBy("X", "Y", "Z")
        .agg(F.min(F.struct("file_id", "point_idx")).alias("w"))
        .groupBy(F.col("w.file_id").alias("file_id"))
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    if not settings.dedup:
        winners = per_file.select("file_id", F.col("passing").alias("kept"))
    out = per_file.join(winners, "file_id", "left").fillna(0, ["kept"])
    return out.select(
        "file_id",
        "points",
        "fail_angle",
        "fail_intensity",
        "fail_range",
        "passing",
        (F.col("passing") - F.col("kept")).alias("duplicates"),
        F.col("kept").cast("long").alias("kept"),
    )


def _angle(s: CleanSettings):
    from pointsieve.operators.filters import angle_test

    return angle_test(s.max_angle)


def _intensity(s: CleanSettings):
    from pointsieve.operators.filters import intensity_test

    return intensity_test(*s.intensity) if s.intensity else None


def _range(s: CleanSettings):
    from pointsieve.operators.filters import range_test

    return range_test(*s.distance) if s.distance else None


def dedup_loss(points: DataFrame) -> DataFrame:
    """Per file: points, kept, removed_within and removed_across under global deduplication.

    A removed point is `within` when its position also occurs at a lower
    point_idx of the same file, otherwise `across` (its kept copy lies in a
    lower file). Works on one row per (position, file), so a position held
    by many points costs one row per file.
    """
    per_pos_file = drop_repeats(points.select("file_id", "point_idx", "X", "Y", "Z")).groupBy(
        "X", "Y", "Z", "file_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("X", "Y", "Z")
    tagged = per_pos_file.withColumn("first_file", F.min("file_id").over(w))
    is_first = F.col("file_id") == F.col("first_file")
    return tagged.groupBy("file_id").agg(
        F.sum("n").cast("long").alias("points"),
        F.sum(is_first.cast("long")).alias("kept"),
        F.sum(F.col("n") - 1).cast("long").alias("removed_within"),
        F.sum((~is_first).cast("long")).alias("removed_across"),
    )


#: About as many files of one position are paired with all others under one key.
FILES_TOGETHER = 256


def shared_positions(points: DataFrame) -> DataFrame:
    """Every pair of files (file_a < file_b) sharing exact positions, with the count shared.

    Positions held by exactly the same set of files contribute the same pairs,
    so they are grouped first by a signature of their file set (two
    independent 64-bit hashes folded with XOR, the set size and its lowest
    file; each file occurs once per position, so XOR is a set hash) and each set expands into
    its pairs once, weighted by how many positions share it. Work is then
    proportional to the distinct file sets and their pairs, not to every
    pair at every position. The pairs of a large set, such as all files that
    hold a calibration point, are shared out among several keys.
    """
    incidence = points.select("X", "Y", "Z", "file_id").distinct()
    sets = incidence.groupBy("X", "Y", "Z").agg(
        F.count(F.lit(1)).alias("k"),
        F.bit_xor(F.xxhash64("file_id")).alias("h1"),
        F.bit_xor(F.xxhash64("file_id", F.lit("second"))).alias("h2"),
        F.min("file_id").alias("lo"),
    ).where("k >= 2")
    weights = sets.groupBy("k", "h1", "h2", "lo").agg(
        F.count(F.lit(1)).alias("m"),
        F.min(F.struct("X", "Y", "Z")).alias("rep"),
    )
    members = incidence.join(
        weights.select("m", F.ceil(F.col("k") / FILES_TOGETHER).alias("shares"), F.col("rep.X").alias("X"), F.col("rep.Y").alias("Y"), F.col("rep.Z").alias("Z")),
        ["X", "Y", "Z"],
    )
    share = F.pmod(F.xxhash64("file_id"), F.col("shares"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    a = members.select("X", "Y", "Z", "m", share.alias("share"), F.col("file_id").alias("file_a"))
    b = members.select("X", "Y", "Z", every.alias("share"), F.col("file_id").alias("file_b"))
    pairs = a.join(b, ["X", "Y", "Z", "share"]).where(F.col("file_a") < F.col("file_b"))
    return pairs.groupBy("file_a", "file_b").agg(F.sum("m").cast("long").alias("shared_positions"))


def top_positions(points: DataFrame, n: int = 20) -> DataFrame:
    """The `n` positions held by the most points, ties by X, Y, Z ascending."""
    per_pos_file = drop_repeats(points.select("file_id", "point_idx", "X", "Y", "Z")).groupBy(
        "X", "Y", "Z", "file_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_pos = per_pos_file.groupBy("X", "Y", "Z").agg(
        F.sum("n").cast("long").alias("points"), F.count(F.lit(1)).alias("files")
    )
    top = per_pos.orderBy(F.desc("points"), "X", "Y", "Z").limit(n)
    w = Window.orderBy(F.desc("points"), "X", "Y", "Z")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "X", "Y", "Z", "points", "files")


def repeated_records(points: DataFrame) -> DataFrame:
    """Files with records on more than one row: rows, points, repeated, first_repeated_idx."""
    per_key = points.groupBy("file_id", "point_idx").agg(F.count(F.lit(1)).alias("c"))
    per_file = per_key.groupBy("file_id").agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("points"),
        F.min(F.when(F.col("c") > 1, F.col("point_idx"))).alias("first_repeated_idx"),
    )
    return per_file.where(F.col("first_repeated_idx").isNotNull()).select(
        "file_id", "rows", "points", (F.col("rows") - F.col("points")).alias("repeated"), "first_repeated_idx"
    )


def outside_header_bounds(points: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, points that lie outside the bounds its header declares."""
    bounds = files.select("file_id", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z")
    pts = drop_repeats(points.select("file_id", "point_idx", "X", "Y", "Z"))
    joined = pts.join(bounds, "file_id")
    outside = (
        (F.col("X") < F.col("min_x"))
        | (F.col("X") > F.col("max_x"))
        | (F.col("Y") < F.col("min_y"))
        | (F.col("Y") > F.col("max_y"))
        | (F.col("Z") < F.col("min_z"))
        | (F.col("Z") > F.col("max_z"))
    )
    per_file = joined.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"), F.sum(F.coalesce(outside, F.lit(False)).cast("long")).alias("outside")
    )
    return per_file.where(F.col("outside") > 0)
