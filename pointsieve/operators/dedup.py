"""Exact XYZ deduplication that keeps the first point, and removal of repeated rows.

"First" is the lowest value of the order columns, by default
(file_id, point_idx). The window plans as a partial `WindowGroupLimit`
before the shuffle on X, Y, Z, so every map task sends at most one row per
position: a position shared by a third of all rows (a calibration target)
costs one row per task, not a third of the data in one reducer. That step
sorts all rows of its task, so a whole table is dealt out evenly first: a
shuffle partition takes less memory than a split of compressed Parquet.
Window keys compare -0.0 equal to 0.0, as exact deduplication requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.schema import KEY, XYZ

_RANK = "__first_rank"


def dedup_xyz(
    df: DataFrame,
    order_by: Sequence[str] = KEY,
    within: Sequence[str] = (),
    deal: bool = True,
) -> DataFrame:
    """Among points with exactly equal X, Y and Z keep only the first.

    `within` names extra grouping columns, e.g. ("file_id",) to deduplicate
    each file on its own. Rows that are exact copies of each other share a
    position and an order key, so only one of them survives as well.
    Without `deal`, rows are sorted where they are read, which saves a shuffle
    if filters have left few of them.
    """
    missing = [c for c in (*order_by, *within) if c not in df.columns]
    if missing:
        raise ValueError(f"deduplication needs order columns {missing}")
    w = Window.partitionBy(*within, *XYZ).orderBy(*order_by)
    dealt = df.repartition(*within, *order_by) if deal else df
    return dealt.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def drop_repeats(df: DataFrame, key: Sequence[str] = KEY, copies_identical: bool = True) -> DataFrame:
    """One row per point key: a record delivered twice counts once.

    When rows equal in `key` are promised to be equal in every column, a
    hash `distinct` removes them without sorting. The rows are dealt out by
    `key` first: most are no copies, so combining them before the shuffle would
    only hold a whole split of the input in memory.
    Otherwise one arbitrary row per key is kept.
    """
    if copies_identical:
        return df.repartition(*key).distinct()
    return df.dropDuplicates(list(key))
