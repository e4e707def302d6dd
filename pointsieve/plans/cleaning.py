"""The cleaning chain: scan-angle limit, intensity band, distance band, then deduplication.

The stages always run in that order, and deduplication runs last, so the
point kept for a position is the first point that passed the filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pointsieve.operators.dedup import dedup_xyz, drop_repeats
from pointsieve.operators.filters import angle_test, intensity_test, range_test
from pointsieve.schema import KEY

Band = tuple  # (low, high); either side may be None


@dataclass(frozen=True)
class CleanSettings:
    """Which cleaning stages run, and with which bounds.

    A stage is off when its setting is None (or `dedup` is False); a band
    with neither bound is off too.
    """

    max_angle: float | None = None
    intensity: Band | None = None
    distance: Band | None = None
    dedup: bool = False

    def tests(self):
        """The active filter predicates, in stage order."""
        out = []
        a = angle_test(self.max_angle)
        if a is not None:
            out.append(a)
        if self.intensity is not None:
            t = intensity_test(*self.intensity)
            if t is not None:
                out.append(t)
        if self.distance is not None:
            t = range_test(*self.distance)
            if t is not None:
                out.append(t)
        return out


# The standard combined run: angle at most 15, intensity 50 to 1000, distance 0.5 to 100, deduplication.
FLAGSHIP = CleanSettings(max_angle=15.0, intensity=(50.0, 1000.0), distance=(0.5, 100.0), dedup=True)
# A stricter intensity band (10 to 500) with the same angle and distance limits.
TEST_SETTINGS = CleanSettings(max_angle=15.0, intensity=(10.0, 500.0), distance=(0.5, 100.0), dedup=True)


def apply_filters(df: DataFrame, settings: CleanSettings) -> DataFrame:
    """The filter stages of `settings`, fused into one predicate."""
    cond = None
    for t in settings.tests():
        cond = t if cond is None else cond & t
    return df if cond is None else df.where(cond)


def clean_points(
    df: DataFrame,
    settings: CleanSettings,
    order_by: Sequence[str] = KEY,
    within: Sequence[str] = (),
    unique_keys: bool = False,
) -> DataFrame:
    """Apply the cleaning stages of `settings` to a point table.

    Rows equal in the order columns are copies of one point; they count once.
    Deduplication removes them on the way, otherwise they are dropped
    explicitly, unless `unique_keys` says the source cannot repeat a record
    (a LAS scan numbers its records), which saves a shuffle.
    """
    out = apply_filters(df, settings)
    if settings.dedup:
        return dedup_xyz(out, order_by=order_by, within=within, deal=not settings.tests())
    if unique_keys:
        return out
    return drop_repeats(out, key=order_by)
