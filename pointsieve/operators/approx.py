"""Approximate statistics of a point cloud, for sizing and choosing cleaning settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import normalized_xyz

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# HyperLogLog++ relative standard deviation: 0.5% keeps a 2% bound beyond four sigmas.
DISTINCT_RSD = 0.005
# Rank accuracy of the percentile sketch: rank error at most N / 10000.
QUANTILE_ACCURACY = 10000


def distinct_positions(points: DataFrame) -> DataFrame:
    """One row: `estimate`, the approximate number of distinct exact positions (0.0 equals -0.0)."""
    pos = F.struct(*normalized_xyz("X", "Y", "Z"))
    return points.agg(F.approx_count_distinct(pos, rsd=DISTINCT_RSD).cast("double").alias("estimate"))


def quantiles(values: DataFrame, value: Column, name: str, qs=QUANTILES) -> DataFrame:
    """One row per q: an approximate q-quantile of `value` that some row holds."""
    row = values.agg(F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("x"))
    return row.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.x").alias(name))
