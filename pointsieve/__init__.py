"""pointsieve: LiDAR point-cloud cleaning on Apache Spark.

A point cloud is a DataFrame with one row per point. The library filters
points by scan angle, intensity and distance from the origin, removes exact
XYZ duplicates keeping the first point, reads and writes LAS, delimited text
and Parquet, and builds an octree layout for partial reads.
"""

from pointsieve.plans.cleaning import CleanSettings, clean_points

__all__ = ["CleanSettings", "clean_points"]
