"""Column expressions over point tables."""

from pointsieve.functions.geometry import normalized_xyz, octree_cell, point_range

__all__ = ["normalized_xyz", "octree_cell", "point_range"]
