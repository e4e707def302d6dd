"""Readers and writers for point tables: LAS, delimited text, Parquet and the octree layout."""
