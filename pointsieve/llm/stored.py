"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointsieve.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet and read them back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
