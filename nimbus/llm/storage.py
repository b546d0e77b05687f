"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.runtime import checkpoint_root, fresh_name


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path that the driver and all executors can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{fresh_name(label)}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files: they don't repeat the work, also when
    executors are lost.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
