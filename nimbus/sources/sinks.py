"""Result sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let tasks write up to ``most`` partitions of a table side by side.

    Otherwise a task first sorts all its rows by partition, and spills them
    when they don't fit into memory.  Rows of further partitions are sorted.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a result table as Parquet, JSON or CSV.

    CSV has no array type, so array columns are joined with ``|`` first.
    """
    out = df
    if fmt == "csv":
        for field in df.schema.fields:
            if isinstance(field.dataType, T.ArrayType):
                out = out.withColumn(field.name, F.array_join(F.col(field.name).cast("array<string>"), "|"))
        out.write.mode(mode).option("header", "true").csv(path)
    elif fmt in ("parquet", "json", "orc"):
        out.write.mode(mode).format(fmt).save(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
