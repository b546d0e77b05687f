"""Checked broadcasts for dimension-sized join sides.

Parquet sizes on disk say little about the size of a derived table (a
compressed line file looks tiny; a checkpointed station table has no size
estimate at all), so the optimizer can pick the wrong side to broadcast.
Join sides that grow with stations or files, not with readings, are measured
here first: below the bound they are broadcast, so the readings are never
shuffled for the join; above it the join is left to a shuffle join, where
adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured size (bytes) of a side that is broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size: string and binary lengths plus 8 bytes per other field."""
    parts = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.length(col), F.lit(0)) + 16)
        elif isinstance(field.dataType, T.ArrayType):
            parts.append(F.coalesce(F.size(col), F.lit(0)) * 24 + 16)
        else:
            parts.append(F.lit(8))
    width = sum(parts[1:], parts[0]) if parts else F.lit(0)
    total = df.agg(F.sum(width.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES, size: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is under ``limit``, else ``df``.

    ``size`` is a bound on the size of ``df`` measured elsewhere (for
    example on the input it is derived from); without it ``df`` itself is
    measured.
    """
    measured = measured_bytes(df) if size is None else size
    if measured <= limit:
        return F.broadcast(df)
    return df
