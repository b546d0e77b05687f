"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.storage import stored

# A key with more than this share of all rows is hot, so there are fewer hot keys than this.
HOT_SHARE = 512


def join_with_hot_keys(rows: DataFrame, looked_up: DataFrame, key: str, counts: DataFrame | None = None) -> DataFrame:
    """``rows`` left-joined with ``looked_up``, which has each ``key`` once.

    The rows of hot keys stay where they are and meet a broadcast of at most
    ``HOT_SHARE`` rows; all others are shuffled.  ``counts`` (key, n) gives the
    rows of each key where they are known.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")) if counts is None else counts
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = stored(counts.where(F.col("n") * HOT_SHARE > total).select(key), "hot-keys")
    values = stored(looked_up.join(F.broadcast(hot), key), "hot-rows")
    few = rows.join(F.broadcast(hot), key, "left_anti").join(looked_up, key, "left")
    return rows.join(F.broadcast(hot), key).join(F.broadcast(values), key, "left").unionByName(few)
