"""Readers for the original text formats.

The analytics take line tables ``(file, line_no, line)``; these readers
produce them from raw files, so CSV inputs and Parquet inputs run through the
same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.operators.joins import broadcast_if_small

# Spark cuts no smaller splits from a file by default (its cost of opening one).
_SMALLEST_SPLIT = 4 * 1024 * 1024
_OFFSET_BYTES = 300


def read_wide_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read wide CSV files as ``(file, line_no, line)`` without parsing them.

    Line numbers are 1-based within each file.  They are computed like
    ``zipWithIndex``: rows are counted per file split, the counts are turned
    into running offsets over the (small) table of splits, and each row adds
    its position inside its split.  No file is ever pulled into one task, and
    the text is not shuffled: the offsets (one row per split) are broadcast
    after a size check on the folder listing.  They are counted by the same
    query that reads the lines, so both see the same splits.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file", "block").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n")
    )
    by_file = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(by_file), F.lit(0)))
    listing = spark.read.format("binaryFile").load(path).agg(F.count("path"), F.sum("length")).first()
    n_splits = listing[0] + (listing[1] or 0) // _SMALLEST_SPLIT
    return (
        raw.join(broadcast_if_small(offsets, size=n_splits * _OFFSET_BYTES), ["file", "block"])
        .select(
            "file",
            (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
            "line",
        )
    )


def read_attribute_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a station attribute file (name, latitude, longitude, ...).

    Returns the ``city_attributes`` layout: ``row_no`` keeps the file order
    (later rows supersede earlier ones), values stay text, and a header row
    repeated inside the file stays in the data to be filtered downstream.
    """
    lines = read_wide_csv_lines(spark, path)
    fields = F.split(F.col("line"), ",", -1)
    return (
        lines.filter(F.col("line_no") > 1)
        .select(
            F.col("line_no").alias("row_no"),
            F.get(fields, 0).alias("city"),
            F.get(fields, 1).alias("latitude"),
            F.get(fields, 2).alias("longitude"),
        )
    )


def read_zone_anchor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``tz;lat;lon`` anchor file into ``zone_anchors``."""
    lines = read_wide_csv_lines(spark, path)
    fields = F.split(F.col("line"), ";", -1)
    return lines.filter(F.length("line") > 0).select(
        F.col("line_no").alias("ord"),
        F.get(fields, 0).alias("tz"),
        F.get(fields, 1).try_cast("double").alias("lat"),
        F.get(fields, 2).try_cast("double").alias("lon"),
    )
