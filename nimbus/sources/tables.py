"""Parquet tables of a data folder, read with fixed schemas.

A data folder holds one ``<name>.parquet`` per table.  Reading with the
declared schema (instead of inferring it) keeps the column types stable and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.time import full_hour, line_time

_LINES = "file string, line_no bigint, line string"

TABLE_SCHEMAS: dict[str, str] = {
    # raw lines of the wide weather-description and temperature files
    "description_lines": _LINES,
    "temperature_lines": _LINES,
    # station attribute file rows, in file order (row_no)
    "city_attributes": "row_no bigint, city string, latitude string, longitude string",
    # reference points of time zones
    "zone_anchors": "ord bigint, tz string, lat double, lon double",
    # cached station -> country answers
    "known_countries": "city string, country string",
    # gazetteer of named places
    "places": "place_id bigint, name string, lat double, lon double, country string",
    # stored reverse-geocoder XML replies
    "geocoder_replies": "city string, body string",
    # live feed of single readings
    "station_feed": (
        "station string, observed_at timestamp, kind string, value string, "
        "received_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def dealt_by_hour(lines: DataFrame, task_bytes: int = 1 << 20) -> DataFrame:
    """Wide lines with their time ``ts_utc``, dealt to tasks by ranges of UTC hours.

    A line becomes a row for each of its cells, many times its size in the
    file, so a task gets about ``task_bytes`` of the table's files: its cells
    can be sorted in memory.  All lines of an hour share a task, so grouping
    cells by station and hour needs no shuffle of cells, and a task writes few
    months.
    """
    files = lines.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(size / task_bytes))
    timed = lines.withColumn("ts_utc", line_time("line"))
    return timed.repartitionByRange(tasks, full_hour("ts_utc"))


def read_table(spark: SparkSession, data_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``tasks`` deals the rows to that many tasks right after the scan, for a
    table that is stored as a few large row groups.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df if tasks is None else df.repartition(tasks)
