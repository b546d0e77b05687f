"""Attach station zones to readings and move them to local wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.time import calendar_parts, to_local_time
from nimbus.operators.joins import broadcast_if_small


def localize(readings: DataFrame, zones: DataFrame, ts_col: str = "ts_utc") -> DataFrame:
    """Add ``tz, ts_local, year, month, day, hour`` to every reading.

    ``zones`` has ``station, tz`` (one row per station).  Readings of
    stations without a zone are dropped.  The zone table grows with the
    number of stations, not with readings: it is broadcast after a size
    check, so the readings are not shuffled; beyond the bound the join is a
    shuffle join.  Local time is computed once and the calendar parts reuse
    it.
    """
    local = (
        readings.join(broadcast_if_small(zones.select("station", "tz")), "station")
        .withColumn("ts_local", to_local_time(F.col(ts_col), F.col("tz")))
    )
    parts = calendar_parts("ts_local")
    return local.select("*", *[c.alias(n) for n, c in parts.items()])
