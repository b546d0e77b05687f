"""Thermometers that can't be trusted: drift, breaks, jumps and stuck values.

All of these start from one temperature per station and UTC hour
(:func:`nimbus.operators.climate.hourly_from_files`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.joins import broadcast_if_small

# Differences of kelvin below this are rounding.
TOLERANCE = 1e-6

# Hourly temperatures whose days, and their visits to neighbours, a task can sort in memory.
HOURS_PER_TASK = 1_000_000


def sensor_drift(hours: DataFrame, neighbours: DataFrame) -> DataFrame:
    """How far each station is off its neighbours, month by month.

    ``hours`` has ``station, hour_utc, kelvin``; ``neighbours`` has
    ``station, neighbour``.  Returns ``station, year, month, comparisons,
    offset_kelvin, change_kelvin``: an hour in which both have a value is one
    comparison, the offset is the mean of station minus neighbour, and the
    change is against the same month a year before.

    The hours of a day share one row, and all rows of a date share a task.
    There a row visits its station's neighbours, so it moves between tasks
    once, not once for each neighbour.
    """
    slots = [F.max(F.when(F.hour("hour_utc") == h, F.col("kelvin"))) for h in range(24)]
    days = hours.groupBy("station", F.to_date("hour_utc").alias("date")).agg(F.array(*slots).alias("own"))
    tasks = max(hours.sparkSession.sparkContext.defaultParallelism, math.ceil(hours.count() / HOURS_PER_TASK))
    asked = broadcast_if_small(neighbours.groupBy("station").agg(F.collect_list("neighbour").alias("asked")))
    # visit 0 is that of a station to itself: it brings what the others compare with
    hosts = F.concat(F.array("station"), F.coalesce("asked", F.array().cast("array<string>")))
    visits = days.repartitionByRange(tasks, "date").join(asked, "station", "left").select("station", "date", "own", F.posexplode(hosts).alias("visit", "host"))
    other = F.first(F.when(F.col("visit") == 0, F.col("own")), ignorenulls=True).over(Window.partitionBy("date", "host"))
    gaps = F.filter(F.zip_with("own", "other", lambda a, b: a - b), lambda d: d.isNotNull())
    months = (
        visits.withColumn("other", other)
        .filter("visit > 0 and other is not null and date is not null")
        .select("station", F.year("date").alias("year"), F.month("date").alias("month"), gaps.alias("gaps"))
        .groupBy("station", "year", "month")
        .agg(
            F.sum(F.size("gaps")).alias("comparisons"),
            F.sum(F.aggregate("gaps", F.lit(0.0), lambda s, d: s + d)).alias("total"),
        )
        .filter("comparisons > 0")
        .withColumn("offset_kelvin", F.col("total") / F.col("comparisons"))
    )
    before = Window.partitionBy("station", "month").orderBy("year").rangeBetween(-1, -1)
    change = F.col("offset_kelvin") - F.max("offset_kelvin").over(before)
    return months.select("station", "year", "month", "comparisons", "offset_kelvin", change.alias("change_kelvin"))


def station_breaks(drift: DataFrame, min_shift: float = 3.0) -> DataFrame:
    """Stations that shifted for good against their neighbours: ``station, year, month, shift_kelvin``.

    A shift shows as a change against the year before in the twelve months
    from its first one on.  Every possible first month is tried; the one that
    leaves the least of the station's squared changes unexplained is its break.
    """
    changes = drift.filter("change_kelvin is not null").select("station", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col("change_kelvin").alias("change"))
    tried = changes.select("station", "at", "change", F.explode(F.sequence(F.col("at") - 11, F.col("at"))).alias("start"))
    fits = tried.groupBy("station", "start").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count("*").alias("n"), F.avg("change").alias("shift"))
    # first months that explain the same changes can't be told apart: the earliest counts
    fits = fits.groupBy("station", "low", "high").agg(F.min(F.struct("start", "n", "shift")).alias("fit")).select("station", "fit.*")
    best = fits.groupBy("station").agg(F.min(F.struct((-F.col("n") * F.col("shift") * F.col("shift")).alias("misfit"), "start", "shift")).alias("best"))
    return best.filter(F.abs("best.shift") >= min_shift).select(
        "station", F.floor(F.col("best.start") / 12).cast("int").alias("year"), (F.pmod("best.start", F.lit(12)) + 1).cast("int").alias("month"),
        F.col("best.shift").alias("shift_kelvin"),
    )


def suspect_temperatures(hours: DataFrame, jump: float = 10.0, stuck_hours: int = 12) -> DataFrame:
    """One-hour jumps and runs of hours stuck on one value.

    ``hours`` has ``station, hour_utc, kelvin``.  A jump is more than ``jump``
    above, or below, both the hour before and the hour after.  A run holds at
    least ``stuck_hours`` consecutive hours with exactly one value.  Returns
    ``station, first_hour, last_hour, hours, problem, kelvin``.
    """
    series = Window.partitionBy("station").orderBy("hour_utc")
    at = F.date_diff(F.to_date("hour_utc"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour_utc")
    numbered = hours.select("station", "hour_utc", "kelvin", at.alias("at"))
    near = numbered.select(
        "*",
        F.when(F.lag("at").over(series) == F.col("at") - 1, F.lag("kelvin").over(series)).alias("before"),
        F.when(F.lead("at").over(series) == F.col("at") + 1, F.lead("kelvin").over(series)).alias("after"),
    )
    up, down = F.col("kelvin") - F.greatest("before", "after"), F.least("before", "after") - F.col("kelvin")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    jumps = near.filter(both & (F.greatest(up, down) > jump + TOLERANCE)).select(
        "station", F.col("hour_utc").alias("first_hour"), F.col("hour_utc").alias("last_hour"), F.lit(1).cast("long").alias("hours"), F.lit("jump").alias("problem"), "kelvin"
    )
    new = F.when(F.col("before") == F.col("kelvin"), 0).otherwise(1)
    runs = near.withColumn("run", F.sum(new).over(series)).groupBy("station", "run", "kelvin").agg(
        F.min("hour_utc").alias("first_hour"), F.max("hour_utc").alias("last_hour"), F.count("*").alias("hours")
    )
    stuck = runs.filter(F.col("hours") >= stuck_hours).select("station", "first_hour", "last_hour", "hours", F.lit("stuck").alias("problem"), "kelvin")
    return jumps.unionAll(stuck)
