"""Comparisons over the two weather series: heat waves, changes of weather, complete hours.

Windows run over one row per station and hour or day, so a busy station adds
no more rows to its window than the calendar has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.time import full_hour
from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.seasonal import EXACT_KELVIN, exact_mean
from nimbus.operators.wide import KELVIN_MAX, KELVIN_MIN


def valid_kelvin(readings: DataFrame) -> DataFrame:
    """Readings within the valid Kelvin range, both ends included."""
    return readings.filter(F.col("kelvin").between(KELVIN_MIN, KELVIN_MAX))


def last_delivered(readings: DataFrame, time: str, values: list[str]) -> DataFrame:
    """One reading per station and ``time``: that of the greatest file, line and position.

    Readings that already lie together by UTC hour are not shuffled.
    """
    last = F.max(F.struct("file", "line_no", "pos", *values)).alias("last")
    hour = [] if time == "hour_utc" else [full_hour(time).alias("_hour")]
    return readings.groupBy("station", time, *hour).agg(last).select("station", time, *[f"last.{v}" for v in values])


def heat_waves(localized: DataFrame, excess: float = 5.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` local dates far warmer than the station's normal.

    A date is hot when its highest temperature is at least ``excess`` kelvin
    above the mean of all such maxima of the station in that calendar month.
    A date without a reading ends a run; the end of a month does not.
    Returns ``station, first_date, last_date, n_days, peak_kelvin,
    mean_excess``.
    """
    days = valid_kelvin(localized).groupBy("station", F.to_date("ts_local").alias("date")).agg(F.max("kelvin").alias("peak"))
    month = Window.partitionBy("station", F.month("date"))
    pooled = days.withColumn("total", F.sum(F.col("peak").cast(EXACT_KELVIN)).over(month)).withColumn("n", F.count("peak").over(month))
    hot = pooled.withColumn("above", F.col("peak") - exact_mean("total", "n")).filter(F.col("above") >= excess)
    # along a run of consecutive dates, date minus row number is constant
    row = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return (
        hot.withColumn("run", F.date_sub("date", row))
        .groupBy("station", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_days"),
            F.max("peak").alias("peak_kelvin"),
            F.avg("above").alias("mean_excess"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def condition_transitions(localized: DataFrame) -> DataFrame:
    """How often the description changes from one hour to the next.

    Pairs are readings of a station exactly one UTC hour apart; they count
    for the local month of the later one.  Returns ``station, year, month,
    pairs, changes, change_rate``.
    """
    readings = last_delivered(localized, "ts_utc", ["year", "month", "value"])
    # readings at other minutes may lie between the two of a pair
    series = Window.partitionBy("station", F.minute("ts_utc"), F.second("ts_utc")).orderBy("ts_utc")
    pairs = readings.select(
        "station", "year", "month", "ts_utc", "value", F.lag("ts_utc").over(series).alias("before"), F.lag("value").over(series).alias("former")
    ).filter(F.timestamp_add("HOUR", F.lit(1), F.col("before")) == F.col("ts_utc"))
    counted = pairs.groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("value") != F.col("former")).alias("changes")
    )
    return counted.withColumn("change_rate", F.col("changes") / F.col("pairs"))


def condition_temperature_effect(descriptions: DataFrame, temperatures: DataFrame) -> DataFrame:
    """How much warmer than usual it is under each description.

    Usual is the station's mean temperature in that local calendar month and
    hour over all hours that have both readings.  The hours are summed per
    station, month, hour and description first, so they are never joined
    with their own means.  Returns ``description, hours, stations,
    mean_departure``.
    """
    both = last_delivered(descriptions, "ts_utc", ["value"]).join(
        last_delivered(valid_kelvin(temperatures), "ts_utc", ["month", "hour", "kelvin"]), ["station", "ts_utc"]
    )
    sums = both.groupBy("station", "month", "hour", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("kelvin").cast(EXACT_KELVIN)).alias("kelvin")
    )
    slot = Window.partitionBy("station", "month", "hour")
    slots = sums.withColumn("slot_kelvin", F.sum("kelvin").over(slot)).withColumn("slot_n", F.sum("n").over(slot))
    departure = (exact_mean("kelvin", "n") - exact_mean("slot_kelvin", "slot_n")) * F.col("n")
    per_station = slots.groupBy("value", "station").agg(F.sum("n").alias("n"), F.sum(departure).alias("departure"))
    return per_station.groupBy(F.col("value").alias("description")).agg(
        F.sum("n").alias("hours"),
        F.count(F.lit(1)).alias("stations"),
        (F.sum("departure") / F.sum("n")).alias("mean_departure"),
    )


def _hours_between(first: Column, last: Column) -> Column:
    """Whole hours between two full hours, whatever the session time zone."""
    return F.date_diff(F.to_date(last), F.to_date(first)) * 24 + F.hour(last) - F.hour(first)


def hourly_from_files(temperatures: DataFrame) -> DataFrame:
    """``station, hour_utc, kelvin``: the last delivered valid reading of each UTC hour."""
    return last_delivered(valid_kelvin(temperatures).withColumn("hour_utc", full_hour("ts_utc")), "hour_utc", ["kelvin"])


def country_months(localized: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean, spread and extremes of all valid readings of a country in each local month.

    ``countries`` has ``station, country``; readings without a country are
    left out.  Returns ``country, year, month, stations, readings,
    mean_kelvin, stddev_kelvin, min_kelvin, max_kelvin``.
    """
    placed = broadcast_if_small(countries.filter("country is not null").select("station", "country"))
    k = F.col("kelvin")
    return valid_kelvin(localized).join(placed, "station").groupBy("country", "year", "month").agg(
        F.count_distinct("station").alias("stations"),
        F.count("*").alias("readings"),
        F.avg(k).alias("mean_kelvin"),
        F.stddev_pop(k).alias("stddev_kelvin"),
        F.min(k).alias("min_kelvin"),
        F.max(k).alias("max_kelvin"),
    )


def complete_hourly(temperatures: DataFrame, feed_hours: DataFrame, longest_gap: int = 3) -> DataFrame:
    """``station, hour_utc, kelvin, source``: one temperature per station and hour.

    The last delivered file reading of an hour comes first, then the feed's
    hourly mean (``station, hour_utc, mean_kelvin``).  Up to ``longest_gap``
    missing hours in a row lie on the straight line between their neighbours;
    longer gaps stay open.
    """
    from_files = hourly_from_files(temperatures)
    known = from_files.join(feed_hours.select("station", "hour_utc", "mean_kelvin"), ["station", "hour_utc"], "full_outer").select(
        "station",
        "hour_utc",
        F.coalesce("kelvin", "mean_kelvin").alias("kelvin"),
        F.when(F.col("kelvin").isNotNull(), "file").otherwise("feed").alias("source"),
    )
    series = Window.partitionBy("station").orderBy("hour_utc")
    ahead = known.withColumn("next_kelvin", F.lead("kelvin").over(series)).withColumn(
        "step", _hours_between(F.col("hour_utc"), F.lead("hour_utc").over(series))
    )
    # each known hour brings the missing ones up to the next known hour along
    last = F.when(F.col("step").between(2, longest_gap + 1), F.col("step") - 1).otherwise(0)
    filled = ahead.withColumn("k", F.explode(F.sequence(F.lit(0), last)))
    line = F.col("kelvin") + (F.col("next_kelvin") - F.col("kelvin")) * F.col("k") / F.col("step")
    return filled.select(
        "station",
        F.timestamp_add("HOUR", F.col("k"), F.col("hour_utc")).alias("hour_utc"),
        F.when(F.col("k") == 0, F.col("kelvin")).otherwise(line).alias("kelvin"),
        F.when(F.col("k") == 0, F.col("source")).otherwise("interpolated").alias("source"),
    )
