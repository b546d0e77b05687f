"""Persistent conditions: a condition that holds for enough hours on enough
days in every month of a chosen set.

Every step is a ``groupBy`` with partial (map-side) aggregation, so a station
holding a large share of the readings is combined before the shuffle and
each later step works on far smaller data (days, then months, then years).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Defaults: the condition text and thresholds of the clear-sky question.
CLEAR_SKY = "sky is clear"
MIN_HOURS = 18
MIN_DAYS = 15
SPRING_MONTHS = (3, 4, 5)

DAY_KEY = ["station", "year", "month", "day"]
MONTH_KEY = ["station", "year", "month"]


def condition_hours_per_day(localized: DataFrame, condition: str = CLEAR_SKY) -> DataFrame:
    """``station, year, month, day, hours``: readings equal to ``condition``.

    Every row counts, repeats included; the comparison is exact.
    """
    return (
        localized.filter(F.col("value") == condition)
        .groupBy(*DAY_KEY)
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def qualifying_days(localized: DataFrame, condition: str = CLEAR_SKY, min_hours: int = MIN_HOURS) -> DataFrame:
    """Days with at least ``min_hours`` matching readings (absolute threshold)."""
    return condition_hours_per_day(localized, condition).filter(F.col("hours") >= min_hours)


def qualifying_months(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """``station, year, month, days`` with at least ``min_days`` qualifying days."""
    return (
        days.groupBy(*MONTH_KEY)
        .agg(F.count(F.lit(1)).alias("days"))
        .filter(F.col("days") >= min_days)
    )


def covers_all_months(months: DataFrame, required: Iterable[int]) -> DataFrame:
    """``station, year`` whose qualifying months include every required month.

    Relational division: after keeping only required months, a station-year
    qualifies when it has as many months as are required (each month occurs
    once per station-year in ``months``).
    """
    req = sorted(set(int(m) for m in required))
    return (
        months.filter(F.col("month").isin(req))
        .groupBy("station", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == len(req))
        .select("station", "year")
    )


def stations_per_year(station_years: DataFrame) -> DataFrame:
    """``year, stations``: sorted distinct station list per year, by year.

    One row per year: the list holds qualifying stations only, and the sort
    runs on the (tiny) per-year result.
    """
    return (
        station_years.groupBy("year")
        .agg(F.array_sort(F.collect_set("station")).alias("stations"))
        .orderBy("year")
    )


def persistent_condition(
    localized: DataFrame,
    condition: str = CLEAR_SKY,
    min_hours: int = MIN_HOURS,
    min_days: int = MIN_DAYS,
    months: Iterable[int] = SPRING_MONTHS,
) -> DataFrame:
    """Per year, the stations where ``condition`` persists in every month.

    A day counts with at least ``min_hours`` matching readings on that local
    date, a month with at least ``min_days`` such days, and a station-year
    when every month of ``months`` in that local year qualifies.
    """
    req = sorted(set(int(m) for m in months))
    if not req or any(m < 1 or m > 12 for m in req):
        raise ValueError("months must be a non-empty set of 1..12")
    if min_hours < 1 or min_days < 1:
        raise ValueError("min_hours and min_days must be at least 1")
    # the value test comes first: local time is only worked out for matches
    kept = localized.filter(F.col("value") == condition).filter(F.col("month").isin(req))
    days = qualifying_days(kept, condition, min_hours)
    station_years = covers_all_months(qualifying_months(days, min_days), req)
    return stations_per_year(station_years)


def monthly_condition_days(localized: DataFrame, condition: str = CLEAR_SKY, min_hours: int = MIN_HOURS) -> DataFrame:
    """Calendar of every station-month with readings.

    ``clear_days`` counts days with at least ``min_hours`` matching readings
    (0 when none), ``days_with_readings`` the local dates with any reading.
    One pass: per day, total and matching counts; per month, two counts.
    """
    per_day = localized.groupBy(*DAY_KEY).agg(
        F.count(F.when(F.col("value") == condition, F.lit(1))).alias("hours")
    )
    return per_day.groupBy(*MONTH_KEY).agg(
        F.count(F.when(F.col("hours") >= min_hours, F.lit(1))).alias("clear_days"),
        F.count(F.lit(1)).alias("days_with_readings"),
    )


def daily_reading_counts(localized: DataFrame, condition: str = CLEAR_SKY) -> DataFrame:
    """Per station and local date: readings, distinct UTC times, matching readings.

    Two plain aggregations instead of a distinct aggregate: first per UTC
    time, then per day, both combined map-side.
    """
    per_time = localized.groupBy(*DAY_KEY, "ts_utc").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value") == condition, F.lit(1))).alias("c"),
    )
    return per_time.groupBy(*DAY_KEY).agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("distinct_hours"),
        F.sum("c").alias("clear"),
    )


def longest_streaks(days: DataFrame) -> DataFrame:
    """``station, year, longest_streak, streak_start``: longest run of consecutive days.

    Gaps and islands: within a station-year, a day's date minus its row
    number is constant along a run of consecutive dates.  The window holds
    at most 366 days per station-year, whatever the number of readings.
    Ties between equally long runs go to the earliest.
    """
    dated = days.select("station", "year", F.make_date("year", "month", "day").alias("date")).distinct()
    order = Window.partitionBy("station", "year").orderBy("date")
    islands = dated.withColumn("island", F.date_sub("date", F.row_number().over(order).cast("int")))
    runs = islands.groupBy("station", "year", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start")
    )
    best = runs.groupBy("station", "year").agg(
        F.max(F.struct("length", F.date_diff(F.lit("9999-12-31").cast("date"), "start").alias("back"), "start")).alias("b")
    )
    return best.select(
        "station", "year", F.col("b.length").alias("longest_streak"), F.col("b.start").alias("streak_start")
    )
