"""Live feed: single readings sent by stations, with repeats, late rows and
corrections.

The key of an observation is ``(station, observed_at, kind)``.  The current
value of an observation is the row received last; among rows received at the
same instant the largest value wins (NULL lowest).  That rule is an
associative max over ``(received_at, value)``, so it is computed with a
map-side-combined aggregation and gives the same answer in batch and in
streaming, whatever the order or grouping of arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.text import parse_decimal
from nimbus.functions.time import utc_hour
from nimbus.operators.wide import KELVIN_MAX, KELVIN_MIN

OBSERVATION_KEY = ["station", "observed_at", "kind"]
FEED_COLUMNS = ["station", "observed_at", "kind", "value", "received_at"]


def latest_version() -> Column:
    """Aggregate picking the winning ``(received_at, value)`` of a key."""
    return F.max(F.struct("received_at", "value"))


def latest_readings(feed: DataFrame) -> DataFrame:
    """Current value of every observation: corrections applied, repeats collapsed."""
    return (
        feed.groupBy(*OBSERVATION_KEY)
        .agg(latest_version().alias("v"))
        .select(*OBSERVATION_KEY, F.col("v.value").alias("value"), F.col("v.received_at").alias("received_at"))
    )


def exact_repeats(feed: DataFrame) -> DataFrame:
    """Rows delivered two or more times with identical content, with ``copies``."""
    return (
        feed.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def corrections(feed: DataFrame) -> DataFrame:
    """Observations with two or more distinct values (NULL counts as one).

    Two aggregations: distinct values per key (with their first arrival),
    then per key the number of values, the first value and the final one.
    """
    per_value = feed.groupBy(*OBSERVATION_KEY, "value").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return (
        per_value.groupBy(*OBSERVATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct("first_at", "value")).alias("first"),
            F.max(F.struct("last_at", "value")).alias("final"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            *OBSERVATION_KEY,
            F.col("first.value").alias("first_value"),
            F.col("final.value").alias("final_value"),
            "versions",
        )
    )


def delay_seconds(feed: DataFrame) -> Column:
    """``received_at - observed_at`` in seconds, microsecond precision."""
    return (F.unix_micros("received_at") - F.unix_micros("observed_at")) / F.lit(1_000_000.0)


def late_arrivals(feed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per station: rows, rows later than ``late_after_seconds``, worst delay."""
    d = delay_seconds(feed)
    return feed.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d > late_after_seconds, F.lit(1))).alias("late_rows"),
        F.max(d).alias("max_delay_seconds"),
    )


def valid_temperatures(latest: DataFrame, lo: float = KELVIN_MIN, hi: float = KELVIN_MAX) -> DataFrame:
    """Current temperature observations that are decimal numbers in range."""
    return (
        latest.filter(F.col("kind") == "temperature")
        .withColumn("kelvin", parse_decimal("value"))
        .filter(F.col("kelvin").between(lo, hi))
    )


def hourly_temperatures(latest: DataFrame) -> DataFrame:
    """``station, hour_utc, n, mean_kelvin`` from current temperature values."""
    return (
        valid_temperatures(latest)
        .withColumn("hour_utc", utc_hour("observed_at"))
        .groupBy("station", "hour_utc")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("kelvin").alias("mean_kelvin"))
    )


def approx_hours_per_station(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``station, rows, hours``: exact rows, approximate distinct UTC hours.

    HyperLogLog++ sketches merge map-side; ``rsd=0.005`` keeps the error
    well inside 2% while each sketch stays a few kilobytes.
    """
    hour = utc_hour("observed_at")
    return feed.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(hour, rsd).alias("hours"),
    )


def station_gaps(feed: DataFrame) -> DataFrame:
    """``station, gap_start, gap_end, missing_hours``: hours without any row.

    Between a station's first and last observed UTC hour, every run of
    consecutive hours without a feed row (any kind, any value) is a gap;
    ``gap_start`` and ``gap_end`` are its first and last missing hour.  The
    rows are first reduced to distinct station-hours (combined map-side), so
    the window per station holds at most one row per hour of the station's
    history, however many rows a busy station sends.
    """
    # whole hours since the epoch: integer arithmetic, no time zone involved
    hours = feed.select(
        "station", F.floor(F.unix_micros("observed_at") / F.lit(3_600_000_000)).alias("h")
    ).distinct()
    order = Window.partitionBy("station").orderBy("h")
    stepped = hours.withColumn("prev", F.lag("h").over(order)).filter(F.col("prev").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    gap_hours = F.col("h") - F.col("prev") - 1
    return stepped.filter(gap_hours >= 1).select(
        "station",
        F.timestamp_add("HOUR", F.col("prev") + 1, epoch).alias("gap_start"),
        F.timestamp_add("HOUR", F.col("h") - 1, epoch).alias("gap_end"),
        gap_hours.cast("bigint").alias("missing_hours"),
    )


def condition_at_temperature(latest: DataFrame) -> DataFrame:
    """Each valid temperature with the description that held at that moment.

    ``latest`` are current readings (:func:`latest_readings`).  The description
    is the station's last one that is not empty, observed no later; both it and
    ``age_seconds`` are NULL where there is none.  Returns ``station,
    observed_at, kelvin, description, age_seconds``.

    Readings are compared within a station's day; the last description of the
    days before comes from a table of one row per station and day.  So a busy
    station is spread over as many tasks as it has days.
    """
    day = F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000))
    words = F.when((F.col("kind") == "description") & (F.col("value") != ""), F.struct("observed_at", "value"))
    rows = latest.filter(F.col("kind").isin("temperature", "description")).select("station", "kind", "observed_at", "value", day.alias("day"), words.alias("said"))
    days = rows.groupBy("station", "day").agg(F.max("said").alias("last"))
    earlier = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("station", "day", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("station", "day").orderBy("observed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    heard = rows.withColumn("held", F.max("said").over(so_far))
    paired = valid_temperatures(heard).join(carried, ["station", "day"]).withColumn("held", F.coalesce("held", "carried"))
    age = (F.unix_micros("observed_at") - F.unix_micros("held.observed_at")) / F.lit(1_000_000)
    return paired.select("station", "observed_at", "kelvin", F.col("held.value").alias("description"), age.alias("age_seconds"))
