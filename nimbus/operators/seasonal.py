"""Seasonal contrast: summer minus winter mean afternoon temperature.

The pipeline is one scan of the readings: filters on local calendar fields,
a single conditional aggregation for both seasons per station-year (combined
map-side), a window ranking per country and year on the small station-year
table, and a pivot of the two years' ranks instead of a self-join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.wide import KELVIN_MAX, KELVIN_MIN
from nimbus.runtime import checkpoint_root

# Defaults of the seasonal ranking.
SUMMER = (6, 7, 8, 9)
WINTER = (1, 2, 3, 4)
HOURS = (12, 15)
YEAR = 2017
TOP_K = 3

# Holds every digit of a reading; sums of it have ten digits more.
EXACT_KELVIN = "decimal(22,14)"


def exact_mean(total: str, n: str) -> Column:
    """Mean from a decimal sum and a count; NULL for a count of 0."""
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def _months(values: Iterable[int], name: str) -> list[int]:
    out = sorted(set(int(m) for m in values))
    if not out or any(m < 1 or m > 12 for m in out):
        raise ValueError(f"{name} must be a non-empty set of months 1..12")
    return out


def season_of(month: Column, summer: Iterable[int] = SUMMER, winter: Iterable[int] = WINTER) -> Column:
    """'summer', 'winter' or NULL for a month number."""
    return (
        F.when(month.isin(list(summer)), F.lit("summer"))
        .when(month.isin(list(winter)), F.lit("winter"))
    )


def afternoon_readings(
    localized: DataFrame,
    years: Iterable[int] = (2016, 2017),
    summer: Iterable[int] = SUMMER,
    winter: Iterable[int] = WINTER,
    hours: tuple[int, int] = HOURS,
    valid: tuple[float, float] = (KELVIN_MIN, KELVIN_MAX),
) -> DataFrame:
    """Kept readings with a ``season`` column.

    Local year in ``years``, local hour in ``hours`` (inclusive), kelvin in
    ``valid`` (inclusive; NaN never passes) and month in one of the seasons.
    With ``ts_utc``, lines outside these years and months by UTC, with 14 hours
    to spare for the zones, are dropped before their cells are split.
    """
    s = _months(summer, "summer")
    w = _months(winter, "winter")
    if set(s) & set(w):
        raise ValueError("summer and winter months must not overlap")
    lo, hi = hours
    years = [int(y) for y in years]
    if "ts_utc" in localized.columns:
        # no zone is more than 14 hours from UTC, so the local month is one of these two
        ends = [F.timestamp_add("HOUR", F.lit(h), F.col("ts_utc")) for h in (-14, 14)]
        near = lambda part, values: part(ends[0]).isin(values) | part(ends[1]).isin(values)
        localized = localized.filter(near(F.year, years) & near(F.month, s + w))
    return (
        localized.filter(F.col("kelvin").between(valid[0], valid[1]))
        .filter(F.col("year").isin(years))
        .filter(F.col("hour").between(lo, hi))
        .filter(F.col("month").isin(s + w))
        .withColumn("season", season_of(F.col("month"), s, w))
    )


def seasonal_means(kept: DataFrame) -> DataFrame:
    """Per station and year: both seasons' means and counts, and the difference.

    One pass with conditional aggregates; means pool all readings.  ``diff``
    is NULL when a season has no reading.  Readings are added as decimals, so
    equal readings give equal means in whatever order they come.
    """
    k = F.col("kelvin").cast(EXACT_KELVIN)
    summer = F.col("season") == "summer"
    winter = F.col("season") == "winter"
    return (
        kept.groupBy("station", "year")
        .agg(
            F.sum(F.when(summer, k)).alias("summer_sum"),
            F.count(F.when(summer, k)).alias("summer_n"),
            F.sum(F.when(winter, k)).alias("winter_sum"),
            F.count(F.when(winter, k)).alias("winter_n"),
        )
        .withColumn("summer_mean", exact_mean("summer_sum", "summer_n"))
        .withColumn("winter_mean", exact_mean("winter_sum", "winter_n"))
        .withColumn("diff", F.col("summer_mean") - F.col("winter_mean"))
        .select("station", "year", "summer_mean", "summer_n", "winter_mean", "winter_n", "diff")
    )


def rank_in_country(means: DataFrame, countries: DataFrame, nan_first: bool = False) -> DataFrame:
    """``country, year, rank, station, diff`` for every ranked station-year.

    A station-year is ranked when its country is known and ``diff`` is not
    NULL.  With ``nan_first``, a station-year with readings in only one
    season is ranked with ``diff = NaN``, which orders above every number.
    Ranks are 1, 2, 3, ... by ``diff`` descending, ties by station.
    """
    m = means.join(countries.select("station", "country"), "station").filter(
        F.col("country").isNotNull()
    )
    if nan_first:
        one_season = (F.col("summer_n") > 0) != (F.col("winter_n") > 0)
        m = m.withColumn("diff", F.when(one_season, F.lit(float("nan"))).otherwise(F.col("diff")))
    m = m.filter(F.col("diff").isNotNull())
    order = Window.partitionBy("country", "year").orderBy(F.col("diff").desc(), F.col("station").asc())
    return m.select(
        "country",
        "year",
        F.row_number().over(order).cast("int").alias("rank"),
        "station",
        "diff",
    )


def with_previous_rank(ranked: DataFrame, year: int, previous_year: int) -> DataFrame:
    """``country, station, rank, diff, prev_rank, prev_diff`` for ``year``.

    One aggregation pivots the two years side by side (no self-join of the
    ranking); stations ranked only in the previous year give no row.
    """
    y = F.col("year")
    return (
        ranked.filter(y.isin(year, previous_year))
        .groupBy("country", "station")
        .agg(
            F.max(F.when(y == year, F.col("rank"))).alias("rank"),
            F.max(F.when(y == year, F.col("diff"))).alias("diff"),
            F.max(F.when(y == previous_year, F.col("rank"))).alias("prev_rank"),
            F.max(F.when(y == previous_year, F.col("diff"))).alias("prev_diff"),
        )
        .filter(F.col("rank").isNotNull())
    )


def top_k_with_previous(ranked: DataFrame, year: int = YEAR, previous_year: int | None = None, k: int = TOP_K) -> DataFrame:
    """``country, rank, station, diff, prev_rank`` for ranks 1..k of ``year``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    prev = year - 1 if previous_year is None else previous_year
    return (
        with_previous_rank(ranked, year, prev)
        .filter(F.col("rank") <= k)
        .select("country", "rank", "station", "diff", "prev_rank")
    )


def contrast_order(means: DataFrame) -> DataFrame:
    """``pos, station, year, diff``: one global order by diff descending.

    Positions come from a range-partitioned sort plus per-partition counts
    (the same technique as ``zipWithIndex``), so no single task sorts
    everything.
    """
    ordered = means.filter(F.col("diff").isNotNull()).select("station", "year", "diff")
    keys = [F.col("diff").desc(), F.col("station").asc(), F.col("year").asc()]
    return global_position(ordered, keys, "pos").select("pos", "station", "year", "diff")


def global_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """1-based position of every row in a total order, computed distributedly.

    Rows are range-partitioned and sorted within partitions; each partition's
    row count is turned into an offset over the small table of partitions.
    The tagged rows are checkpointed so that counts and rows come from the
    same partitioning.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first") + 1)
        .drop("_part", "_row", "_n", "_first", "_offset")
    )


def approx_medians(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``station, year, season, n, median_kelvin`` with a bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    partial sketches are combined map-side; with ``accuracy=10000`` the rank
    error is at most n/10000.
    """
    return kept.groupBy("station", "year", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("kelvin", 0.5, accuracy).alias("median_kelvin"),
    )
