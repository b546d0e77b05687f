"""Streaming maintenance of feed tables and the views derived from them.

The feed is read with Structured Streaming; progress (which input files are
done) lives in the query's checkpoint, so a stopped query resumes where it
left off.  Every micro-batch goes through ``foreachBatch`` in two steps:

1. **Upsert into the keyed feed table.**  The batch is reduced to one
   winner per observation ``(station, observed_at, kind)`` and appended to
   the feed table, partitioned by the UTC date (or, for small feeds, the
   UTC month) of the observation.  The current value of a key is the maximum ``(received_at, value)`` over all
   its stored rows, so the table is merged on read: re-running a batch after
   a failure only appends rows that change nothing, and batch boundaries or
   arrival order never change the answer.  Late rows of any delay are kept.

2. **Refresh the derived view for what the batch touched.**  Only the days
   (or hours) around received rows are recomputed, for the stations of the
   batch alone, from the feed table's partitions around them, and appended with the batch id.  A view row's
   current version is the one of the largest batch id; a replayed batch
   writes the same values again.

A run first compares the station zones with those of the last run: the days
of every station that gained, changed or lost its zone are recomputed from
the whole feed table, and outrank all rows written before.

No state store and no watermark are needed, because the feed table itself
holds the state; each refresh reads the partitions around the touched dates, not the table.
:func:`compact` writes the tables anew with their current rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from nimbus.functions.text import parse_decimal
from nimbus.functions.time import utc_hour, utc_wall_clock
from nimbus.operators import feed as fd
from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.localize import localize
from nimbus.operators.seasonal import EXACT_KELVIN, exact_mean
from nimbus.operators.wide import KELVIN_MAX, KELVIN_MIN
from nimbus.runtime import checkpoint_root, fresh_name
from nimbus.sources.tables import TABLE_SCHEMAS

FEED_SCHEMA = TABLE_SCHEMAS["station_feed"]
_LOG_SCHEMA = FEED_SCHEMA + ", obs_date date, obs_month date"
CLEAR_SKY = "sky is clear"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over feed Parquet files at ``path`` (folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(
    source: DataFrame, state: str, handler: Callable[[DataFrame, int], None], every: str | None = None
) -> StreamingQuery | None:
    """Run a stream into ``handler``.

    Without ``every`` the stream processes what is available now and
    returns when done (a catch-up run); with ``every`` (for example
    ``"1 minute"``) it keeps running on that trigger and the query is
    returned.  Progress lives in ``state/checkpoint`` either way.
    """
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state}/checkpoint")
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


# Partition column of the feed table: "obs_date" makes each refresh read only
# the touched days; "obs_month" keeps few files for small feeds.  Readers
# prune on both, so either layout reads.
PARTITIONS = ("obs_date", "obs_month")

_COMPACTED_SCHEMA = "name string, number bigint, folder string"


def _table(spark: SparkSession, state: str, name: str) -> str:
    """The folder that holds table ``name``: that of its last compaction, if any."""
    done = _read_results(spark, f"{state}/compactions", _COMPACTED_SCHEMA).filter(F.col("name") == name)
    last = done.orderBy(F.col("number").desc(), "folder").first()
    return f"{state}/{last['folder'] if last else name}"


def _moved(spark: SparkSession, state: str, name: str, folder: str) -> None:
    """Let later readers find table ``name`` in ``folder``."""
    number = _read_results(spark, f"{state}/compactions", _COMPACTED_SCHEMA).count() + 1
    log = spark.createDataFrame([(name, number, folder)], _COMPACTED_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{state}/compactions")


def _write_winners(winners: DataFrame, log_dir: str, partition_by: str) -> None:
    """Append with few files per partition; a busy date is split."""
    winners.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(log_dir)


def _append_winners(batch: DataFrame, log_dir: str, partition_by: str) -> tuple[list[dt.date], DataFrame]:
    """Upsert step; returns the UTC dates (bounded by the calendar) and the stations the batch touched."""
    if partition_by not in PARTITIONS:
        raise ValueError(f"partition_by must be one of {PARTITIONS}")
    winners = _dated(fd.latest_readings(batch)).checkpoint(eager=True)
    _write_winners(winners, log_dir, partition_by)
    dates = sorted(r["obs_date"] for r in winners.select("obs_date").distinct().collect())
    return dates, winners.select("station").distinct()


def _dated(feed: DataFrame) -> DataFrame:
    return feed.withColumn("obs_date", F.to_date(utc_wall_clock("observed_at"))).withColumn(
        "obs_month", F.trunc("obs_date", "month")
    )


def _log_rows(spark: SparkSession, log_dir: str, dates: set[dt.date] | None = None) -> DataFrame:
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)
    if dates is not None:
        months = sorted({d.replace(day=1) for d in dates})
        log = log.filter(F.col("obs_month").isin(months)).filter(F.col("obs_date").isin(sorted(dates)))
    return log


def current_feed(
    spark: SparkSession, log_dir: str, dates: set[dt.date] | None = None, stations: DataFrame | None = None
) -> DataFrame:
    """The keyed feed table: current value per observation, of some dates and stations if given."""
    rows = _log_rows(spark, log_dir, dates).drop("obs_date", "obs_month")
    if stations is not None:
        rows = rows.join(broadcast_if_small(stations), "station", "left_semi")
    return fd.latest_readings(rows)


def _around(days: list[dt.date], margin: int) -> set[dt.date]:
    return {d + dt.timedelta(days=k) for d in days for k in range(-margin, margin + 1)}


def _latest_version(results: DataFrame, key: list[str]) -> DataFrame:
    """The row of the largest batch id for each key."""
    values = [c for c in results.columns if c not in key and c != "batch_id"]
    return results.groupBy(*key).agg(F.max(F.struct("batch_id", *values)).alias("v")).select(*key, *[f"v.{c}" for c in values], "v.batch_id")


def _read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Rows written after a change of zones outrank all earlier batches.
_ZONE_VERSION = 1 << 40


def _follow_zones(
    zones: DataFrame, state: str, table: str, schema: str, summarise: Callable[[DataFrame], DataFrame]
) -> int:
    """Recompute the days of stations whose zone changed since the last run.

    ``summarise`` turns localized readings into rows of ``table``.  Days that
    no longer hold any reading get a row of zero counts.  The zones used are
    stored last, so a stopped run repeats the comparison.  Returns the first
    batch number of the current zones.
    """
    spark = zones.sparkSession
    checkpoint_root(spark)
    used = _read_results(spark, f"{state}/zones", "station string, old_tz string, version bigint")
    last = used.agg(F.max("version")).first()[0]
    old = used.filter(F.col("version") == F.lit(last)).drop("version")
    both = zones.select("station", "tz").join(old, "station", "full_outer").checkpoint(eager=True)
    changed = both.filter(~F.col("tz").eqNullSafe(F.col("old_tz"))).select("station", "tz")
    if changed.isEmpty():
        return (last or 0) * _ZONE_VERSION
    version = (last or 0) + 1
    feed = current_feed(spark, _table(spark, state, "feed"))
    fresh = summarise(_localized_feed(feed, changed.filter(F.col("tz").isNotNull())))
    former = _read_results(spark, _table(spark, state, table), schema).join(changed, "station", "left_semi")
    days = former.select(*_DAY_KEY).distinct().join(fresh, _DAY_KEY, "full_outer")
    counts = [c for c, kind in fresh.dtypes if kind == "bigint"]
    _append_version(days.fillna(0, counts), version * _ZONE_VERSION, _table(spark, state, table))
    both.select("station", F.col("tz").alias("old_tz"), F.lit(version).cast("bigint").alias("version")).coalesce(
        1
    ).write.mode("append").parquet(f"{state}/zones")
    return version * _ZONE_VERSION


def _append_version(rows: DataFrame, number: int, path: str) -> None:
    rows.withColumn("batch_id", F.lit(number).cast("bigint")).write.mode("append").parquet(path)


def _localized_feed(current: DataFrame, zones: DataFrame) -> DataFrame:
    return localize(current.withColumn("ts_utc", utc_wall_clock("observed_at")), zones)


# ------------------------------------------------------------- upsert


def upsert_stream(
    source: DataFrame, state: str, every: str | None = None, partition_by: str = "obs_date"
) -> StreamingQuery | None:
    """Merge every arriving batch into the keyed feed table under ``state``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_winners(batch, _table(batch.sparkSession, state, "feed"), partition_by)

    return _run(source, state, handle, every)


def upserted_feed(spark: SparkSession, state: str) -> DataFrame:
    """The keyed table of current observation values."""
    return current_feed(spark, _table(spark, state, "feed"))


# ----------------------------------------------------- clear hours per day

_DAY_KEY = ["station", "year", "month", "day"]
_DAYS_SCHEMA = "station string, year int, month int, day int, clear_hours bigint, batch_id bigint"


def clear_hours_stream(
    source: DataFrame,
    zones: DataFrame,
    state: str,
    condition: str = CLEAR_SKY,
    every: str | None = None,
    partition_by: str = "obs_date",
) -> StreamingQuery | None:
    """Keep clear-reading counts per station and local day up to date.

    A local date spans UTC instants of the day before to the day after, so
    the refresh reads the feed partitions two days around every touched date
    and keeps the local days one day around them, which it sees completely.
    """

    def count(local: DataFrame) -> DataFrame:
        return local.groupBy(*_DAY_KEY).agg(
            F.count(F.when(F.col("value") == condition, F.lit(1))).alias("clear_hours")
        )

    first = _follow_zones(zones, state, "days", _DAYS_SCHEMA, count)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log_dir = _table(spark, state, "feed")
        touched, stations = _append_winners(batch.filter(F.col("kind") == "description"), log_dir, partition_by)
        if not touched:
            return
        local_days = _around(touched, 1)
        current = current_feed(spark, log_dir, _around(touched, 2), stations)
        local = _localized_feed(current, zones).filter(F.to_date("ts_local").isin(sorted(local_days)))
        _append_version(count(local), first + batch_id, _table(spark, state, "days"))

    return _run(source, state, handle, every)


def clear_hours_view(spark: SparkSession, state: str, min_hours: int = 18) -> DataFrame:
    """Current ``station, year, month, day, clear_hours`` with at least ``min_hours``."""
    days = _latest_version(_read_results(spark, _table(spark, state, "days"), _DAYS_SCHEMA), _DAY_KEY).drop("batch_id")
    return days.filter(F.col("clear_hours") >= min_hours)


# ---------------------------------------------- on-time hourly temperatures

_HOUR_KEY = ["station", "hour_utc"]
_HOUR_SCHEMA = "station string, hour_utc timestamp_ntz, n bigint, mean_kelvin double, batch_id bigint"


def on_time_hourly_stream(
    source: DataFrame,
    state: str,
    max_delay_seconds: float = 7200.0,
    every: str | None = None,
    partition_by: str = "obs_date",
) -> StreamingQuery | None:
    """Hourly mean temperatures from rows received at most two hours late.

    Late rows are dropped before anything else, so they never act as
    corrections either.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        on_time = batch.filter(F.col("kind") == "temperature").filter(
            fd.delay_seconds(batch) <= max_delay_seconds
        )
        log_dir = _table(spark, state, "feed")
        touched, stations = _append_winners(on_time, log_dir, partition_by)
        if not touched:
            return
        current = current_feed(spark, log_dir, set(touched), stations)
        # hours without a valid value any more get a row as well: it replaces the former one
        hours = current.select("station", utc_hour("observed_at").alias("hour_utc")).distinct()
        hourly = hours.join(fd.hourly_temperatures(current), ["station", "hour_utc"], "left").fillna(0, ["n"])
        _append_version(hourly, batch_id, _table(spark, state, "hours"))

    return _run(source, state, handle, every)


def on_time_hourly_view(spark: SparkSession, state: str) -> DataFrame:
    """Current ``station, hour_utc, n, mean_kelvin``."""
    hours = _latest_version(_read_results(spark, _table(spark, state, "hours"), _HOUR_SCHEMA), _HOUR_KEY)
    return hours.filter(F.col("n") > 0).drop("batch_id")


# ------------------------------------------------- seasonal partial sums

_PARTIAL_SCHEMA = (
    "station string, year int, month int, day int, summer_sum decimal(32,14), summer_n bigint, "
    "winter_sum decimal(32,14), winter_n bigint, batch_id bigint"
)
_PARTIALS = ["summer_sum", "summer_n", "winter_sum", "winter_n"]


def seasonal_partials_stream(
    source: DataFrame,
    zones: DataFrame,
    state: str,
    summer: tuple[int, ...] = (6, 7, 8, 9),
    winter: tuple[int, ...] = (1, 2, 3, 4),
    hours: tuple[int, int] = (12, 15),
    valid: tuple[float, float] = (KELVIN_MIN, KELVIN_MAX),
    every: str | None = None,
    partition_by: str = "obs_date",
) -> StreamingQuery | None:
    """Per station and local day: sums and counts of kept afternoon kelvin.

    Daily partial sums add up to the pooled seasonal means, so the ranking is
    a small aggregation over this table.
    """

    def sums(local: DataFrame) -> DataFrame:
        kelvin = parse_decimal("value")
        k = F.when(kelvin.between(*valid), kelvin).cast(EXACT_KELVIN)
        afternoon = F.col("hour").between(hours[0], hours[1])
        is_summer = afternoon & F.col("month").isin(list(summer))
        is_winter = afternoon & F.col("month").isin(list(winter))
        return local.groupBy(*_DAY_KEY).agg(
            F.sum(F.when(is_summer, k)).alias("summer_sum"),
            F.count(F.when(is_summer, k)).alias("summer_n"),
            F.sum(F.when(is_winter, k)).alias("winter_sum"),
            F.count(F.when(is_winter, k)).alias("winter_n"),
        )

    first = _follow_zones(zones, state, "partials", _PARTIAL_SCHEMA, sums)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        temps = batch.filter(F.col("kind") == "temperature")
        log_dir = _table(spark, state, "feed")
        touched, stations = _append_winners(temps, log_dir, partition_by)
        if not touched:
            return
        local_days = _around(touched, 1)
        current = current_feed(spark, log_dir, _around(touched, 2), stations)
        # values that are not valid (any more) count for nothing, but their days get a new row
        local = _localized_feed(current, zones).filter(F.to_date("ts_local").isin(sorted(local_days)))
        _append_version(sums(local), first + batch_id, _table(spark, state, "partials"))

    return _run(source, state, handle, every)


def seasonal_means_view(spark: SparkSession, state: str) -> DataFrame:
    """``station, year, summer_mean, summer_n, winter_mean, winter_n, diff``."""
    days = _latest_version(_read_results(spark, _table(spark, state, "partials"), _PARTIAL_SCHEMA), _DAY_KEY)
    sums = days.groupBy("station", "year").agg(
        *[F.sum(c).alias(c) for c in _PARTIALS]
    ).filter((F.col("summer_n") + F.col("winter_n")) > 0)
    summer_mean, winter_mean = exact_mean("summer_sum", "summer_n"), exact_mean("winter_sum", "winter_n")
    return sums.select(
        "station",
        "year",
        summer_mean.alias("summer_mean"),
        "summer_n",
        winter_mean.alias("winter_mean"),
        "winter_n",
        (summer_mean - winter_mean).alias("diff"),
    )


# ----------------------------------------------------------- compaction


def compact(spark: SparkSession, state: str, partition_by: str = "obs_date") -> None:
    """Write the tables under ``state`` anew, with their current rows in few files.

    To be run while no stream uses ``state``.  Each table moves to a new
    folder once that is complete; the former folder stays, for a lifecycle
    rule to remove.  ``partition_by`` is that of the later runs.
    """
    views = {"days": (_DAYS_SCHEMA, _DAY_KEY), "hours": (_HOUR_SCHEMA, _HOUR_KEY), "partials": (_PARTIAL_SCHEMA, _DAY_KEY)}
    for name in ("feed", *views):
        folder = fresh_name(name)
        if name == "feed":
            rows = current_feed(spark, _table(spark, state, name))
        else:
            schema, key = views[name]
            rows = _latest_version(_read_results(spark, _table(spark, state, name), schema), key)
        if rows.isEmpty():
            continue
        if name == "feed":
            _write_winners(_dated(rows), f"{state}/{folder}", partition_by)
        else:
            rows.write.parquet(f"{state}/{folder}")
        _moved(spark, state, name, folder)
