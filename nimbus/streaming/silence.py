"""Alerts for stations from which the live feed hears nothing.

Any row of a station is a sign of life at the time it was received.  What the
stream remembers of a station are its *runs*: first and last sign of a stretch
without an outage.  Runs of different batches merge where no outage lies between
them, whatever their order, so late and repeated rows and repeated batches lead
to the same runs, and a station costs one row per outage, not per reading.

After every batch the outages that follow from all runs are compared with the
alerts raised so far, and only differences are written: new alerts, those whose
station is back, and withdrawals of alerts that later rows disprove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbus.runtime import fresh_name
from nimbus.streaming.feed import _append_version, _latest_version, _moved, _read_results, _run, _table

_RUN_SCHEMA = "station string, first bigint, last bigint"
_ALERT_KEY = ["station", "silent_since"]
_ALERT_SCHEMA = "station string, silent_since bigint, resumed_at bigint, stands boolean, batch_id bigint"


def signs_of_life(feed: DataFrame, silence: int) -> DataFrame:
    """First and last sign (microseconds) of each station in every period of length ``silence``.

    No outage fits into a period, so these two rows tell all; they are combined
    before the shuffle, also for a very busy station.  Rows without a station
    or a time of receipt are no sign.
    """
    at = F.unix_micros("received_at")
    known = feed.filter(F.col("station").isNotNull() & F.col("received_at").isNotNull()).select("station", at.alias("at"))
    return known.groupBy("station", F.floor(F.col("at") / silence).alias("period")).agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("period")


def merged_runs(runs: DataFrame, silence: int) -> DataFrame:
    """Join the runs (station, first, last) of each station that no outage separates."""
    earlier = Window.partitionBy("station").orderBy("first", "last")
    heard = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("begins", F.coalesce((F.col("first") - heard > silence).cast("int"), F.lit(0)))
    numbered = begins.withColumn("run", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("station", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def outages(runs: DataFrame, silence: int, now: int) -> DataFrame:
    """``station, silent_since, resumed_at`` between merged runs; after the last one where ``now`` is too long ago."""
    resumed = F.lead("first").over(Window.partitionBy("station").orderBy("first"))
    gaps = runs.select("station", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return gaps.filter(F.col("resumed_at").isNotNull() | (F.lit(now) - F.col("silent_since") > silence))


def silent_stations_stream(source: DataFrame, state: str, silence_seconds: float = 7200, every: str | None = None) -> StreamingQuery | None:
    """Raise an alert for each station that is silent for longer than ``silence_seconds``.

    The present is the latest time of receipt in the whole feed.  ``every``
    keeps the stream running on that trigger.  One ``state`` serves one length
    of silence.
    """
    silence = round(silence_seconds * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _table(spark, state, "runs")
        merged_runs(signs_of_life(batch, silence), silence).write.mode("append").parquet(log)
        runs = merged_runs(_read_results(spark, log, _RUN_SCHEMA), silence).checkpoint()
        now = runs.agg(F.max("last")).first()[0]
        if now is None:
            return
        alerts = _table(spark, state, "alerts")
        raised = _latest_version(_read_results(spark, alerts, _ALERT_SCHEMA), _ALERT_KEY).filter("stands")
        found = outages(runs, silence, now).withColumn("found", F.lit(True))
        both = found.join(raised.withColumnRenamed("resumed_at", "known_resumed"), _ALERT_KEY, "full_outer")
        same = F.col("found").isNotNull() & F.col("stands").isNotNull() & F.col("resumed_at").eqNullSafe(F.col("known_resumed"))
        changed = both.filter(~same).select(*_ALERT_KEY, "resumed_at", F.col("found").isNotNull().alias("stands")).checkpoint()
        if not changed.isEmpty():
            _append_version(changed, batch_id, alerts)

    return _run(source, state, handle, every)


def silent_stations_view(spark: SparkSession, state: str) -> DataFrame:
    """The alerts that stand: ``station, silent_since, resumed_at`` (null while the station is silent)."""
    alerts = _latest_version(_read_results(spark, _table(spark, state, "alerts"), _ALERT_SCHEMA), _ALERT_KEY)
    times = [F.timestamp_micros(c).alias(c) for c in ("silent_since", "resumed_at")]
    return alerts.filter("stands").select("station", *times)


def compact_runs(spark: SparkSession, state: str, silence_seconds: float = 7200) -> None:
    """Write the remembered runs anew, merged, while no stream uses ``state``."""
    folder = fresh_name("runs")
    runs = _read_results(spark, _table(spark, state, "runs"), _RUN_SCHEMA)
    merged_runs(runs, round(silence_seconds * 1_000_000)).write.parquet(f"{state}/{folder}")
    _moved(spark, state, "runs", folder)
