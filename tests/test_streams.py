"""Streaming jobs equal batch computations over the whole feed, whatever
the batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nimbus.functions.time import utc_wall_clock
from nimbus.operators import feed as fd
from nimbus.operators import persistence as ps
from nimbus.operators import stations as st
from nimbus.operators.localize import localize
from nimbus.sources.tables import TABLE_SCHEMAS, read_table
from nimbus.streaming import feed as sf
from tests.compare import assert_same_rows


def _split_feed(spark, data_dir, out_dir, parts=4):
    """Write the feed as several files in arrival order, plus odd rows.

    The extra rows are made up for the test: a correction to NULL received
    much later, an exact repeat and a row of an unknown station.
    """
    feed = read_table(spark, data_dir, "station_feed")
    first = feed.orderBy("received_at").limit(1).collect()[0]
    late = dt.timedelta(days=30)
    extra = spark.createDataFrame(
        [
            (first["station"], first["observed_at"], first["kind"], None, first["received_at"] + late),
            (first["station"], first["observed_at"], first["kind"], first["value"], first["received_at"]),
            ("Nowhere Station", first["observed_at"], "description", "sky is clear", first["received_at"]),
        ],
        TABLE_SCHEMAS["station_feed"],
    )
    rows = feed.unionByName(extra)
    bounds = rows.select(F.percentile_approx(F.unix_micros("received_at"), [0.25, 0.5, 0.75])).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = rows
        if edges[i] is not None:
            part = part.filter(F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.unix_micros("received_at") <= edges[i + 1])
        path = os.path.join(out_dir, f"part-{i}")
        part.write.parquet(path)
        paths.append(path)
    return rows, paths


def _stream_in_two_runs(spark, paths, feed_dir, run):
    """Deliver the first half of the files, run, deliver the rest, run again."""
    os.makedirs(feed_dir)
    half = len(paths) // 2
    for i, p in enumerate(paths[:half]):
        os.symlink(p, os.path.join(feed_dir, f"d{i}"))
    run(sf.feed_stream(spark, os.path.join(feed_dir, "*"), max_files_per_trigger=1))
    for i, p in enumerate(paths[half:], start=half):
        os.symlink(p, os.path.join(feed_dir, f"d{i}"))
    run(sf.feed_stream(spark, os.path.join(feed_dir, "*"), max_files_per_trigger=1))


@pytest.fixture(scope="module")
def split_feed(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("feed"))
    rows, paths = _split_feed(spark, sf0001, base)
    return rows, paths


def _zones(spark, data_dir):
    coords = st.station_coordinates(read_table(spark, data_dir, "city_attributes"))
    return st.station_zones(coords, read_table(spark, data_dir, "zone_anchors")).select("station", "tz")


def test_upsert_equals_latest_readings(spark, split_feed, scratch):
    rows, paths = split_feed
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(spark, paths, os.path.join(scratch, "in"), lambda src: sf.upsert_stream(src, state))
    assert_same_rows(sf.upserted_feed(spark, state).collect(), fd.latest_readings(rows).collect())


@pytest.mark.parametrize("partition_by", ["obs_month", "obs_date"])
def test_clear_hours_per_day_matches_batch(spark, split_feed, sf0001, scratch, partition_by):
    rows, paths = split_feed
    zones = _zones(spark, sf0001)
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(
        spark, paths, os.path.join(scratch, "in"),
        lambda src: sf.clear_hours_stream(src, zones, state, partition_by=partition_by),
    )
    latest = fd.latest_readings(rows).filter(F.col("kind") == "description")
    loc = localize(latest.withColumn("ts_utc", utc_wall_clock("observed_at")), zones)
    expected = ps.qualifying_days(loc).select(*ps.DAY_KEY, F.col("hours").alias("clear_hours"))
    got = sf.clear_hours_view(spark, state)
    assert_same_rows(got.collect(), expected.collect())


def test_on_time_hourly_matches_batch(spark, split_feed, scratch):
    rows, paths = split_feed
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(spark, paths, os.path.join(scratch, "in"), lambda src: sf.on_time_hourly_stream(src, state))
    on_time = rows.filter(fd.delay_seconds(rows) <= 7200)
    expected = fd.hourly_temperatures(fd.latest_readings(on_time))
    assert_same_rows(sf.on_time_hourly_view(spark, state).collect(), expected.collect())


def test_seasonal_partials_match_batch_means(spark, split_feed, sf0001, scratch):
    from nimbus.operators import seasonal as sn

    rows, paths = split_feed
    zones = _zones(spark, sf0001)
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(
        spark, paths, os.path.join(scratch, "in"), lambda src: sf.seasonal_partials_stream(src, zones, state)
    )
    temps = fd.valid_temperatures(fd.latest_readings(rows))
    loc = localize(temps.withColumn("ts_utc", utc_wall_clock("observed_at")), zones)
    expected = sn.seasonal_means(sn.afternoon_readings(loc, years=range(1900, 2200)))
    got = sf.seasonal_means_view(spark, state)
    assert_same_rows(got.collect(), expected.collect())


def test_long_running_stream_picks_up_new_files(spark, split_feed, scratch):
    rows, paths = split_feed
    state = os.path.join(scratch, "state")
    feed_dir = os.path.join(scratch, "in")
    os.makedirs(feed_dir)
    os.symlink(paths[0], os.path.join(feed_dir, "d0"))
    query = sf.upsert_stream(sf.feed_stream(spark, os.path.join(feed_dir, "*")), state, every="1 second")
    try:
        query.processAllAvailable()
        for i, p in enumerate(paths[1:], start=1):
            os.symlink(p, os.path.join(feed_dir, f"d{i}"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(sf.upserted_feed(spark, state).collect(), fd.latest_readings(rows).collect())


def test_upsert_on_odd_tables(spark, odd, scratch):
    rows, paths = _split_feed(spark, odd, os.path.join(scratch, "parts"))
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(spark, paths, os.path.join(scratch, "in"), lambda src: sf.upsert_stream(src, state))
    assert_same_rows(sf.upserted_feed(spark, state).collect(), fd.latest_readings(rows).collect())


def test_clear_hours_on_odd_tables(spark, odd, scratch):
    rows, paths = _split_feed(spark, odd, os.path.join(scratch, "parts"))
    zones = _zones(spark, odd)
    state = os.path.join(scratch, "state")
    _stream_in_two_runs(
        spark, paths, os.path.join(scratch, "in"), lambda src: sf.clear_hours_stream(src, zones, state)
    )
    latest = fd.latest_readings(rows).filter(F.col("kind") == "description")
    loc = localize(latest.withColumn("ts_utc", utc_wall_clock("observed_at")), zones)
    expected = ps.qualifying_days(loc).select(*ps.DAY_KEY, F.col("hours").alias("clear_hours"))
    assert_same_rows(sf.clear_hours_view(spark, state).collect(), expected.collect())


def test_compacted_state_gives_the_same_views_and_goes_on(spark, scratch):
    # made-up deliveries: station A is corrected after the compaction, B is not touched again
    at = dt.datetime(2017, 7, 1, 12)
    zones = spark.createDataFrame([("A", "UTC"), ("B", "UTC")], "station string, tz string")

    def deliver(k, rows):
        rows = [(s, at, "temperature", v, at + dt.timedelta(minutes=k)) for s, v in rows]
        spark.createDataFrame(rows, TABLE_SCHEMAS["station_feed"]).coalesce(1).write.parquet(f"{scratch}/in/d{k}")
        sf.on_time_hourly_stream(sf.feed_stream(spark, f"{scratch}/in/*"), f"{scratch}/hours")
        sf.seasonal_partials_stream(sf.feed_stream(spark, f"{scratch}/in/*"), zones, f"{scratch}/days")

    def views():
        hours = {r["station"]: r["mean_kelvin"] for r in sf.on_time_hourly_view(spark, f"{scratch}/hours").collect()}
        assert hours == {r["station"]: r["summer_mean"] for r in sf.seasonal_means_view(spark, f"{scratch}/days").collect()}
        return hours

    deliver(0, [("A", "300"), ("B", "290")])
    deliver(1, [("A", "301")])
    for state in ("hours", "days"):
        sf.compact(spark, f"{scratch}/{state}")
        assert sf.upserted_feed(spark, f"{scratch}/{state}").count() == 2
    assert views() == {"A": 301.0, "B": 290.0}
    deliver(2, [("A", "302")])
    assert views() == {"A": 302.0, "B": 290.0}
