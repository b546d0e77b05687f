"""Alerts for silent stations against a plain loop over all rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from nimbus.plans import streams
from nimbus.sources.tables import TABLE_SCHEMAS, read_table
from nimbus.streaming import feed as sf
from nimbus.streaming import silence as sl

LIMIT = dt.timedelta(hours=2)


def expected(rows):
    """``rows`` are (station, received_at)."""
    times = {}
    for station, at in rows:
        if station is not None and at is not None:
            times.setdefault(station, set()).add(at)
    now = max(max(t) for t in times.values())
    out = set()
    for station, own in times.items():
        own = sorted(own)
        out |= {(station, a, b) for a, b in zip(own, own[1:]) if b - a > LIMIT}
        if now - own[-1] > LIMIT:
            out.add((station, own[-1], None))
    return out


def view(spark, state):
    rows = [tuple(r) for r in sl.silent_stations_view(spark, state).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_after_every_delivery_in_any_order(spark, scratch):
    # made-up signs of life: gaps of exactly two hours, late rows inside outages, repeats, nulls
    dice = random.Random(4)
    start = dt.datetime(2017, 3, 1)
    rows = [(s, start + dt.timedelta(minutes=30 * dice.randrange(200))) for s in "abcde" for _ in range(45)]
    rows += [("quiet", start), ("f", start), ("f", start + LIMIT), ("f", start + 2 * LIMIT + dt.timedelta(microseconds=1)), (None, start), ("a", None)]
    rows += rows[:20]
    dice.shuffle(rows)
    feed, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    for k in range(4):
        part = [(s, start, "description", "x", at) for s, at in rows[k::4]]
        spark.createDataFrame(part, TABLE_SCHEMAS["station_feed"]).coalesce(1).write.parquet(f"{feed}/d{k}")
        # a new run each time: it resumes after the last delivery
        sl.silent_stations_stream(sf.feed_stream(spark, f"{feed}/*", max_files_per_trigger=1), state)
        seen = [r for j in range(k + 1) for r in rows[j::4]]
        assert view(spark, state) == expected(seen)
        if k == 1:
            sl.compact_runs(spark, state)
    written = spark.read.parquet(f"{state}/alerts").count()
    sl.silent_stations_stream(sf.feed_stream(spark, f"{feed}/*"), state)
    assert spark.read.parquet(f"{state}/alerts").count() == written


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_feed(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_table(spark, folder, "station_feed").select("station", "received_at").collect()]
    got = [tuple(r) for r in streams.stream_silent_stations(spark, folder, os.path.join(scratch, "state")).collect()]
    assert len(got) > 0
    assert sorted(map(str, got)) == sorted(map(str, expected(rows)))
