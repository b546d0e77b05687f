"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from nimbus.plans import batch
from tests.compare import assert_same_rows

JOBS = [
    "description_readings",
    "clear_hours_per_day",
    "seasonal_means",
    "feed_latest_readings",
    "feed_hourly_temperatures",
    "feed_late_arrivals",
    "feed_station_gaps",
]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_another_session_zone(spark, sf0001, name):
    job = getattr(batch, name)
    in_utc = job(spark, sf0001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = job(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(elsewhere, in_utc)
