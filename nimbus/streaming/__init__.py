"""Structured Streaming jobs over the live station feed."""

from nimbus.streaming.feed import (
    clear_hours_stream,
    feed_stream,
    on_time_hourly_stream,
    seasonal_partials_stream,
    upsert_stream,
)
from nimbus.streaming.silence import silent_stations_stream

__all__ = [
    "clear_hours_stream",
    "feed_stream",
    "on_time_hourly_stream",
    "seasonal_partials_stream",
    "silent_stations_stream",
    "upsert_stream",
]
