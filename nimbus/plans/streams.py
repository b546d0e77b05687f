"""Streaming jobs over a data folder's live feed.

Each function runs its stream until the feed currently available is
processed (``availableNow``), then returns the maintained table.  Progress
and tables live below the session's checkpoint folder, keyed by the data
folder, so running again resumes instead of starting over.  ``state`` names
another folder for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import persistence as ps
from nimbus.operators import seasonal as sn
from nimbus.operators import stations as st
from nimbus.runtime import folder_key, state_dir
from nimbus.sources.tables import read_table
from nimbus.streaming import feed as sf
from nimbus.streaming import silence as sl


def _state(spark: SparkSession, data_dir: str, name: str, state: str | None) -> str:
    return state or state_dir(spark, "stream", folder_key(data_dir), name)


def feed_path(data_dir: str) -> str:
    """Glob matching the feed table, whether it is one file or a folder."""
    return os.path.join(data_dir, "station_feed.parque[t]")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    coords = st.station_coordinates(read_table(spark, data_dir, "city_attributes"))
    return st.station_zones(coords, read_table(spark, data_dir, "zone_anchors")).select("station", "tz")


def stream_feed_upsert(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream the feed into the keyed table of current observation values."""
    state = _state(spark, data_dir, "upsert", state)
    sf.upsert_stream(sf.feed_stream(spark, feed_path(data_dir)), state)
    return sf.upserted_feed(spark, state)


def stream_on_time_hourly_temperatures(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream hourly mean temperatures, ignoring rows over two hours late."""
    state = _state(spark, data_dir, "on_time_hourly", state)
    sf.on_time_hourly_stream(sf.feed_stream(spark, feed_path(data_dir)), state)
    return sf.on_time_hourly_view(spark, state)


def _clear_days_state(spark: SparkSession, data_dir: str, state: str | None = None) -> str:
    state = _state(spark, data_dir, "clear_hours", state)
    sf.clear_hours_stream(sf.feed_stream(spark, feed_path(data_dir)), _zones(spark, data_dir), state)
    return state


def stream_clear_hours_per_day(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Stream clear-sky counts per station and local day (at least 18)."""
    return sf.clear_hours_view(spark, _clear_days_state(spark, data_dir, state))


def stream_persistent_clear_sky(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Persistent clear-sky years from the streamed day counts."""
    days = sf.clear_hours_view(spark, _clear_days_state(spark, data_dir, state))
    months = ps.qualifying_months(days.filter(F.col("month").isin(list(ps.SPRING_MONTHS))))
    return ps.stations_per_year(ps.covers_all_months(months, ps.SPRING_MONTHS))


def stream_seasonal_contrast_top3(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Seasonal contrast top three from the streamed temperatures."""
    state = _state(spark, data_dir, "seasonal", state)
    sf.seasonal_partials_stream(sf.feed_stream(spark, feed_path(data_dir)), _zones(spark, data_dir), state)
    means = sf.seasonal_means_view(spark, state).filter(F.col("year").isin(2016, 2017))
    coords = st.station_coordinates(read_table(spark, data_dir, "city_attributes"))
    countries = st.ranking_countries(
        coords,
        read_table(spark, data_dir, "known_countries"),
        read_table(spark, data_dir, "geocoder_replies"),
        use_known=True,
    )
    return sn.top_k_with_previous(sn.rank_in_country(means, countries), 2017, 2016, 3)


def stream_silent_stations(spark: SparkSession, data_dir: str, state: str | None = None, silence_seconds: float = 7200) -> DataFrame:
    """Stream alerts for stations that sent nothing for over two hours."""
    state = _state(spark, data_dir, f"silence_{silence_seconds:g}", state)
    sl.silent_stations_stream(sf.feed_stream(spark, feed_path(data_dir)), state, silence_seconds)
    return sl.silent_stations_view(spark, state)
