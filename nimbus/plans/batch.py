"""Batch jobs over a data folder.

Each function reads the tables it needs with :func:`nimbus.sources.read_table`
and composes operators; see the operator modules for the rules each step
applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.time import full_hour
from nimbus.operators import climate as cl
from nimbus.operators import feed as fd
from nimbus.operators import forecast as fc
from nimbus.operators import grouping as gr
from nimbus.operators import persistence as ps
from nimbus.operators import quality as ql
from nimbus.operators import seasonal as sn
from nimbus.operators import stations as st
from nimbus.operators import wide
from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.names import name_repairs
from nimbus.operators.nearest import nearest_k
from nimbus.runtime import folder_key, fresh_name, state_dir
from nimbus.sources.sinks import open_files, write_result
from nimbus.sources.tables import dealt_by_hour, read_table


# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return dealt_by_hour(read_table(spark, data_dir, f"{kind}_lines"))


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, "description").unionByName(_lines(spark, data_dir, "temperature"))


def _coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_coordinates(read_table(spark, data_dir, "city_attributes"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_zones(_coords(spark, data_dir), read_table(spark, data_dir, "zone_anchors"))


def temperature_headers_repeat_a_name(spark: SparkSession, data_dir: str) -> bool:
    """True when some temperature header names a station twice.

    Repeated columns merge, so the cached countries are then not trusted for
    any station.  Reads only the header lines (one small job).
    """
    dups = wide.duplicate_header_stations(_lines(spark, data_dir, "temperature"))
    return len(dups.limit(1).collect()) > 0


def _ranking_countries(spark: SparkSession, data_dir: str, stations: DataFrame) -> DataFrame:
    use_known = not temperature_headers_repeat_a_name(spark, data_dir)
    return st.ranking_countries(
        stations,
        read_table(spark, data_dir, "known_countries"),
        read_table(spark, data_dir, "geocoder_replies"),
        use_known,
    )


def _written(df: DataFrame, data_dir: str, name: str, output: str | None, month_of: str | None = None) -> DataFrame:
    """Write a result table and return the stored rows.

    ``output`` is a new folder for the table; without it the table gets one
    below the session's checkpoint folder.  ``month_of`` names a time column:
    the table is then partitioned by its month (column ``utc_month``), so
    later readers can skip months.
    """
    spark = df.sparkSession
    path = output or state_dir(spark, "results", folder_key(data_dir), name, fresh_name("run"))
    if month_of is None:
        write_result(df, path)
    else:
        with open_files(spark, 4):
            df.withColumn("utc_month", F.date_format(month_of, "yyyy-MM")).write.partitionBy("utc_month").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ------------------------------------------------------------ ingestion


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names and field positions of every wide file's header."""
    return wide.file_headers(_all_lines(spark, data_dir))


def duplicate_header_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names repeated within one header; their columns merge downstream."""
    return wide.duplicate_header_stations(_all_lines(spark, data_dir))


def _description_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.description_readings(_lines(spark, data_dir, "description"))


def ingested(spark: SparkSession, path: str, part: str) -> DataFrame:
    """One part of what an ingestion job wrote to ``path``: ``readings``, ``rejects`` or ``quarantine``."""
    columns = "file string, line_no bigint, pos int, station string, ts_utc timestamp_ntz, value string, kelvin double, reason string, part string"
    rows = spark.read.schema(columns).parquet(path).filter(F.col("part") == part)
    if part == "quarantine":
        return rows.select("file", "line_no", "reason", F.col("value").alias("line"))
    return rows.drop("part", "reason")


def _ingest(spark: SparkSession, data_dir: str, kind: str, output: str | None) -> str:
    """Parse the lines of ``kind`` once and write all parts, each to its own partition; returns the path."""
    path = output or state_dir(spark, "results", folder_key(data_dir), f"{kind}_readings", fresh_name("run"))
    parts = wide.ingested_parts(wide.classified_lines(_lines(spark, data_dir, kind)), kind, ["blank", "bad_time"])
    parts.write.partitionBy("part").parquet(path)
    return path


def description_readings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the long table of description readings, one row per non-empty cell.

    Lines without a valid time are kept in the table's part ``quarantine``
    (see :func:`ingested`).
    """
    return ingested(spark, _ingest(spark, data_dir, "description", output), "readings").select(*wide.READING_COLUMNS)


def temperature_readings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the long table of numeric Kelvin readings.

    Lines without a valid time and cells that are not numbers are kept in the
    parts ``quarantine`` and ``rejects`` (see :func:`ingested`).
    """
    return ingested(spark, _ingest(spark, data_dir, "temperature", output), "readings").select(*wide.TEMPERATURE_COLUMNS)


def malformed_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the quarantine report of both file kinds: blank, bad_time, short, long."""
    return _written(wide.malformed_lines(_all_lines(spark, data_dir)), data_dir, "malformed_lines", output)


def temperature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: temperature cells that are not numbers or out of range."""
    return wide.temperature_rejects(_lines(spark, data_dir, "temperature"))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours carrying more than one description reading."""
    return wide.repeated_readings(_description_readings(spark, data_dir))


# ------------------------------------------------------------- stations


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid coordinates per station."""
    return _coords(spark, data_dir)


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest zone anchor per station in flat degrees."""
    return _zones(spark, data_dir)


def zone_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose nearest anchor is tied; anchor order decides."""
    return st.zone_ties(_coords(spark, data_dir), read_table(spark, data_dir, "zone_anchors"))


def reply_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country named in each stored geocoder reply."""
    return st.reply_countries(read_table(spark, data_dir, "geocoder_replies"))


def nearest_place_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each station's nearest gazetteer place."""
    return st.nearest_place_country(_coords(spark, data_dir), read_table(spark, data_dir, "places"))


def station_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country per station from the cache, else from the nearest place."""
    return st.station_countries(
        _coords(spark, data_dir),
        read_table(spark, data_dir, "known_countries"),
        read_table(spark, data_dir, "places"),
    )


def station_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the station dimension: coordinates, zone and country."""
    stations = st.station_dimension(
        read_table(spark, data_dir, "city_attributes"),
        read_table(spark, data_dir, "zone_anchors"),
        read_table(spark, data_dir, "known_countries"),
        read_table(spark, data_dir, "places"),
    )
    return _written(stations, data_dir, "station_dimension", output)


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations the country cache cannot answer."""
    return st.geocode_misses(
        read_table(spark, data_dir, "city_attributes"), read_table(spark, data_dir, "known_countries")
    )


def unplaced_header_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names without coordinates, whose readings are dropped."""
    return st.unplaced_header_stations(file_headers(spark, data_dir), _coords(spark, data_dir))


def country_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached countries that disagree with the stored geocoder reply."""
    return st.country_source_conflicts(
        read_table(spark, data_dir, "known_countries"), read_table(spark, data_dir, "geocoder_replies")
    )


# ------------------------------------------------------------ localized


def _localized_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.localized_descriptions(_lines(spark, data_dir, "description"), _zones(spark, data_dir))


def localized_descriptions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write description readings with zone, local time and calendar parts, by UTC month."""
    return _written(_localized_descriptions(spark, data_dir), data_dir, "localized_descriptions", output, month_of="ts_utc")


def _localized_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.localized_temperatures(_lines(spark, data_dir, "temperature"), _zones(spark, data_dir))


def localized_temperatures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write temperature readings with zone, local time and calendar parts, by UTC month."""
    return _written(_localized_temperatures(spark, data_dir), data_dir, "localized_temperatures", output, month_of="ts_utc")


# ----------------------------------------------------------- persistence


def clear_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with at least 18 clear-sky readings."""
    days = ps.qualifying_days(_localized_descriptions(spark, data_dir))
    return days.select(*ps.DAY_KEY, F.col("hours").alias("clear_hours"))


def clear_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-months with at least 15 clear days, any month of the year."""
    days = ps.qualifying_days(_localized_descriptions(spark, data_dir))
    return ps.qualifying_months(days).select(*ps.MONTH_KEY, F.col("days").alias("clear_days"))


def monthly_clear_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear-day calendar of every station-month with readings."""
    return ps.monthly_condition_days(_localized_descriptions(spark, data_dir))


def clear_spring_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-years whose March, April and May each have 15 clear days."""
    loc = _localized_descriptions(spark, data_dir).filter(F.col("month").isin(list(ps.SPRING_MONTHS)))
    months = ps.qualifying_months(ps.qualifying_days(loc))
    return ps.covers_all_months(months, ps.SPRING_MONTHS)


def persistent_clear_sky(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write, per year, the stations with 15 clear days in each of March, April and May."""
    years = ps.persistent_condition(_localized_descriptions(spark, data_dir))
    return _written(years, data_dir, "persistent_clear_sky", output).orderBy("year")


def persistent_condition(
    spark: SparkSession,
    data_dir: str,
    condition: str = ps.CLEAR_SKY,
    min_hours: int = ps.MIN_HOURS,
    min_days: int = ps.MIN_DAYS,
    months: tuple[int, ...] = ps.SPRING_MONTHS,
) -> DataFrame:
    """Persistent-condition search with caller parameters."""
    return ps.persistent_condition(
        _localized_descriptions(spark, data_dir), condition, min_hours, min_days, months
    )


def clear_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local year, the longest run of consecutive clear days."""
    return ps.longest_streaks(ps.qualifying_days(_localized_descriptions(spark, data_dir)))


def daily_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness per station and local day."""
    return ps.daily_reading_counts(_localized_descriptions(spark, data_dir))


# -------------------------------------------------------------- seasonal


def valid_afternoon_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the seasonal ranking uses, with their season."""
    kept = sn.afternoon_readings(_localized_temperatures(spark, data_dir))
    return kept.select(
        "file", "line_no", "pos", "station", "ts_local", "year", "month", "hour", "season", "kelvin"
    )


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summer and winter afternoon temperature per station-year."""
    return sn.seasonal_means(sn.afternoon_readings(_localized_temperatures(spark, data_dir)))


def _ranked(spark: SparkSession, data_dir: str, years=(2016, 2017), nan_first: bool = False, **kw) -> DataFrame:
    means = sn.seasonal_means(sn.afternoon_readings(_localized_temperatures(spark, data_dir), years=years, **kw))
    # Countries depend on the station only: resolve them for the stations
    # with coordinates (a per-station table) rather than from the readings,
    # which would scan the readings a second time.
    countries = _ranking_countries(spark, data_dir, _coords(spark, data_dir))
    return sn.rank_in_country(means, countries, nan_first=nan_first)


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full per-country rankings of 2016 and 2017."""
    return _ranked(spark, data_dir).select("country", "year", "rank", "station", "diff")


def previous_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station ranked in 2017 with its 2016 rank and contrast."""
    return sn.with_previous_rank(_ranked(spark, data_dir), 2017, 2016).select(
        "country", "station", "rank", "diff", "prev_rank", "prev_diff"
    )


def contrast_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All station-years ordered by seasonal contrast, largest first."""
    return sn.contrast_order(seasonal_means(spark, data_dir))


def seasonal_contrast(
    spark: SparkSession,
    data_dir: str,
    year: int = sn.YEAR,
    previous_year: int | None = None,
    summer: tuple[int, ...] = sn.SUMMER,
    winter: tuple[int, ...] = sn.WINTER,
    hours: tuple[int, int] = sn.HOURS,
    valid: tuple[float, float] = (wide.KELVIN_MIN, wide.KELVIN_MAX),
    k: int = sn.TOP_K,
    missing_season: str = "drop",
    countries: tuple[str, ...] | None = None,
) -> DataFrame:
    """Seasonal contrast ranking with caller parameters.

    ``missing_season="nan_first"`` ranks a station-year with only one season
    first (its difference is NaN) instead of leaving it out.  ``countries``
    restricts the report to some countries (ranks are within each country,
    so they do not change).
    """
    if missing_season not in ("drop", "nan_first"):
        raise ValueError("missing_season must be 'drop' or 'nan_first'")
    prev = year - 1 if previous_year is None else previous_year
    ranked = _ranked(
        spark, data_dir, years=(year, prev), nan_first=missing_season == "nan_first",
        summer=summer, winter=winter, hours=hours, valid=valid,
    )
    if countries is not None:
        ranked = ranked.filter(F.col("country").isin(list(countries)))
    return sn.top_k_with_previous(ranked, year, prev, k)


def seasonal_contrast_top3(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write, per country, the three largest 2017 contrasts with their 2016 rank."""
    top = sn.top_k_with_previous(_ranked(spark, data_dir), 2017, 2016, 3)
    return _written(top, data_dir, "seasonal_contrast_top3", output)


def seasonal_contrast_nan_first(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the ranking where a station lacking one season ranks first (as NaN)."""
    top = sn.top_k_with_previous(_ranked(spark, data_dir, nan_first=True), 2017, 2016, 3)
    return _written(top, data_dir, "seasonal_contrast_nan_first", output)


def approx_afternoon_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median afternoon temperature per station, year and season."""
    return sn.approx_medians(sn.afternoon_readings(_localized_temperatures(spark, data_dir)))


def report_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries the ranking reports on, with their temperature stations."""
    named = wide.file_headers(_lines(spark, data_dir, "temperature")).select("station").distinct()
    placed = named.join(_coords(spark, data_dir).select("station"), "station")
    countries = _ranking_countries(spark, data_dir, placed)
    return (
        countries.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count_distinct("station").alias("stations"))
    )


# ------------------------------------------------------------------ feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_feed")


def feed_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every feed observation."""
    return fd.latest_readings(_feed(spark, data_dir))


def feed_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows delivered more than once with identical content."""
    return fd.exact_repeats(_feed(spark, data_dir))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose value was changed by a later row."""
    return fd.corrections(_feed(spark, data_dir))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station lateness of the feed."""
    return fd.late_arrivals(_feed(spark, data_dir))


def feed_hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature per station from the corrected feed."""
    return fd.hourly_temperatures(fd.latest_readings(_feed(spark, data_dir)))


def feed_condition_at_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature of the feed with the weather description that held at that moment."""
    return fd.condition_at_temperature(fd.latest_readings(_feed(spark, data_dir)))


def feed_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of UTC hours without any feed row, per station (outages)."""
    return fd.station_gaps(_feed(spark, data_dir))


def approx_feed_hours_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct UTC hours per station."""
    return fd.approx_hours_per_station(_feed(spark, data_dir))


# ------------------------------------------------------------ data quality


def description_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and stations per exact description value.

    Shows the spellings of a condition (case, spaces, Unicode form) that an
    exact condition match does not count.  Two plain aggregations: per value
    and station, then per value.
    """
    per_station = _description_readings(spark, data_dir).groupBy("value", "station").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_station.groupBy("value").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("stations")
    )


def station_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local month: distinct UTC hours with a description
    reading and with a numeric temperature reading.

    Gaps between the two series show where one file kind misses hours.
    """
    key = ["station", "year", "month"]

    def hours(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(*key, "ts_utc", full_hour("ts_utc").alias("hour_utc")).distinct()  # lines lie together by hour
            .groupBy(*key).agg(F.count(F.lit(1)).alias(name))
        )

    zones = _zones(spark, data_dir)
    desc = hours(wide.localized_descriptions(_lines(spark, data_dir, "description"), zones), "description_hours")
    temp = hours(wide.localized_temperatures(_lines(spark, data_dir, "temperature"), zones), "temperature_hours")
    return desc.join(temp, key, "full_outer").select(
        *key,
        F.coalesce("description_hours", F.lit(0)).alias("description_hours"),
        F.coalesce("temperature_hours", F.lit(0)).alias("temperature_hours"),
    )


def station_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known stations that unplaced header names probably mean, with the readings at stake."""
    readings = _description_readings(spark, data_dir).select("station").unionAll(
        wide.temperature_readings(_lines(spark, data_dir, "temperature")).select("station")
    )
    return name_repairs(unplaced_header_stations(spark, data_dir), _coords(spark, data_dir), readings)


# --------------------------------------------------------------- climate


def heat_waves(spark: SparkSession, data_dir: str, excess: float = 5.0, min_days: int = 3) -> DataFrame:
    """Runs of days far warmer than is normal at the station in that month."""
    return cl.heat_waves(_localized_temperatures(spark, data_dir), excess, min_days)


def station_condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the description from hour to hour, per station and local month."""
    return cl.condition_transitions(_localized_descriptions(spark, data_dir))


def condition_temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder than usual it is under each description."""
    return cl.condition_temperature_effect(_localized_descriptions(spark, data_dir), _localized_temperatures(spark, data_dir))


def complete_hourly_temperatures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one hourly temperature series per station from files, feed and short interpolations."""
    temperatures = wide.temperature_readings(_lines(spark, data_dir, "temperature"))
    hours = cl.complete_hourly(temperatures, feed_hourly_temperatures(spark, data_dir))
    return _written(hours, data_dir, "complete_hourly_temperatures", output)


def country_monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and extremes of the temperature per country and local month."""
    countries = _ranking_countries(spark, data_dir, _coords(spark, data_dir))
    return cl.country_months(_localized_temperatures(spark, data_dir), countries)


def climate_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Stations divided into groups with similar temperatures over the year."""
    return gr.climate_groups(gr.monthly_profiles(_localized_temperatures(spark, data_dir)), k)


def afternoon_temperature_forecast(spark: SparkSession, data_dir: str, output: str | None = None, learned_year: int = 2016, year: int = 2017) -> DataFrame:
    """Write forecasts of each afternoon of ``year`` by a model learned from ``learned_year``.

    The model is stored beside the forecasts, for later dates, and so are the
    mean errors of the forecasts and of repeating the previous day.
    """
    base = output or state_dir(spark, "results", folder_key(data_dir), "afternoon_forecast", fresh_name("run"))
    means = _written(fc.afternoon_means(_localized_temperatures(spark, data_dir)), data_dir, "afternoon_means", f"{base}_means")
    fc.learn(fc.with_history(means.filter(F.year("local_date") == learned_year)), f"{base}_model")
    history = fc.with_history(means).filter(F.year("local_date") == year)
    forecasts = _written(fc.forecast(history, f"{base}_model"), data_dir, "afternoon_forecast", base)
    _written(fc.mean_errors(forecasts), data_dir, "forecast_errors", f"{base}_errors")
    return forecasts


# --------------------------------------------------------------- quality


def _file_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.hourly_from_files(wide.temperature_readings(_lines(spark, data_dir, "temperature")))


def _placed_hours(spark: SparkSession, data_dir: str, coords: DataFrame) -> DataFrame:
    """Hourly temperatures of the stations in ``coords``; only the stations' names move, not the hours."""
    return _file_hours(spark, data_dir).join(broadcast_if_small(coords.select("station")), "station", "left_semi")


def sensor_drift(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Monthly offset of each thermometer from its nearest neighbours, and its change in a year."""
    coords = _coords(spark, data_dir)
    hours = _written(_placed_hours(spark, data_dir, coords), data_dir, "station_hours", None)
    placed = coords.join(hours.select("station").distinct(), "station", "left_semi")
    return ql.sensor_drift(hours, nearest_k(placed, neighbours))


def station_breaks(spark: SparkSession, data_dir: str, min_shift: float = 3.0) -> DataFrame:
    """Stations whose temperatures shifted for good against their neighbours."""
    return ql.station_breaks(sensor_drift(spark, data_dir), min_shift)


def suspect_temperatures(spark: SparkSession, data_dir: str, jump: float = 10.0, stuck_hours: int = 12) -> DataFrame:
    """Temperatures in the valid range that jump for one hour or stay on one value."""
    return ql.suspect_temperatures(_file_hours(spark, data_dir), jump, stuck_hours)
