"""Station dimension: coordinates, time zone and country per station.

All lookups are joins.  Stations are few compared to readings, but every
operator here is still a distributed job: nearest anchors and nearest places
go through the grid join of :mod:`nimbus.operators.nearest`, and cache or
reply lookups are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.text import parse_decimal
from nimbus.functions.xml import country_from_xml
from nimbus.operators.nearest import nearest_neighbour

# The attribute file's own header row, which may be repeated inside the file.
ATTRIBUTE_HEADER = ("City", "Latitude", "Longitude")


def station_coordinates(attributes: DataFrame) -> DataFrame:
    """``station, lat, lon, row_no`` from the attribute rows.

    Header rows and rows whose latitude or longitude is not a decimal number
    (surrounding spaces allowed) are ignored; of the remaining rows of a
    name, the one with the largest ``row_no`` wins.
    """
    lat = parse_decimal("latitude", allow_spaces=True)
    lon = parse_decimal("longitude", allow_spaces=True)
    is_header = (
        (F.col("city") == ATTRIBUTE_HEADER[0])
        & (F.col("latitude") == ATTRIBUTE_HEADER[1])
        & (F.col("longitude") == ATTRIBUTE_HEADER[2])
    )
    valid = (
        attributes.filter(~F.coalesce(is_header, F.lit(False)))
        .select("city", "row_no", lat.alias("lat"), lon.alias("lon"))
        .filter(F.col("city").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    latest = F.max(F.struct("row_no", "lat", "lon"))
    return (
        valid.groupBy("city")
        .agg(latest.alias("r"))
        .select(
            F.col("city").alias("station"),
            F.col("r.lat").alias("lat"),
            F.col("r.lon").alias("lon"),
            F.col("r.row_no").alias("row_no"),
        )
    )


def station_zones(coords: DataFrame, anchors: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """``station, tz, ord, distance``: the nearest anchor in flat degrees.

    Longitudes do not wrap; on equal distance the smallest ``ord`` wins.
    ``overrides`` (``station, tz``) are zones known for certain stations;
    they take precedence, with NULL ``ord`` and ``distance``.
    """
    nearest = nearest_neighbour(
        coords.select("station", "lat", "lon"),
        anchors.select("ord", "tz", "lat", "lon"),
        left_key="station",
        metric="planar",
        order_col="ord",
        right_cols=["tz"],
    ).select("station", "tz", "ord", "distance")
    if overrides is None:
        return nearest
    fixed = overrides.select("station", F.col("tz").alias("_fixed")).dropDuplicates(["station"])
    return (
        nearest.join(fixed, "station", "left")
        .select(
            "station",
            F.coalesce("_fixed", "tz").alias("tz"),
            F.when(F.col("_fixed").isNull(), F.col("ord")).alias("ord"),
            F.when(F.col("_fixed").isNull(), F.col("distance")).alias("distance"),
        )
    )


def zone_ties(coords: DataFrame, anchors: DataFrame) -> DataFrame:
    """``station, ords, tz`` for stations whose nearest anchor is tied."""
    return (
        nearest_neighbour(
            coords.select("station", "lat", "lon"),
            anchors.select("ord", "tz", "lat", "lon"),
            left_key="station",
            metric="planar",
            order_col="ord",
            right_cols=["tz"],
            with_ties=True,
        )
        .filter(F.size("tied") >= 2)
        .select("station", F.col("tied").alias("ords"), "tz")
    )


def reply_countries(replies: DataFrame) -> DataFrame:
    """``city, country`` extracted from stored geocoder XML replies."""
    return replies.select("city", country_from_xml("body").alias("country"))


def nearest_place_country(coords: DataFrame, places: DataFrame) -> DataFrame:
    """``station, place_id, country, distance_km``: reverse geocoding.

    The nearest gazetteer place with a country by great-circle distance;
    ties go to the smallest ``place_id``.
    """
    return nearest_neighbour(
        coords.select("station", "lat", "lon"),
        places.filter(F.col("country").isNotNull()).select("place_id", "country", "lat", "lon"),
        left_key="station",
        metric="sphere",
        order_col="place_id",
        right_cols=["country"],
    ).select("station", "place_id", "country", F.col("distance").alias("distance_km"))


def station_countries(coords: DataFrame, known: DataFrame, places: DataFrame) -> DataFrame:
    """``station, country, source``: the cache first, the nearest place otherwise.

    Only cache misses are reverse-geocoded.
    """
    stations = coords.select("station", "lat", "lon")
    cached = stations.join(
        known.select(F.col("city").alias("station"), "country"), "station"
    ).select("station", "country", F.lit("known").alias("source"))
    misses = stations.join(known.select(F.col("city").alias("station")), "station", "left_anti")
    placed = nearest_place_country(misses, places).select(
        "station", "country", F.lit("place").alias("source")
    )
    return cached.unionByName(placed)


def station_dimension(
    attributes: DataFrame,
    anchors: DataFrame,
    known: DataFrame | None = None,
    places: DataFrame | None = None,
    zone_overrides: DataFrame | None = None,
) -> DataFrame:
    """``station, lat, lon, tz, country``: one row per station with coordinates.

    ``known`` (the country cache) and ``places`` (the gazetteer) are both
    optional: without the cache every station is reverse-geocoded (as when a
    header repeats a name), without the gazetteer cache misses stay NULL.
    ``zone_overrides`` (``station, tz``) take precedence over nearest anchors.
    """
    coords = station_coordinates(attributes)
    zones = station_zones(coords, anchors, zone_overrides).select("station", "tz")
    out = coords.select("station", "lat", "lon").join(zones, "station", "left")
    spark = attributes.sparkSession
    if known is None:
        known = spark.createDataFrame([], "city string, country string")
    if places is None:
        countries = known.select(F.col("city").alias("station"), "country")
    else:
        countries = station_countries(coords, known, places).select("station", "country")
    return out.join(countries, "station", "left")


def geocode_misses(attributes: DataFrame, known: DataFrame) -> DataFrame:
    """Stations with coordinates that the country cache cannot answer."""
    return (
        station_coordinates(attributes)
        .select("station")
        .join(known.select(F.col("city").alias("station")), "station", "left_anti")
    )


def unplaced_header_stations(header_rows: DataFrame, coords: DataFrame) -> DataFrame:
    """``file, station`` of header names without coordinates, once per file."""
    return (
        header_rows.select("file", "station")
        .distinct()
        .join(coords.select("station"), "station", "left_anti")
        .select("file", "station")
    )


def ranking_countries(
    stations: DataFrame, known: DataFrame, replies: DataFrame, use_known: bool
) -> DataFrame:
    """``station, country`` for the seasonal ranking.

    The cached value (unless ``use_known`` is off), else the stored reply's
    country, else NULL.  The caller turns the cache off when a temperature
    header repeats a name, because the repeated columns merge.
    """
    out = stations.select("station").distinct()
    reply = reply_countries(replies).select(
        F.col("city").alias("station"), F.col("country").alias("_reply")
    )
    out = out.join(reply, "station", "left")
    if use_known:
        cache = known.select(F.col("city").alias("station"), F.col("country").alias("_known"))
        out = out.join(cache, "station", "left")
        country = F.coalesce("_known", "_reply")
    else:
        country = F.col("_reply")
    return out.select("station", country.alias("country"))


def country_source_conflicts(known: DataFrame, replies: DataFrame) -> DataFrame:
    """Cached countries that differ from the stored reply's country."""
    reply = reply_countries(replies).withColumnRenamed("country", "reply_country")
    return (
        known.select("city", F.col("country").alias("cached_country"))
        .join(reply, "city")
        .filter(F.col("reply_country").isNotNull() & (F.col("reply_country") != F.col("cached_country")))
        .select("city", "cached_country", "reply_country")
    )
