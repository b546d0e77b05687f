"""Both headline reports from raw weather files, delivered as files.

A delivery is a new folder below the output folder; a small log names the
current one.  Readers therefore see one whole delivery, the latest, and
nothing of a run that stopped halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nimbus.operators import persistence as ps
from nimbus.operators import seasonal as sn
from nimbus.operators import stations as st
from nimbus.operators import wide
from nimbus.runtime import folder_key, fresh_name, state_dir
from nimbus.sources.files import read_attribute_csv, read_wide_csv_lines
from nimbus.sources.tables import read_table

_REPORT_SCHEMA = "report string, year int, country string, rank int, station string, diff double, prev_rank int"
_LOG_SCHEMA = "number bigint, folder string"


def weather_reports(
    descriptions: DataFrame, temperatures: DataFrame, attributes: DataFrame, anchors: DataFrame, known: DataFrame, replies: DataFrame
) -> DataFrame:
    """Stations of persistent clear sky and the largest seasonal contrasts, in one table.

    ``descriptions`` and ``temperatures`` are raw lines of wide files.
    """
    coords = st.station_coordinates(attributes)
    zones = st.station_zones(coords, anchors)
    clear = ps.persistent_condition(wide.localized_descriptions(descriptions, zones)).select("year", F.explode("stations").alias("station"))
    means = sn.seasonal_means(sn.afternoon_readings(wide.localized_temperatures(temperatures, zones)))
    trusted = wide.duplicate_header_stations(temperatures).isEmpty()
    ranked = sn.rank_in_country(means, st.ranking_countries(coords, known, replies, trusted))
    contrast = sn.top_k_with_previous(ranked).withColumn("year", F.lit(sn.YEAR))
    both = clear.withColumn("report", F.lit("persistent_clear_sky")).unionByName(
        contrast.withColumn("report", F.lit("seasonal_contrast")), allowMissingColumns=True
    )
    return both.select("report", *[F.col(c).cast(t).alias(c) for c, t in (part.split() for part in _REPORT_SCHEMA.split(", ")[1:])])


def _last_delivery(spark: SparkSession, output: str) -> tuple[int, str | None]:
    try:
        last = spark.read.schema(_LOG_SCHEMA).parquet(f"{output}/_deliveries").orderBy(F.col("number").desc(), "folder").first()
    except AnalysisException:
        last = None
    return (last["number"], last["folder"]) if last else (0, None)


def deliver(reports: DataFrame, output: str) -> None:
    """Write ``reports``, one folder per report, and make them the current delivery of ``output``."""
    spark = reports.sparkSession
    folder = fresh_name("delivery")
    reports.write.partitionBy("report").parquet(f"{output}/{folder}")
    number = _last_delivery(spark, output)[0] + 1
    spark.createDataFrame([(number, folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{output}/_deliveries")


def delivered_reports(spark: SparkSession, output: str) -> DataFrame:
    """The current delivery; no rows before the first one."""
    folder = _last_delivery(spark, output)[1]
    if folder is None:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    stored = spark.read.schema(_REPORT_SCHEMA).parquet(f"{output}/{folder}")
    return stored.select(*[part.split()[0] for part in _REPORT_SCHEMA.split(", ")])


def weather_reports_from_files(
    spark: SparkSession,
    data_dir: str,
    description_csv: str | list[str] | None = None,
    temperature_csv: str | list[str] | None = None,
    attribute_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deliver both headline reports from raw files and return the delivered rows.

    Raw CSV paths take the place of the line and attribute tables of
    ``data_dir``.  Without ``output`` the delivery goes below the session's
    checkpoint folder.
    """
    lines = lambda csv, name: read_wide_csv_lines(spark, csv) if csv else read_table(spark, data_dir, name)
    attributes = read_attribute_csv(spark, attribute_csv) if attribute_csv else read_table(spark, data_dir, "city_attributes")
    output = output or state_dir(spark, "results", folder_key(data_dir), "weather_reports")
    reports = weather_reports(
        lines(description_csv, "description_lines"),
        lines(temperature_csv, "temperature_lines"),
        attributes,
        *[read_table(spark, data_dir, name) for name in ("zone_anchors", "known_countries", "geocoder_replies")],
    )
    deliver(reports, output)
    return delivered_reports(spark, output)
