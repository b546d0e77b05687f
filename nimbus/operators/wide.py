"""Wide files -> long readings.

A wide file has a header line ``label,station_1,...,station_n`` and data
lines ``yyyy-MM-dd HH:mm:ss,value_1,...,value_n``.  Each file is parsed with
its own header: the lines are joined with a per-file header table (broadcast
after a size check; for very many files a shuffle join on ``file``, where
adaptive execution splits a huge file) and exploded with ``posexplode``.
Station names, and for local time the station zones, come from per-file
arrays by field position, so no join ever touches individual readings, there
is no per-file loop and no file is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.text import parse_decimal, split_fields
from nimbus.functions.time import line_time, to_local_time
from nimbus.operators.joins import broadcast_if_small, measured_bytes

# Valid Kelvin range for temperatures, inclusive at both ends.
KELVIN_MIN = 173.15
KELVIN_MAX = 373.15

READING_COLUMNS = ["file", "line_no", "pos", "station", "ts_utc", "value"]
TEMPERATURE_COLUMNS = ["file", "line_no", "pos", "station", "ts_utc", "kelvin"]


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file, header, names, n_fields``.

    A file's header is its line 1.  ``names`` keeps field 0 (the time label)
    so that ``names[pos]`` is the station of field ``pos``.
    """
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file")
        .agg(F.max("line").alias("header"))
        .select(
            "file",
            "header",
            split_fields("header").alias("names"),
        )
        .withColumn("n_fields", F.size("names"))
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """``file, pos, station`` for every header field ``pos >= 1``, as written."""
    return (
        headers(lines)
        .select("file", F.posexplode("names").alias("pos", "station"))
        .filter(F.col("pos") >= 1)
        .select("file", F.col("pos").cast("int").alias("pos"), "station")
    )


def duplicate_header_stations(lines: DataFrame) -> DataFrame:
    """``file, station, occurrences`` for names repeated within one header."""
    return (
        file_headers(lines)
        .groupBy("file", "station")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def zone_arrays(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """``file, tzs``: the zone of every header position (NULL without one).

    ``tzs[i]`` belongs to field ``i + 1``.  This joins header names, not
    readings, with the zones, so its size follows files times stations.
    """
    # both sides are per station; the result is broadcast (after a size
    # check) together with the headers in classified_lines
    named = file_headers(lines).join(zones.select("station", "tz"), "station", "left")
    return named.groupBy("file").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "tz"))), lambda s: s["tz"]).alias("tzs")
    )


def classified_lines(lines: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Every line, with parse results.

    Lines of a file without line 1 have no header: they yield no readings,
    and blank lines and bad times among them are malformed as anywhere.

    The header table has one row per file; it is broadcast after a size
    check, so the lines are never shuffled to meet their header.

    Adds ``fields`` (split line), ``names`` and ``n_fields`` of the header,
    ``is_header`` (the line equals its file's header, wherever it occurs),
    ``ts_utc`` (strictly parsed field 0) and ``reason``: NULL for a clean
    data line, else the first of ``blank``, ``bad_time``, ``short``, ``long``.
    With ``zones``, also ``tzs`` (see :func:`zone_arrays`).  A column
    ``ts_utc`` of ``lines`` is taken as it is.
    """
    hdr = headers(lines).select("file", "header", "names", "n_fields")
    if zones is not None:
        hdr = hdr.join(zone_arrays(lines, zones), "file", "left")
    # The header table holds each header line as text, as a name array and
    # (with zones) a zone array: a few times the size of the header lines,
    # which one pushed-down scan of line 1 of every file measures.
    header_lines = lines.filter(F.col("line_no") == 1).select("file", "line")
    hdr = broadcast_if_small(hdr, size=4 * measured_bytes(header_lines))
    fields = split_fields("line")
    joined = lines.join(hdr, "file", "left").withColumn("fields", fields)
    # not fields[0]: filters on the time are pushed into the scan, where nothing is split yet
    ts = F.col("ts_utc") if "ts_utc" in lines.columns else line_time("line")
    n_line = F.size("fields")
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(n_line < F.col("n_fields"), F.lit("short"))
        .when(n_line > F.col("n_fields"), F.lit("long"))
    )
    extra = ["tzs"] if zones is not None else []
    return joined.select(
        "file",
        "line_no",
        "line",
        "fields",
        "names",
        "n_fields",
        *extra,
        F.coalesce(F.col("line") == F.col("header"), F.lit(False)).alias("is_header"),
        ts.alias("ts_utc"),
        reason.alias("reason"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine report: ``file, line_no, reason, line``.

    Lines that are neither their file's header nor clean data lines.  Short
    and long lines still yield readings; lines with an unparsable time yield
    none.
    """
    return classified_lines(lines).filter(~F.col("is_header") & F.col("reason").isNotNull()).select(
        "file", "line_no", "reason", "line"
    )


def _cells(lines: DataFrame, zones: DataFrame | None = None, kelvin: bool = False) -> DataFrame:
    """Non-empty station cells of data lines with a valid time.

    Station and zone come from per-file arrays by field position (plain
    array lookups), so no join touches the readings.  With ``zones``, cells
    of stations without a zone are dropped and local time with its calendar
    parts is added.
    """
    data = classified_lines(lines, zones).filter(~F.col("is_header") & F.col("ts_utc").isNotNull())
    # fields 1..n-1 of the header; absent fields are missing, extra ones ignored
    values = F.slice("fields", 2, F.col("n_fields") - 1)
    extra = ["tzs"] if zones is not None else []
    exploded = data.select(
        "file", "line_no", "ts_utc", "names", *extra, F.posexplode(values).alias("i", "value")
    ).filter(F.col("value") != "")
    cols = [
        "file",
        "line_no",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.get(F.col("names"), F.col("i") + 1).alias("station"),
        "ts_utc",
        "value",
    ]
    if kelvin:
        cols.append(parse_decimal("value").alias("kelvin"))
    if zones is None:
        return exploded.select(*cols)
    tz = F.get(F.col("tzs"), F.col("i"))
    placed = exploded.select(*cols, tz.alias("tz")).filter(F.col("tz").isNotNull())
    # generated, not computed: each filter on a part of the local time would convert it anew
    local = placed.select("*", F.explode(F.array(to_local_time(F.col("ts_utc"), F.col("tz")))).alias("ts_local"))
    return local.select(
        "*",
        F.year("ts_local").alias("year"),
        F.month("ts_local").alias("month"),
        F.dayofmonth("ts_local").alias("day"),
        F.hour("ts_local").alias("hour"),
    )


def ingested_parts(classified: DataFrame, kind: str, reasons: list[str]) -> DataFrame:
    """Everything that ingestion keeps of classified lines, in one pass over them.

    ``part`` tells what a row is: ``readings``; ``rejects``, for temperature
    cells that are not numbers; or ``quarantine``, for lines malformed for one
    of ``reasons`` (``value`` is then the line itself).
    """
    none = F.array().cast("array<string>")
    has_cells = ~F.col("is_header") & F.col("ts_utc").isNotNull() & F.col("n_fields").isNotNull()
    values = F.when(has_cells, F.slice("fields", 2, F.col("n_fields") - 1)).otherwise(none)
    kept_line = F.when(~F.col("is_header") & F.col("reason").isin(reasons), F.array("line")).otherwise(none)
    rows = classified.select(
        "file", "line_no", "ts_utc", "names", "reason", F.size(values).alias("n"), F.posexplode(F.concat(values, kept_line)).alias("i", "value")
    )
    is_line = F.col("i") == F.col("n")
    kelvin = parse_decimal("value") if kind == "temperature" else F.lit(None).cast("double")
    cell = lambda c: F.when(~is_line, c)
    rows = rows.filter(is_line | (F.col("value") != "")).select(
        "file", "line_no", cell((F.col("i") + 1).cast("int")).alias("pos"), cell(F.get("names", F.col("i") + 1)).alias("station"),
        "ts_utc", "value", cell(kelvin).alias("kelvin"), F.when(is_line, F.col("reason")).alias("reason"),
    )
    rejected = F.lit(kind == "temperature") & F.col("kelvin").isNull()
    return rows.withColumn("part", F.when(F.col("pos").isNull(), "quarantine").when(rejected, "rejects").otherwise("readings"))


def fail_on_malformed(lines: DataFrame, numeric: bool = False) -> None:
    """Raise when any line is malformed (or, with ``numeric``, a cell is not a number).

    The strict mode of ingestion: one small job that stops at the first
    offending row.
    """
    bad = malformed_lines(lines).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"malformed line {r['file']}:{r['line_no']} ({r['reason']}): {r['line']!r}")
    if numeric:
        cell = temperature_cells(lines).filter(F.col("kelvin").isNull()).limit(1).collect()
        if cell:
            c = cell[0]
            raise ValueError(f"not a number at {c['file']}:{c['line_no']} field {c['pos']}: {c['value']!r}")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")


def description_readings(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Long description readings: ``file, line_no, pos, station, ts_utc, value``.

    One row per non-empty cell of a data line with a valid time; values are
    kept byte for byte, repeated lines and names give repeated rows.  With
    ``on_malformed="fail"`` a malformed line raises instead of being
    quarantined.
    """
    _check_mode(on_malformed)
    if on_malformed == "fail":
        fail_on_malformed(lines)
    return _cells(lines).select(*READING_COLUMNS)


def temperature_cells(lines: DataFrame) -> DataFrame:
    """Temperature cells with ``kelvin`` parsed (NULL when not a number)."""
    return _cells(lines, kelvin=True)


def temperature_readings(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Long temperature readings: numeric cells only, no range check.

    With ``on_malformed="fail"`` a malformed line or a non-numeric cell
    raises instead of being dropped.
    """
    _check_mode(on_malformed)
    if on_malformed == "fail":
        fail_on_malformed(lines, numeric=True)
    return (
        temperature_cells(lines)
        .filter(F.col("kelvin").isNotNull())
        .select(*TEMPERATURE_COLUMNS)
    )


LOCAL_COLUMNS = ["tz", "ts_local", "year", "month", "day", "hour"]


def fail_on_unplaced(lines: DataFrame, zones: DataFrame) -> None:
    """Raise when a header names a station that has no zone (no coordinates)."""
    missing = (
        file_headers(lines)
        .join(zones.select("station"), "station", "left_anti")
        .limit(1)
        .collect()
    )
    if missing:
        r = missing[0]
        raise ValueError(f"station {r['station']!r} of {r['file']} has no coordinates")


def localized_descriptions(lines: DataFrame, zones: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Description readings with zone, local wall-clock time and its parts.

    Readings of stations without a zone are dropped (with
    ``on_malformed="fail"``, such a station or a malformed line raises).
    The zone join happens on header names (per file), so the readings are
    never joined or shuffled.
    """
    _check_mode(on_malformed)
    if on_malformed == "fail":
        fail_on_malformed(lines)
        fail_on_unplaced(lines, zones)
    return _cells(lines, zones).select(
        "file", "line_no", "pos", "station", "tz", "ts_utc", "ts_local",
        "year", "month", "day", "hour", "value",
    )


def localized_temperatures(lines: DataFrame, zones: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Numeric temperature readings with zone, local time and its parts.

    With ``on_malformed="fail"``, a malformed line, a non-numeric cell or a
    station without coordinates raises instead of being dropped.
    """
    _check_mode(on_malformed)
    if on_malformed == "fail":
        fail_on_malformed(lines, numeric=True)
        fail_on_unplaced(lines, zones)
    return (
        _cells(lines, zones, kelvin=True)
        .filter(F.col("kelvin").isNotNull())
        .select(
            "file", "line_no", "pos", "station", "tz", "ts_utc", "ts_local",
            "year", "month", "day", "hour", "kelvin",
        )
    )


def temperature_rejects(lines: DataFrame, lo: float = KELVIN_MIN, hi: float = KELVIN_MAX) -> DataFrame:
    """Per station: cells, not_number, too_low and too_high counts."""

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    k = F.col("kelvin")
    return (
        temperature_cells(lines)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            count_if(k.isNull()).alias("not_number"),
            count_if(k < lo).alias("too_low"),
            count_if(k > hi).alias("too_high"),
        )
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Station-hours with two or more readings: ``copies`` and sorted ``values``.

    Partial aggregation runs before the shuffle, so a hot station is
    combined map-side; the value set per station-hour is tiny.
    """
    return (
        readings.groupBy("station", "ts_utc")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("value")).alias("values"),
        )
        .filter(F.col("copies") >= 2)
    )
