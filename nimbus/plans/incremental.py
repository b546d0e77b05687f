"""Restartable, incremental maintenance of stored tables.

File ingestion
--------------
Wide files arrive over time.  Each run ingests only the files that no
completed run has ingested and appends their readings.  A run

1. pins the set of new files (checkpointed, so files arriving during the run
   wait for the next one),
2. reads only their lines and writes their readings, quarantined lines (and,
   for temperatures, rejected cell counts) into folders named by a fresh run
   id,
3. commits by appending the run's file list to the ingestion log, as one
   small file.

Readers only see runs present in the log, so a run stopped at any point
leaves no visible trace and its files are ingested again by the next run:
every ``(file, line_no, pos)`` appears exactly once.  Nothing is deleted.

Station dimension merge
-----------------------
The dimension is recomputed from its inputs and compared with the stored
version; when a station was inserted, changed or removed, a new snapshot is
written and then committed together with the merged input positions.  New
input rows that change nothing are committed as well, on the former snapshot.
The stored table is the snapshot of the highest merge number.

The jobs over a data folder keep their tables below the session's checkpoint
folder, or in ``state`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nimbus.operators import stations as st
from nimbus.operators import wide
from nimbus.runtime import checkpoint_root, folder_key, fresh_name, state_dir
from nimbus.sources.files import read_wide_csv_lines
from nimbus.sources.tables import read_table

_LOG = "_ingested"
_PARTS = "parts"


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def _committed_runs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return _read_or_none(spark, f"{table_dir}/{_LOG}", "file string, run_id string")


def ingest_new_files(lines: DataFrame, table_dir: str, kind: str) -> str | None:
    """Ingest the files of ``lines`` not yet in ``table_dir``; return the run id.

    ``kind`` is ``"description"`` or ``"temperature"``.  Returns ``None`` when
    there is no new file.  The file list comes from two narrow columns; the
    lines are filtered by file name inside the scan, which skips the row
    groups of files ingested before.
    """
    if kind not in ("description", "temperature"):
        raise ValueError(f"unknown kind: {kind}")
    spark = lines.sparkSession
    checkpoint_root(spark)
    done = _committed_runs(spark, table_dir)
    files = lines.groupBy("file").agg(F.min("line_no").alias("first_line"))
    if done is not None:
        files = files.join(done.select("file"), "file", "left_anti")
    new = files.checkpoint(eager=True)
    # a file without its header line can't be read yet: it stays new, and
    # only its malformed lines are quarantined
    pinned = new.filter(F.col("first_line") == 1).select("file")
    # names of arrived files only, as many as Spark's driver lists for a scan
    names = [r["file"] for r in new.select("file").collect()]
    if not names:
        return None
    run_id = fresh_name("run")
    classified = wide.classified_lines(lines.filter(F.col("file").isin(names)))
    parts = wide.ingested_parts(classified, kind, ["blank", "bad_time", "short", "long"])
    parts.write.partitionBy("part").parquet(f"{table_dir}/{_PARTS}/run_id={run_id}")
    return run_id if _commit(pinned, table_dir, run_id) else None


def _commit(files: DataFrame, table_dir: str, run_id: str) -> int:
    """Make a run's rows visible by one small file that lists its ``files``, and return their number.

    A run that only quarantined lines lists no name.
    """
    ingested = files.count()
    log = files if ingested else files.sparkSession.createDataFrame([(None,)], "file string")
    log.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("append").parquet(f"{table_dir}/{_LOG}")
    return ingested


def ingest_new_csv_files(spark: SparkSession, path: str | list[str], table_dir: str, kind: str) -> str | None:
    """Like :func:`ingest_new_files`, for raw wide files at ``path``.

    The folder listing is compared with the log first (no file is opened for
    that), so only new files are read.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("file"))
    done = _committed_runs(spark, table_dir)
    if done is not None:
        listed = listed.join(done.select("file"), "file", "left_anti")
    paths = [r["path"] for r in listed.select("path").collect()]
    return ingest_new_files(read_wide_csv_lines(spark, paths), table_dir, kind) if paths else None


def _committed(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    """Rows of one part, of committed runs only."""
    schema = (
        "file string, line_no bigint, pos int, station string, ts_utc timestamp_ntz, value string, kelvin double, "
        "reason string, run_id string, part string"
    )
    runs = _committed_runs(spark, table_dir)
    data = _read_or_none(spark, f"{table_dir}/{_PARTS}", schema)
    if runs is None or data is None:
        return spark.createDataFrame([], schema)
    return data.filter(F.col("part") == part).join(runs.select("run_id").distinct(), "run_id", "left_semi")


def ingested_readings(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    """The readings table: rows of committed runs only."""
    columns = wide.READING_COLUMNS if kind == "description" else wide.TEMPERATURE_COLUMNS
    return _committed(spark, table_dir, "readings").select(*columns)


def ingested_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined lines of committed runs."""
    # lines of a file without a header come again with every run
    return _committed(spark, table_dir, "quarantine").select("file", "line_no", "reason", F.col("value").alias("line")).distinct()


def ingested_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected (non-numeric) temperature cells per station, committed runs."""
    return _committed(spark, table_dir, "rejects").groupBy("station").agg(F.count("*").alias("rejected"))


def incremental_description_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Ingest newly arrived description files; return the readings table."""
    table_dir = state or state_dir(spark, "ingest", folder_key(data_dir), "description")
    ingest_new_files(read_table(spark, data_dir, "description_lines"), table_dir, "description")
    return ingested_readings(spark, table_dir, "description")


def incremental_temperature_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Ingest newly arrived temperature files; return the temperature table."""
    table_dir = state or state_dir(spark, "ingest", folder_key(data_dir), "temperature")
    ingest_new_files(read_table(spark, data_dir, "temperature_lines"), table_dir, "temperature")
    return ingested_readings(spark, table_dir, "temperature")


# ------------------------------------------------------ dimension merge

_DIM_COLUMNS = ["station", "lat", "lon", "tz", "country"]
_DIM_SCHEMA = "station string, lat double, lon double, tz string, country string"
_COMMITS = "_commits"
_POSITIONS = ["max_attribute_row", "attribute_rows", "known_rows", "place_rows", "anchor_rows"]
_COMMIT_SCHEMA = (
    "merge_no bigint, version string, inserted bigint, updated bigint, removed bigint, "
    + ", ".join(f"{c} bigint" for c in _POSITIONS)
)


def _last_merge(spark: SparkSession, table_dir: str) -> Row | None:
    commits = _read_or_none(spark, f"{table_dir}/{_COMMITS}", _COMMIT_SCHEMA)
    return None if commits is None else commits.orderBy(F.col("merge_no").desc(), "version").first()


def stored_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed snapshot of the station dimension."""
    last = _last_merge(spark, table_dir)
    if last is None:
        return spark.createDataFrame([], _DIM_SCHEMA)
    return spark.read.schema(_DIM_SCHEMA).parquet(f"{table_dir}/snapshots/{last['version']}")


def merge_station_dimension(
    attributes: DataFrame,
    anchors: DataFrame,
    known: DataFrame,
    places: DataFrame,
    table_dir: str,
) -> dict[str, int] | None:
    """Merge the current inputs into the stored dimension.

    Returns the change counts of a committed merge (all 0 when new input rows
    changed no station), or ``None`` when there was nothing new to merge.
    """
    spark = attributes.sparkSession
    checkpoint_root(spark)
    fresh = st.station_dimension(attributes, anchors, known, places).select(*_DIM_COLUMNS)
    fresh = fresh.checkpoint(eager=True)
    stored = stored_dimension(spark, table_dir)
    old = stored.select(*[F.col(c).alias(f"o_{c}") for c in _DIM_COLUMNS])
    cmp = fresh.join(old, fresh["station"] == old["o_station"], "full_outer")
    same = F.lit(True)
    for c in _DIM_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    counts = cmp.agg(
        F.count(F.when(F.col("o_station").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("station").isNotNull() & F.col("o_station").isNotNull() & ~same, 1)).alias("updated"),
        F.count(F.when(F.col("station").isNull(), 1)).alias("removed"),
    ).first()
    changes = {k: int(counts[k]) for k in ("inserted", "updated", "removed")}
    rows = attributes.agg(F.max("row_no"), F.count(F.lit(1))).first()
    positions = [rows[0], rows[1], known.count(), places.count(), anchors.count()]
    last = _last_merge(spark, table_dir)
    changed = last is None or any(changes.values())
    if not changed and positions == [last[c] for c in _POSITIONS]:
        return None
    version = fresh_name("v") if changed else last["version"]
    if changed:
        fresh.write.parquet(f"{table_dir}/snapshots/{version}")
    merge_no = 1 if last is None else last["merge_no"] + 1
    commit = spark.createDataFrame([(merge_no, version, *changes.values(), *positions)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir}/{_COMMITS}")
    return changes


def station_dimension_merge(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Merge the data folder's inputs into the stored dimension; return it."""
    table_dir = state or state_dir(spark, "dimension", folder_key(data_dir))
    merge_station_dimension(
        read_table(spark, data_dir, "city_attributes"),
        read_table(spark, data_dir, "zone_anchors"),
        read_table(spark, data_dir, "known_countries"),
        read_table(spark, data_dir, "places"),
        table_dir,
    )
    return stored_dimension(spark, table_dir)
