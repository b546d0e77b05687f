"""Tables of any size are cut into tasks whose cells or pairs fit into memory."""

from __future__ import annotations

import contextlib
import io
import json
import os
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nimbus.functions.time import full_hour
from nimbus.operators import climate as cl
from nimbus.operators import nearest
from nimbus.operators import quality as ql
from nimbus.plans import batch
from nimbus.sources.tables import dealt_by_hour, read_table
from tests.conftest import ROOT


@pytest.fixture()
def folder(spark, scratch):
    """Four stations over four months of 2016, half of the hours in a second file."""
    line = F.concat_ws(",", F.date_format(F.timestamp_seconds(F.lit(1_451_606_400) + F.col("id") * 3600), "yyyy-MM-dd HH:mm:ss"), *[F.lit(str(280 + n)) for n in range(4)])
    data = spark.range(2900).select(F.when(F.col("id") % 2 == 0, "a.csv").otherwise("b.csv").alias("file"), (F.col("id") + 2).alias("line_no"), line.alias("line"))
    header = spark.createDataFrame([(f, 1, "datetime,A,B,C,D") for f in ("a.csv", "b.csv")], data.schema)
    for kind in ("temperature", "description"):
        data.union(header).coalesce(1).write.parquet(f"{scratch}/{kind}_lines.parquet")
    spark.createDataFrame([(n, s, str(10 * n), "20") for n, s in enumerate("ABCD", 1)], "row_no long, city string, latitude string, longitude string").write.parquet(f"{scratch}/city_attributes.parquet")
    spark.createDataFrame([(1, "Europe/Paris", 48.0, 2.0)], "ord long, tz string, lat double, lon double").write.parquet(f"{scratch}/zone_anchors.parquet")
    return scratch


def test_tasks_follow_the_size_of_the_table(spark, folder):
    lines = dealt_by_hour(read_table(spark, folder, "temperature_lines"), task_bytes=500)
    placed = lines.select(full_hour("ts_utc").alias("hour"), F.spark_partition_id().alias("task")).distinct()
    assert lines.count() == 2902
    assert placed.select("task").distinct().count() > 2 * spark.sparkContext.defaultParallelism
    assert placed.count() == placed.select("hour").distinct().count()


def test_a_task_writes_few_months(spark, folder, scratch):
    table = f"{scratch}/table"
    assert batch.localized_temperatures(spark, folder, table).count() == 2900 * 4
    files = sum(f.endswith(".parquet") for _, _, names in os.walk(table) for f in names)
    assert files <= spark.sparkContext.defaultParallelism + 4


WRITE_WITH_LITTLE_MEMORY = """
import sys
from pyspark.sql import SparkSession
from nimbus.plans import batch
folder, table, events = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": f"{table}-checkpoints", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{events}",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.shuffle.spill.numElementsForceSpillThreshold": "1000"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
batch.localized_temperatures(spark, folder, table)
spark.stop()
"""


def test_writing_months_spills_no_cells(folder, scratch):
    """Sorts here spill after 1000 rows; a task holds about 5800 cells."""
    events = tempfile.mkdtemp(prefix="nimbus-test-events-")
    subprocess.run([sys.executable, "-c", WRITE_WITH_LITTLE_MEMORY, folder, f"{scratch}/table", events], check=True, cwd=ROOT, timeout=300)
    log = [json.loads(row) for name in os.listdir(events) for row in open(f"{events}/{name}", encoding="utf-8")]
    tasks = [e["Task Metrics"] for e in log if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) >= 2900 * 4
    assert sum(t["Disk Bytes Spilled"] for t in tasks) == 0


def _shuffles(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return "\n".join(row for row in text.getvalue().splitlines() if "Exchange hashpartitioning" in row)


CELLS_STAY = {
    "last_delivered": lambda spark, d: cl.last_delivered(batch._localized_descriptions(spark, d), "ts_utc", ["value"]),
    "hours": batch._file_hours,
    "coverage": batch.station_month_coverage,
}


@pytest.mark.parametrize("case", CELLS_STAY)
def test_cells_of_an_hour_meet_without_a_shuffle(spark, folder, case):
    shuffles = _shuffles(CELLS_STAY[case](spark, folder))
    assert "ts_utc" not in shuffles and "hour" not in shuffles


def test_days_meet_their_neighbours_without_a_shuffle_of_pairs(spark):
    """B is compared with but compares with nobody; C has no temperature."""
    hours = spark.createDataFrame(
        [(s, datetime(2016, 1, d, h), k + d) for d in (1, 2) for h in (0, 5) for s, k in (("A", 280.0), ("B", 277.0))] + [("A", datetime(2016, 1, 3), 300.0)],
        "station string, hour_utc timestamp_ntz, kelvin double",
    )
    drift = ql.sensor_drift(hours, spark.createDataFrame([("A", "B"), ("A", "C"), ("C", "A")], "station string, neighbour string"))
    assert [tuple(r) for r in drift.collect()] == [("A", 2016, 1, 4, 3.0, None)]
    assert "neighbour" not in _shuffles(drift) and "host" not in _shuffles(drift)


def test_breaks_need_no_shuffle_of_pairs(spark, folder):
    """Small tables would be broadcast, which hides how large ones are joined."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        shuffles = _shuffles(batch.station_breaks(spark, folder))
    finally:
        spark.conf.set(key, before)
    assert "neighbour" not in shuffles and "host" not in shuffles


def test_hours_stay_where_they_are_when_stations_are_many(spark, folder):
    """With no automatic broadcast, the list of stations counts as a long one."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        hours = batch._placed_hours(spark, folder, batch._coords(spark, folder))
        assert "station" not in _shuffles(hours)
    finally:
        spark.conf.set(key, before)
    assert hours.count() == 2900 * 4


def test_cells_of_the_grid_fit_the_number_of_places():
    """Places in reach of a station stay about as many, however large the gazetteer."""
    for n in (10**6, 10**8):
        size, *blocks = nearest.cell_sizes("sphere", n)
        assert n * 9 * size**2 / nearest.DOMAIN_AREA["sphere"] < 30
        assert blocks[-1] == nearest.SPHERE_CELLS[-1]


@pytest.mark.parametrize("metric", ["planar", "sphere"])
def test_small_cells_find_the_nearest(spark, metric):
    right = spark.range(20_000).select(F.col("id").alias("n"), (F.rand(1) * 60).alias("lat"), (F.rand(2) * 90).alias("lon")).localCheckpoint()
    left = spark.createDataFrame([("in", 30.0, 40.0), ("edge", 61.0, 91.0), ("far", -80.0, -170.0)], "k string, lat double, lon double")
    find = lambda cells: sorted(map(tuple, nearest.nearest_neighbour(left, right, left_key="k", metric=metric, order_col="n", right_cols=[], cells=cells).collect()))
    usual = nearest.PLANAR_CELLS if metric == "planar" else nearest.SPHERE_CELLS
    assert find(nearest.cell_sizes(metric, 10**6)) == find(usual)
