"""Raw file readers and result sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nimbus.operators import wide
from nimbus.sources import read_attribute_csv, read_wide_csv_lines, read_zone_anchor_file, write_result


def test_wide_csv_lines_numbered_across_splits(spark, scratch):
    path = os.path.join(scratch, "wide")
    os.makedirs(path)
    # two made-up wide files; the first is long enough to be split in many parts
    first = ["datetime,A,B"] + [f"2016-01-01 {h % 24:02d}:00:00,{h},x{h}" for h in range(3000)]
    second = ["datetime,B", "2016-01-02 00:00:00,7", "", "datetime,B"]
    for name, rows in (("a.csv", first), ("b.csv", second)):
        with open(os.path.join(path, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_wide_csv_lines(spark, path)
        got = {(os.path.basename(r["file"]), r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("a.csv", i + 1): v for i, v in enumerate(first)}
    want.update({("b.csv", i + 1): v for i, v in enumerate(second)})
    assert got == want
    readings = wide.description_readings(lines)
    assert readings.count() == 2 * 3000 + 1


def test_attribute_and_anchor_files(spark, scratch):
    attr = os.path.join(scratch, "cities.csv")
    with open(attr, "w") as fh:
        fh.write("City,Latitude,Longitude\nAlder,40,-75\nCity,Latitude,Longitude\nBirch,0,0,extra\n")
    rows = read_attribute_csv(spark, attr).orderBy("row_no").collect()
    assert [(r["city"], r["latitude"], r["longitude"]) for r in rows] == [
        ("Alder", "40", "-75"), ("City", "Latitude", "Longitude"), ("Birch", "0", "0")
    ]
    anchors = os.path.join(scratch, "zones.csv")
    with open(anchors, "w") as fh:
        fh.write("Europe/London;52;0\nEurope/Berlin;52;14\n")
    got = [(r["ord"], r["tz"], r["lat"], r["lon"]) for r in read_zone_anchor_file(spark, anchors).orderBy("ord").collect()]
    assert got == [(1, "Europe/London", 52.0, 0.0), (2, "Europe/Berlin", 52.0, 14.0)]


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_write_result_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame([(2016, ["a", "b"]), (2017, ["c"])], "year int, stations array<string>")
    out = os.path.join(scratch, f"out-{fmt}")
    write_result(df, out, fmt)
    if fmt == "csv":
        back = spark.read.option("header", "true").csv(out)
        got = sorted((int(r["year"]), r["stations"].split("|")) for r in back.collect())
    else:
        back = spark.read.format(fmt).load(out)
        got = sorted((int(r["year"]), list(r["stations"])) for r in back.collect())
    assert got == [(2016, ["a", "b"]), (2017, ["c"])]


def test_strict_mode_raises(spark):
    # made-up lines: one has an impossible date
    lines = spark.createDataFrame(
        [("f", 1, "datetime,A"), ("f", 2, "2017-01-01 00:00:00,280"), ("f", 3, "2017-02-30 00:00:00,1")],
        "file string, line_no bigint, line string",
    )
    assert wide.description_readings(lines).count() == 1
    with pytest.raises(ValueError, match="bad_time"):
        wide.description_readings(lines, on_malformed="fail")
    text = lines.filter(F.col("line_no") < 3).unionByName(
        lines.sparkSession.createDataFrame([("f", 3, "2017-01-01 01:00:00,abc")], lines.schema)
    )
    with pytest.raises(ValueError, match="not a number"):
        wide.temperature_readings(text, on_malformed="fail")


def test_strict_mode_raises_for_unplaced_station(spark):
    # made-up lines naming a station without coordinates
    lines = spark.createDataFrame(
        [("f", 1, "datetime,A,B"), ("f", 2, "2017-01-01 00:00:00,sky is clear,rain")],
        "file string, line_no bigint, line string",
    )
    zones = spark.createDataFrame([("A", "Europe/Berlin")], "station string, tz string")
    assert wide.localized_descriptions(lines, zones).count() == 1
    with pytest.raises(ValueError, match="no coordinates"):
        wide.localized_descriptions(lines, zones, on_malformed="fail")
