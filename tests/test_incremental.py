"""Restartable ingestion and dimension merges end equal to the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nimbus.operators import wide
from nimbus.plans import batch
from nimbus.plans import incremental as inc
from nimbus.sources.tables import read_table
from tests.compare import assert_same_rows


def test_description_ingest_survives_a_stopped_run(spark, sf0001, scratch, monkeypatch):
    lines = read_table(spark, sf0001, "description_lines")
    table = os.path.join(scratch, "readings")
    main = lines.filter(~F.col("file").endswith("_late.csv"))

    # first delivery: only the main files
    assert inc.ingest_new_files(main, table, "description") is not None
    # second delivery, but the run stops after writing readings, before commit
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(inc, "_commit", stop)
    with pytest.raises(RuntimeError):
        inc.ingest_new_files(lines, table, "description")
    monkeypatch.undo()
    partial = inc.ingested_readings(spark, table, "description")
    assert_same_rows(partial.collect(), wide.description_readings(main).collect())

    # restart, then a run with nothing new
    assert inc.ingest_new_files(lines, table, "description") is not None
    assert inc.ingest_new_files(lines, table, "description") is None
    got = inc.ingested_readings(spark, table, "description")
    assert_same_rows(got.collect(), batch.description_readings(spark, sf0001).collect())
    quarantine = inc.ingested_quarantine(spark, table)
    assert_same_rows(
        quarantine.collect(),
        wide.malformed_lines(lines).collect(),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_temperature_ingest_counts_rejects(spark, scratch, folder):
    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, sf0001, "temperature_lines")
    table = os.path.join(scratch, "temps")
    for f in [r["file"] for r in lines.select("file").distinct().collect()]:
        inc.ingest_new_files(lines.filter(F.col("file") <= f), table, "temperature")
    got = inc.ingested_readings(spark, table, "temperature")
    assert_same_rows(got.collect(), batch.temperature_readings(spark, sf0001).collect())
    rejects = inc.ingested_rejects(spark, table).filter(F.col("rejected") > 0)
    expected = batch.temperature_rejects(spark, sf0001).filter(F.col("not_number") > 0)
    assert_same_rows(rejects.collect(), expected.select("station", "not_number").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_merge_tracks_new_attribute_rows(spark, scratch, folder):
    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    attrs = read_table(spark, sf0001, "city_attributes")
    anchors = read_table(spark, sf0001, "zone_anchors")
    known = read_table(spark, sf0001, "known_countries")
    places = read_table(spark, sf0001, "places")
    table = os.path.join(scratch, "dim")
    cut = attrs.agg(F.max("row_no")).first()[0] // 2
    first = inc.merge_station_dimension(attrs.filter(F.col("row_no") <= cut), anchors, known, places, table)
    assert first is not None and first["inserted"] > 0
    inc.merge_station_dimension(attrs, anchors, known, places, table)
    assert inc.merge_station_dimension(attrs, anchors, known, places, table) is None
    got = inc.stored_dimension(spark, table)
    expected = batch.station_dimension(spark, sf0001)
    assert_same_rows(got.collect(), expected.collect())
