"""Headline reports from raw files, and their delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbus.plans import batch, reports
from nimbus.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def csv_files(spark, sf0001, scratch):
    """The line and attribute tables of a data folder, written back as the CSV files they came from."""
    paths = {}
    for kind in ("description", "temperature"):
        lines = read_table(spark, sf0001, f"{kind}_lines").toPandas().drop_duplicates(["file", "line_no"])
        paths[kind] = []
        for k, (_, part) in enumerate(lines.groupby("file")):
            path = f"{scratch}/{kind}-{k}.csv"
            with open(path, "w", newline="") as out:
                out.write("".join(line + "\n" for line in part.sort_values("line_no")["line"]))
            paths[kind].append(path)
    return paths


def test_reports_from_csv_equal_the_single_jobs_and_replace_each_other(spark, sf0001, csv_files, scratch):
    output = f"{scratch}/reports"
    first = _rows(reports.weather_reports_from_files(spark, sf0001, output=output))
    again = reports.weather_reports_from_files(spark, sf0001, csv_files["description"], csv_files["temperature"], output=output)
    assert _rows(again) == first == _rows(reports.delivered_reports(spark, output))

    clear = batch.persistent_clear_sky(spark, sf0001).select("year", F.explode("stations").alias("station"))
    contrast = batch.seasonal_contrast_top3(spark, sf0001).select("country", "rank", "station", "diff", "prev_rank")
    assert _rows(clear) == _rows(again.where("report = 'persistent_clear_sky'").select("year", "station"))
    assert _rows(contrast) == _rows(again.where("report = 'seasonal_contrast'").select("country", "rank", "station", "diff", "prev_rank"))
    assert len(first) > 0


def test_no_delivery_gives_no_rows(spark, scratch):
    assert reports.delivered_reports(spark, f"{scratch}/none").count() == 0
