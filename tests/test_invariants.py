"""Invariants: raw CSV and Parquet agree, partitioning does not matter,
parameters behave monotonically and match a brute-force count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nimbus.operators import persistence as ps
from nimbus.operators import wide
from nimbus.plans import batch
from nimbus.sources import read_wide_csv_lines
from nimbus.sources.tables import read_table
from tests.compare import assert_same_rows


def test_csv_files_give_the_same_readings(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "description_lines")
    files = [r["file"] for r in lines.select("file").distinct().collect()]
    root = os.path.join(scratch, "csv")
    for f in files:
        rows = lines.filter(F.col("file") == f).orderBy("line_no").collect()
        path = os.path.join(root, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(r["line"] for r in rows) + "\n")
    raw = read_wide_csv_lines(spark, os.path.join(root, "*", "*.csv"))
    prefix = "file:" + root + "/"
    raw = raw.withColumn("file", F.expr(f"substring(file, {len(prefix) + 1})"))
    assert_same_rows(
        wide.description_readings(raw).collect(), wide.description_readings(lines).collect()
    )


def test_results_ignore_input_partitioning(spark, sf0001):
    lines = read_table(spark, sf0001, "temperature_lines")
    shuffled = lines.repartition(13, "line")
    assert_same_rows(
        wide.temperature_readings(shuffled).collect(), wide.temperature_readings(lines).collect()
    )


def _brute_force(local_pdf, condition, min_hours, min_days, months):
    hits = local_pdf[(local_pdf["value"] == condition) & (local_pdf["month"].isin(months))]
    days = hits.groupby(["station", "year", "month", "day"]).size()
    days = days[days >= min_hours].reset_index()
    per_month = days.groupby(["station", "year", "month"]).size()
    per_month = per_month[per_month >= min_days].reset_index()
    covered = per_month.groupby(["station", "year"]).size()
    covered = covered[covered == len(set(months))].reset_index()
    return {
        int(y): sorted(g["station"].tolist(), key=lambda s: s.encode())
        for y, g in covered.groupby("year")
    }


def test_persistent_condition_parameters(spark, sf001):
    local = batch.localized_descriptions(spark, sf001)
    pdf = local.select("station", "year", "month", "day", "value").toPandas()
    previous = None
    for params in [
        ("sky is clear", 1, 4, (3, 4, 5)),
        ("sky is clear", 6, 4, (3, 4, 5)),
        ("sky is clear", 6, 10, (3, 4, 5)),
        ("light rain", 1, 2, (1, 11)),
        ("sky is clear", 12, 10, (7,)),
    ]:
        cond, h, n, months = params
        got = {r["year"]: list(r["stations"]) for r in ps.persistent_condition(local, cond, h, n, months).collect()}
        assert got == _brute_force(pdf, cond, h, n, months), params
        if previous is not None and previous[0][0] == cond and previous[0][3] == months:
            # raising a threshold never adds a station
            for y, stations in got.items():
                assert set(stations) <= set(previous[1].get(y, [])), params
        previous = (params, got)
