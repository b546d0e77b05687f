"""Approximate answers stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from nimbus.functions.time import utc_hour
from nimbus.plans import batch
from nimbus.sources.tables import read_table


def test_afternoon_medians_rank_error(spark, sf001):
    approx = {
        (r["station"], r["year"], r["season"]): (r["n"], r["median_kelvin"])
        for r in batch.approx_afternoon_medians(spark, sf001).collect()
    }
    exact = (
        batch.valid_afternoon_temperatures(spark, sf001)
        .groupBy("station", "year", "season")
        .agg(F.array_sort(F.collect_list("kelvin")).alias("xs"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        xs = r["xs"]
        n, m = approx[(r["station"], r["year"], r["season"])]
        assert n == len(xs)
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        ranks = [j + 1 for j, x in enumerate(xs) if x == m]
        assert ranks and min(abs(j - target) for j in ranks) <= slack


def test_feed_hours_relative_error(spark, sf001):
    approx = {r["station"]: (r["rows"], r["hours"]) for r in batch.approx_feed_hours_per_station(spark, sf001).collect()}
    feed = read_table(spark, sf001, "station_feed")
    exact = feed.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(utc_hour("observed_at")).alias("hours"),
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        rows, hours = approx[r["station"]]
        assert rows == r["rows"]
        assert abs(hours - r["hours"]) <= 0.02 * r["hours"]
