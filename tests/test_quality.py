"""Neighbours, breaks, groups and forecasts against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from nimbus.operators import forecast as fc
from nimbus.operators.feed import condition_at_temperature
from nimbus.operators.grouping import climate_groups
from nimbus.operators.nearest import nearest_k
from nimbus.operators.quality import station_breaks
from nimbus.plans import batch


def away(a, b):
    (p, l), (q, m) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2)))


@pytest.mark.parametrize("n", [1, 3, 150])
def test_nearest_k_equals_all_pairs(spark, n):
    dice = random.Random(n)
    places = {f"s{k:03}": (dice.uniform(40, 44), dice.uniform(5, 9)) if dice.random() < 0.8 else (dice.uniform(-90, 90), dice.choice([-180.0, 179.5, 0.0])) for k in range(n)}
    # a crowded place, of which only the first names can be neighbours
    places |= {f"t{k:03}": (41.0, 6.0) for k in range(n // 3)}
    got = nearest_k(spark.createDataFrame([(s, *p) for s, p in places.items()], "station string, lat double, lon double"), 4)
    want = {(s, o[1]) for s in places for o in sorted((round(away(places[s], places[o]), 6), o) for o in places if o != s)[:4]}
    assert {(r["station"], r["neighbour"]) for r in got.collect()} == want


def test_breaks_are_found_and_steady_stations_left_alone(spark):
    dice = random.Random(2)
    rows = []
    for station, start, shift in [("moved", 2016 * 12 + 7, 5.0), ("colder", 2017 * 12 + 2, -4.0), ("steady", 0, 0.0), ("small", 2016 * 12 + 7, 2.0)]:
        for at in range(2017 * 12, 2019 * 12):
            change = dice.uniform(-0.3, 0.3) + (shift if start <= at < start + 12 else 0)
            rows.append((station, at // 12, at % 12 + 1, change))
    got = station_breaks(spark.createDataFrame([*rows, ("moved", 2016, 12, None)], "station string, year int, month int, change_kelvin double")).collect()
    found = {r["station"]: (r["year"], r["month"], round(r["shift_kelvin"])) for r in got}
    # only the changes since 2017 are known, and the earliest month that explains them counts
    assert found == {"moved": (2016, 8, 5), "colder": (2017, 3, -4)}


def check_groups(profiles: dict, got: list, k: int) -> None:
    groups: dict[int, list] = {}
    for r in got:
        groups.setdefault(r["group_no"], []).append(r["station"])
    assert sorted(groups) == list(range(1, min(k, len(set(map(tuple, profiles.values())))) + 1))
    assert sorted(r["station"] for r in got) == sorted(profiles)
    centres = {g: [sum(c) / len(c) for c in zip(*(profiles[s] for s in own))] for g, own in groups.items()}
    means = [sum(centres[g]) for g in sorted(centres)]
    assert means == sorted(means)
    wrong = 0
    for r in got:
        own = math.dist(profiles[r["station"]], centres[r["group_no"]])
        assert math.isclose(own, r["distance"], abs_tol=1e-9)
        wrong += own > min(math.dist(profiles[r["station"]], c) for c in centres.values()) + 1e-6
    assert wrong <= len(profiles) // 100


@pytest.mark.parametrize("n, k", [(120, 8), (5, 8), (1, 3)])
def test_groups_are_whole_and_near_their_centres(spark, n, k):
    dice = random.Random(n)
    profiles = {f"s{i}": [float(dice.randrange(4) * 10 + dice.random() * (n > 10)) for _ in range(12)] for i in range(n)}
    profiles["copy"] = profiles["s0"]
    frame = spark.createDataFrame(list(profiles.items()), "station string, profile array<double>")
    check_groups(profiles, climate_groups(frame, k).collect(), k)
    assert climate_groups(frame.limit(0), k).collect() == []


def test_forecast_sees_earlier_days_only(spark, scratch):
    dice, first = random.Random(1), dt.date(2016, 1, 1)
    warmth = {s: [280 + 10 * math.sin(d / 58) + dice.gauss(0, 3) for d in range(500)] for s in ("a", "b")}
    rows = [(s, first + dt.timedelta(d), k) for s, own in warmth.items() for d, k in enumerate(own) if d % 50]
    frame = lambda rows: spark.createDataFrame(rows, "station string, local_date date, kelvin double")
    fc.learn(fc.with_history(frame(rows).filter("local_date < '2017-01-01'")), f"{scratch}/model")
    ahead = lambda rows: fc.forecast(fc.with_history(frame(rows)).filter("local_date >= '2017-01-01'"), f"{scratch}/model")
    before = {(r["station"], r["local_date"]): r for r in ahead(rows).collect()}
    assert all(r["previous_kelvin"] == warmth[s][(d - first).days - 1] for (s, d), r in before.items())
    errors = fc.mean_errors(ahead(rows)).first()
    assert errors["days"] == len(before) and errors["forecast_error"] < 0.9 * errors["previous_error"]
    day = dt.date(2017, 2, 20)
    after = {(r["station"], r["local_date"]): r for r in ahead([(s, d, k + 30 * (d >= day)) for s, d, k in rows]).collect()}
    assert all(after[k]["forecast_kelvin"] == r["forecast_kelvin"] for k, r in before.items() if k[1] <= day)
    fc.learn(fc.with_history(frame(rows[:0])), f"{scratch}/empty")
    blank = fc.forecast(fc.with_history(frame(rows)), f"{scratch}/empty")
    assert blank.filter(F.abs(F.col("forecast_kelvin") - F.col("previous_kelvin")) > 1e-9).isEmpty()


def test_forecast_of_the_tables_beats_yesterday(spark, sf001, scratch):
    rows = batch.afternoon_temperature_forecast(spark, sf001, output=f"{scratch}/forecast")
    assert rows.filter("forecast_kelvin is null or isnan(forecast_kelvin)").isEmpty()
    errors = spark.read.parquet(f"{scratch}/forecast_errors").first()
    assert errors["days"] == rows.count() and errors["forecast_error"] <= 0.95 * errors["previous_error"]


def test_condition_holds_until_the_next_one(spark):
    t = lambda h: dt.datetime(2016, 1, 1) + dt.timedelta(hours=h)
    rows = [
        ("a", "temperature", t(0), "280"), ("a", "description", t(1), "fog"), ("a", "temperature", t(1), "281"), ("a", "description", t(2), ""),
        ("a", "description", t(3), None), ("a", "temperature", t(100), "282"), ("a", "temperature", t(101), "n/a"), ("b", "temperature", t(5), "283"),
    ]
    got = condition_at_temperature(spark.createDataFrame(rows, "station string, kind string, observed_at timestamp, value string")).collect()
    assert sorted((r["kelvin"], r["description"], r["age_seconds"]) for r in got if r["description"]) == [(281.0, "fog", 0.0), (282.0, "fog", 99 * 3600.0)]
    assert sorted(r["kelvin"] for r in got if r["description"] is None and r["age_seconds"] is None) == [280.0, 283.0]
