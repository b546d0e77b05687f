"""Hand-made rows covering each rule at its boundary."""

from __future__ import annotations

import datetime as dt

import pytest

from nimbus.functions.time import parse_utc, to_local_time
from nimbus.operators import persistence as ps
from nimbus.operators import seasonal as sn
from nimbus.operators import stations as st
from nimbus.operators import wide

LINES = "file string, line_no bigint, line string"

# Zone anchors made up for the tests: (ord, tz, lat, lon).
ANCHORS = [
    (1, "America/New_York", 41.0, -74.0),
    (2, "America/Los_Angeles", 34.0, -118.0),
    (3, "Asia/Jerusalem", 32.0, 35.0),
    (4, "Asia/Kathmandu", 28.0, 85.0),
    (5, "Pacific/Auckland", -37.0, 175.0),
    (6, "Pacific/Honolulu", 21.0, -158.0),
    (7, "Europe/London", 52.0, 0.0),
    (8, "Europe/Berlin", 52.0, 14.0),
]

# Station attribute rows made up for the tests, in file order.
ATTRIBUTES = [
    (1, "Alder", "40", "-75"),
    (2, "Birch", "0", "0"),
    (3, "City", "Latitude", "Longitude"),
    (4, "Birch", "35", "-117"),
    (5, "Cedar", " 31", "35"),
    (6, "St. Elm", "52", "7"),
    (7, "Fir", "-37", "-179"),
    (8, "Gum", "n/a", "10"),
    (9, "Hazel", None, "10"),
]


@pytest.fixture()
def coords(spark):
    attrs = spark.createDataFrame(ATTRIBUTES, "row_no bigint, city string, latitude string, longitude string")
    return st.station_coordinates(attrs)


@pytest.fixture()
def anchors(spark):
    return spark.createDataFrame(ANCHORS, "ord bigint, tz string, lat double, lon double")


def test_coordinates_latest_valid_row_wins(coords):
    got = {r["station"]: (r["lat"], r["lon"], r["row_no"]) for r in coords.collect()}
    assert got == {
        "Alder": (40.0, -75.0, 1),
        "Birch": (35.0, -117.0, 4),
        "Cedar": (31.0, 35.0, 5),
        "St. Elm": (52.0, 7.0, 6),
        "Fir": (-37.0, -179.0, 7),
    }


def test_zones_first_anchor_wins_ties_and_no_wrap(coords, anchors):
    got = {r["station"]: r["tz"] for r in st.station_zones(coords, anchors).collect()}
    assert got == {
        "Alder": "America/New_York",
        "Birch": "America/Los_Angeles",
        "Cedar": "Asia/Jerusalem",
        "St. Elm": "Europe/London",
        "Fir": "Pacific/Honolulu",
    }
    ties = st.zone_ties(coords, anchors).collect()
    assert [(r["station"], r["ords"], r["tz"]) for r in ties] == [("St. Elm", [7, 8], "Europe/London")]


def test_zone_overrides_take_precedence(spark, coords, anchors):
    fixed = spark.createDataFrame([("Alder", "America/Chicago")], "station string, tz string")
    got = {r["station"]: (r["tz"], r["ord"]) for r in st.station_zones(coords, anchors, fixed).collect()}
    assert got["Alder"] == ("America/Chicago", None)
    assert got["Cedar"] == ("Asia/Jerusalem", 3)


def test_wide_lines_dirt(spark):
    # a made-up wide file: repeated header, a repeated name, short/long/blank lines
    rows = [
        ("f.csv", 1, "datetime,Alder,St. Elm,Alder"),
        ("f.csv", 2, "2017-03-01 00:00:00,280.5,,281"),
        ("f.csv", 3, "datetime,Alder,St. Elm,Alder"),
        ("f.csv", 4, "2017-03-01 01:00:00,,279,"),
        ("f.csv", 5, "2017-03-01 02:00:00,282"),
        ("f.csv", 6, "2017-03-01 03:00:00,abc,278,283,999"),
        ("f.csv", 7, ",1,2,3"),
        ("f.csv", 8, ""),
        ("f.csv", 9, "2017-02-30 00:00:00,1,2,3"),
        ("g.csv", 2, "2017-03-01 00:00:00,5"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    cells = wide.description_readings(lines).collect()
    # seven non-empty cells on lines with a valid time; 999 has no column
    assert len(cells) == 7
    kelvin = wide.temperature_readings(lines)
    got = sorted((r["station"], r["kelvin"]) for r in kelvin.collect())
    assert got == [("Alder", 280.5), ("Alder", 281.0), ("Alder", 282.0), ("Alder", 283.0),
                   ("St. Elm", 278.0), ("St. Elm", 279.0)]
    reasons = {r["line_no"]: r["reason"] for r in wide.malformed_lines(lines).collect()}
    assert reasons == {5: "short", 6: "long", 7: "bad_time", 8: "blank", 9: "bad_time"}
    dups = wide.duplicate_header_stations(lines).collect()
    assert [(r["station"], r["occurrences"]) for r in dups] == [("Alder", 2)]


def test_strict_time_parsing(spark):
    df = spark.createDataFrame(
        [("2016-02-29 23:59:59",), ("2017-02-29 00:00:00",), ("2017-01-01 24:00:00",),
         ("2017-1-01 00:00:00",), ("2017-01-01 00:00:60",), (" 2017-01-01 00:00:00",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_utc("s")).collect()]
    assert got == [dt.datetime(2016, 2, 29, 23, 59, 59), None, None, None, None, None, None]


def test_local_time_daylight_saving(spark):
    cases = [
        ("America/New_York", dt.datetime(2017, 3, 12, 6), dt.datetime(2017, 3, 12, 1)),
        ("America/New_York", dt.datetime(2017, 3, 12, 7), dt.datetime(2017, 3, 12, 3)),
        ("America/New_York", dt.datetime(2017, 11, 5, 5), dt.datetime(2017, 11, 5, 1)),
        ("America/New_York", dt.datetime(2017, 11, 5, 6), dt.datetime(2017, 11, 5, 1)),
        ("America/Los_Angeles", dt.datetime(2017, 3, 1, 7), dt.datetime(2017, 2, 28, 23)),
        ("Asia/Jerusalem", dt.datetime(2016, 12, 31, 22), dt.datetime(2017, 1, 1, 0)),
        ("Asia/Kathmandu", dt.datetime(2017, 6, 1, 6), dt.datetime(2017, 6, 1, 11, 45)),
    ]
    df = spark.createDataFrame([(z, u) for z, u, _ in cases], "tz string, ts timestamp_ntz")
    got = [r[0] for r in df.select(to_local_time("ts", "tz")).collect()]
    assert got == [want for _, _, want in cases]


def _local_rows(station, year, months, days, rows_per_day, value="sky is clear", twice=False):
    out = []
    for m, n in zip(months, days):
        for d in range(1, n + 1):
            for h in range(rows_per_day):
                out.append((station, year, m, d, h, value))
                if twice:
                    out.append((station, year, m, d, h, value))
    return out


def test_persistent_condition_thresholds(spark):
    rows = []
    rows += _local_rows("edge", 2016, (3, 4, 5), (15, 15, 15), 18)
    rows += _local_rows("h17", 2016, (3, 4, 5), (30, 30, 30), 17)
    rows += _local_rows("d14", 2016, (3, 4, 5), (15, 14, 15), 18)
    rows += _local_rows("two", 2016, (3, 4), (30, 30), 18)
    rows += _local_rows("caps", 2016, (3, 4, 5), (15, 15, 15), 18, value="Sky is Clear")
    rows += _local_rows("split", 2016, (3, 4), (15, 15), 18) + _local_rows("split", 2017, (5,), (15,), 18)
    rows += _local_rows("twice", 2016, (3, 4, 5), (15, 15, 15), 9, twice=True)
    rows += _local_rows("spaced", 2016, (3, 4, 5), (15, 15, 15), 18, value="sky is clear ")
    local = spark.createDataFrame(rows, "station string, year int, month int, day int, hour int, value string")
    got = ps.persistent_condition(local).collect()
    assert [(r["year"], r["stations"]) for r in got] == [(2016, ["edge", "twice"])]
    stricter = ps.persistent_condition(local, min_hours=19).collect()
    assert stricter == []


def test_seasonal_ranking_edge_cases(spark):
    # (station, year, month, hour, kelvin): one summer and one winter reading per cell
    cells = {
        "A": (300, 280, 290, 280), "B": (295, 280, 310, 280), "C": (295, 280, 300, 280),
        "D": (255, 280, 305, 280), "E": (290, 280, None, None), "F": (299, None, 285, 280),
    }
    rows = []
    for s, (s17, w17, s16, w16) in cells.items():
        for year, summer, winter in ((2017, s17, w17), (2016, s16, w16)):
            if summer is not None:
                rows.append((s, year, 7, 12, float(summer)))
            if winter is not None:
                rows.append((s, year, 2, 15, float(winter)))
    # readings that must change nothing: wrong hours, May, 2015, out of range
    rows += [("A", 2017, 7, 11, 200.0), ("A", 2017, 7, 16, 200.0), ("A", 2017, 5, 12, 200.0),
             ("A", 2015, 7, 12, 200.0), ("A", 2017, 7, 12, 173.14), ("A", 2017, 7, 12, 373.16)]
    local = spark.createDataFrame(rows, "station string, year int, month int, hour int, kelvin double")
    countries = spark.createDataFrame(
        [("A", "X"), ("B", "X"), ("C", "X"), ("D", "X"), ("E", "Y"), ("F", "Y")], "station string, country string"
    )
    means = sn.seasonal_means(sn.afternoon_readings(local))
    top = sn.top_k_with_previous(sn.rank_in_country(means, countries))
    got = sorted((r["country"], r["rank"], r["station"], r["diff"], r["prev_rank"]) for r in top.collect())
    assert got == [
        ("X", 1, "A", 20.0, 4), ("X", 2, "B", 15.0, 1), ("X", 3, "C", 15.0, 3), ("Y", 1, "E", 10.0, None),
    ]
    nan_first = sn.top_k_with_previous(sn.rank_in_country(means, countries, nan_first=True)).collect()
    y = sorted((r["rank"], r["station"]) for r in nan_first if r["country"] == "Y")
    assert y == [(1, "F"), (2, "E")]


def test_overlapping_seasons_are_rejected(spark):
    local = spark.createDataFrame([], "station string, year int, month int, hour int, kelvin double")
    with pytest.raises(ValueError):
        sn.afternoon_readings(local, summer=(4, 5), winter=(1, 4))


def test_country_resolution_prefers_cache(spark, coords):
    known = spark.createDataFrame([("Alder", "Known")], "city string, country string")
    places = spark.createDataFrame(
        [(1, "p1", 40.0, -75.0, "West"), (2, "p2", 31.0, 35.0, "East"), (3, "p3", -37.0, 175.0, "South"),
         (4, "p4", 21.0, -158.0, "Mid"), (5, "p5", 40.0, -75.0, None)],
        "place_id bigint, name string, lat double, lon double, country string",
    )
    got = {r["station"]: (r["country"], r["source"]) for r in st.station_countries(coords, known, places).collect()}
    assert got["Alder"] == ("Known", "known")
    assert got["Birch"] == ("West", "place")
    assert got["Cedar"] == ("East", "place")
    assert got["Fir"] == ("South", "place")  # great circle wraps at +-180


def test_station_dimension_optional_inputs(spark, anchors):
    attrs = spark.createDataFrame(ATTRIBUTES, "row_no bigint, city string, latitude string, longitude string")
    known = spark.createDataFrame([("Alder", "Known")], "city string, country string")
    places = spark.createDataFrame(
        [(1, "p1", 40.0, -75.0, "West"), (2, "p2", 31.0, 35.0, "East")],
        "place_id bigint, name string, lat double, lon double, country string",
    )
    cache_only = {r["station"]: r["country"] for r in st.station_dimension(attrs, anchors, known).collect()}
    assert cache_only["Alder"] == "Known" and cache_only["Cedar"] is None
    places_only = {r["station"]: r["country"] for r in st.station_dimension(attrs, anchors, places=places).collect()}
    assert places_only["Alder"] == "West" and places_only["Cedar"] == "East"
    bare = {r["station"]: (r["tz"], r["country"]) for r in st.station_dimension(attrs, anchors).collect()}
    assert bare["Cedar"] == ("Asia/Jerusalem", None) and len(bare) == 5
