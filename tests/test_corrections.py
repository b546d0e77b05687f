"""Corrections that remove a reading, files without a header, and ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nimbus.functions.geo import great_circle_km, unit_vector
from nimbus.operators import nearest
from nimbus.operators import seasonal as sn
from nimbus.operators import wide
from nimbus.plans import batch, incremental
from nimbus.sources.tables import TABLE_SCHEMAS
from nimbus.streaming import feed as sf


def test_streamed_views_forget_removed_readings(spark, scratch):
    # made-up deliveries: the second sets one hour's only value to null, the third the other's to an invalid one
    at = [dt.datetime(2017, 7, 1, 12), dt.datetime(2017, 7, 2, 12)]
    deliveries = [[(at[0], "300"), (at[1], "301")], [(at[0], None)], [(at[1], "0")]]
    zones = spark.createDataFrame([("A", "UTC")], "station string, tz string")
    left = []
    for k, rows in enumerate(deliveries):
        rows = [("A", t, "temperature", v, t + dt.timedelta(minutes=k)) for t, v in rows]
        spark.createDataFrame(rows, TABLE_SCHEMAS["station_feed"]).coalesce(1).write.parquet(f"{scratch}/in/d{k}")
        sf.on_time_hourly_stream(sf.feed_stream(spark, f"{scratch}/in/*"), f"{scratch}/hours")
        sf.seasonal_partials_stream(sf.feed_stream(spark, f"{scratch}/in/*"), zones, f"{scratch}/days")
        hours = sf.on_time_hourly_view(spark, f"{scratch}/hours").collect()
        left.append((sorted(r["mean_kelvin"] for r in hours), [r["summer_mean"] for r in sf.seasonal_means_view(spark, f"{scratch}/days").collect()]))
    assert left == [([300.0, 301.0], [300.5]), ([301.0], [301.0]), ([], [])]


def test_equal_readings_in_any_order_rank_by_name(spark):
    values = [290.1, 290.2, 290.30000000000001, 299.7, 0.1 + 290, 173.15, 373.15] * 5
    rows = [(s, 2017, k, season) for s, order in (("B", values), ("A", values[::-1]), ("C", sorted(values))) for k in order for season in ("summer", "winter")]
    rows += [(s, 2017, 300.7, "summer") for s in "ABC"]
    countries = spark.createDataFrame([(s, "X") for s in "ABC"], "station string, country string")
    for parts in (1, 2, 3, 5):
        kept = spark.createDataFrame(rows, "station string, year int, kelvin double, season string").repartition(parts)
        ranked = sorted(sn.rank_in_country(sn.seasonal_means(kept), countries).collect(), key=lambda r: r["rank"])
        assert [r["station"] for r in ranked] == ["A", "B", "C"] and len({r["diff"] for r in ranked}) == 1


def test_file_without_header_is_quarantined_and_stays_new(spark, scratch):
    # made-up files; b.csv arrives without its first line
    a = [("a.csv", 1, "datetime,X"), ("a.csv", 2, "2017-01-01 00:00:00,fog"), ("a.csv", 3, "")]
    b = [("b.csv", 2, "2017-01-01 01:00:00,rain"), ("b.csv", 3, "never,rain")]
    table = lambda rows: spark.createDataFrame(rows, TABLE_SCHEMAS["description_lines"])
    bad = [("a.csv", 3, "blank", ""), ("b.csv", 3, "bad_time", "never,rain")]
    assert sorted(map(tuple, wide.malformed_lines(table(a + b)).collect())) == bad
    read = lambda: sorted(r["value"] for r in incremental.ingested_readings(spark, f"{scratch}/t", "description").collect())
    assert incremental.ingest_new_files(table(a + b), f"{scratch}/t", "description")
    assert read() == ["fog"] and incremental.ingest_new_files(table(a + b), f"{scratch}/t", "description") is None
    assert incremental.ingest_new_files(table(a + [("b.csv", 1, "datetime,Y"), *b]), f"{scratch}/t", "description")
    assert read() == ["fog", "rain"]
    assert sorted(map(tuple, incremental.ingested_quarantine(spark, f"{scratch}/t").collect())) == bad
    # alone, it is quarantined as well
    assert incremental.ingest_new_files(table(b), f"{scratch}/u", "description") is None
    assert sorted(map(tuple, incremental.ingested_quarantine(spark, f"{scratch}/u").collect())) == bad[1:]


def test_streamed_days_follow_the_zones(spark, scratch):
    # made-up feed: B has no zone at first, A moves by 12 hours, then B loses its zone again
    at = dt.datetime(2017, 7, 1, 12)
    rows = [(s, at, kind, v, at) for s in "AB" for kind, v in (("temperature", "300"), ("description", "sky is clear"))]
    spark.createDataFrame(rows, TABLE_SCHEMAS["station_feed"]).coalesce(1).write.parquet(f"{scratch}/in/d0")
    seen = []
    for zones in ([("A", "UTC")], [("A", "Etc/GMT-12"), ("B", "UTC")], [("A", "UTC")]):
        zones = spark.createDataFrame(zones, "station string, tz string")
        sf.clear_hours_stream(sf.feed_stream(spark, f"{scratch}/in/*"), zones, f"{scratch}/clear")
        sf.seasonal_partials_stream(sf.feed_stream(spark, f"{scratch}/in/*"), zones, f"{scratch}/means")
        days = sorted((r["station"], r["day"]) for r in sf.clear_hours_view(spark, f"{scratch}/clear", 1).collect())
        seen.append((days, sorted(r["station"] for r in sf.seasonal_means_view(spark, f"{scratch}/means").collect())))
    assert seen == [([("A", 1)], ["A"]), ([("A", 2), ("B", 1)], ["B"]), ([("A", 1)], ["A"])]


def test_only_new_csv_files_are_read(spark, scratch):
    # made-up files; the first is damaged after its run, so reading it again would add a reading
    read = lambda: sorted(r["value"] for r in incremental.ingested_readings(spark, f"{scratch}/t", "description").collect())
    for name, value in (("a 1.csv", "fog"), ("b.csv", "rain")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(f"datetime,X\n2017-01-01 00:00:00,{value}\n")
        assert incremental.ingest_new_csv_files(spark, f"{scratch}/*.csv", f"{scratch}/t", "description")
        with open(f"{scratch}/{name}", "a") as f:
            f.write("2017-01-01 01:00:00,snow\n")
    assert read() == ["fog", "rain"]
    assert incremental.ingest_new_csv_files(spark, f"{scratch}/*.csv", f"{scratch}/t", "description") is None


def test_merge_records_rows_that_change_nothing(spark, scratch):
    tables = {
        "city_attributes": [(1, "A", "1", "1")], "zone_anchors": [(1, "UTC", 0.0, 0.0)],
        "known_countries": [("A", "X")], "places": [(1, "p", 0.0, 0.0, "X")],
    }
    inputs = [spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in tables.items()]
    again = inputs[0].union(spark.createDataFrame([(2, "A", "1", "1")], TABLE_SCHEMAS["city_attributes"]))
    merge = lambda attributes: incremental.merge_station_dimension(attributes, *inputs[1:], f"{scratch}/d")
    assert merge(inputs[0])["inserted"] == 1
    assert merge(again) == {"inserted": 0, "updated": 0, "removed": 0}
    assert merge(again) is None and incremental.stored_dimension(spark, f"{scratch}/d").count() == 1


def test_remote_stations_meet_few_places(spark):
    # a dense square of places and one station in mid-ocean, thousands of kilometres away
    places = spark.range(40_000).select("id", (F.col("id") % 200 / 10).alias("lat"), (F.floor(F.col("id") / 200) / 10).alias("lon"))
    station = spark.createDataFrame([("buoy", -30.0, -140.0)], "station string, lat double, lon double")
    got = nearest.nearest_neighbour(station, places, left_key="station", metric="sphere", order_col="id", right_cols=["id"]).first()
    away = great_circle_km(F.lit(-30.0), F.lit(-140.0), F.col("lat"), F.col("lon"))
    assert got["id"] == places.orderBy(away, "id").first()["id"]
    size, grid = nearest.SPHERE_CELLS[0], ["_c0", "_c1", "_c2"]
    cells = places.select("id", *[F.floor(v / size).alias(g) for v, g in zip(unit_vector(F.col("lat"), F.col("lon")), grid)])
    x = unit_vector(F.lit(-30.0), F.lit(-140.0))
    pending = spark.range(1).select(F.lit("buoy").alias("_lk"), *[v.alias(f"_l{i}") for i, v in enumerate(x)])
    reach = nearest.cells_in_reach(pending, cells.select(*grid).distinct(), ["_l0", "_l1", "_l2"], nearest.SPHERE_CELLS)
    assert 0 < cells.join(reach, grid).count() < 4_000


def test_seasonal_contrast_parameters(spark, scratch):
    # made-up readings of three stations at UTC; C has no winter
    header = "datetime,A,B,C"
    table = {
        "2015-05-01 09:00:00": "310,300,305", "2015-11-01 09:00:00": "300,280,", "2014-05-01 09:00:00": "300,290,",
        "2014-11-01 09:00:00": "280,285,", "2015-05-01 12:00:00": "400,200,", "2015-05-02 09:00:00": "500,,",
    }
    lines = [("t.csv", 1, header)] + [("t.csv", i, f"{t},{v}") for i, (t, v) in enumerate(table.items(), 2)]
    data = {
        "temperature_lines": lines, "city_attributes": [(i, s, "0", "0") for i, s in enumerate("ABC")],
        "zone_anchors": [(1, "UTC", 0.0, 0.0)], "known_countries": [("A", "X"), ("B", "X"), ("C", "Y")],
        "geocoder_replies": [],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")

    def ranks(**other):
        given = {"year": 2015, "summer": (5,), "winter": (11,), "hours": (9, 9), "valid": (173.15, 373.15)} | other
        rows = batch.seasonal_contrast(spark, scratch, **given).collect()
        return sorted((r["country"], r["rank"], r["station"], r["prev_rank"]) for r in rows)

    assert ranks() == [("X", 1, "B", 2), ("X", 2, "A", 1)]
    assert ranks(k=1) == [("X", 1, "B", 2)]
    assert ranks(year=2014, previous_year=2015) == [("X", 1, "A", 2), ("X", 2, "B", 1)]
    assert ranks(summer=(11,), winter=(5,)) == [("X", 1, "A", 2), ("X", 2, "B", 1)]
    assert ranks(valid=(173.15, 600.0)) == [("X", 1, "A", 1), ("X", 2, "B", 2)]
    assert ranks(hours=(10, 12)) == []
    assert ranks(missing_season="nan_first", countries=("Y",)) == [("Y", 1, "C", None)]
