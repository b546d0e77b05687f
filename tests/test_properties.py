"""Properties: exact grid join equals brute force; decimal check equals its grammar."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from nimbus.functions.text import DECIMAL_PATTERN, is_decimal, parse_decimal
from nimbus.operators.nearest import nearest_neighbour


def _brute(left, right, dist):
    out = {}
    for k, la, lo in left:
        best = min((dist(la, lo, ra, ro), rid) for rid, ra, ro in right)
        out[k] = best
    return out


def _planar(a, b, c, d):
    return math.sqrt((a - c) ** 2 + (b - d) ** 2)


def _sphere(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _points(rng, n, grid=False):
    pts = []
    for _ in range(n):
        if grid:  # multiples of 0.5 degrees make exact ties likely
            pts.append((rng.randint(-180, 180) / 2, rng.randint(-360, 360) / 2))
        else:
            pts.append((rng.uniform(-90, 90), rng.uniform(-180, 180)))
    # poles and both sides of the antimeridian
    pts += [(90.0, 0.0), (-90.0, 10.0), (0.0, 179.9), (0.0, -179.9)]
    return pts


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    for metric, dist, grid in (("planar", _planar, True), ("sphere", _sphere, False), ("planar", _planar, False)):
        lpts = _points(rng, 60, grid)
        rpts = _points(rng, 40, grid) + [lpts[0], lpts[0]]  # duplicates share coordinates
        left = [(f"s{i}", a, b) for i, (a, b) in enumerate(lpts)]
        right = [(i, a, b) for i, (a, b) in enumerate(rpts)]
        ldf = spark.createDataFrame(left, "station string, lat double, lon double")
        rdf = spark.createDataFrame(right, "rid bigint, lat double, lon double")
        got = nearest_neighbour(
            ldf, rdf, left_key="station", metric=metric, order_col="rid", right_cols=[], with_ties=True
        ).collect()
        want = _brute(left, right, dist)
        assert len(got) == len(want)
        for r in got:
            d, rid = want[r["station"]]
            assert math.isclose(r["distance"], d, rel_tol=1e-9, abs_tol=1e-9)
            if metric == "planar":
                assert r["rid"] == rid
                ties = sorted(i for i, a, b in right if dist(*_lpt(left, r["station"]), a, b) == r["distance"])
                assert r["tied"] == ties


def _lpt(left, key):
    for k, a, b in left:
        if k == key:
            return a, b
    raise KeyError(key)


def test_decimal_check_matches_grammar(spark):
    rng = random.Random(11)
    alphabet = "0123456789.+-eE nafiINdx"
    samples = ["", ".", "5.", ".5", "+.5e-3", "1e", "e5", "1.e5", "nan", "NaN", "Infinity", "1d", "0x1p3",
               "--1", "1e+5", " 5", "5 ", "173.15", "-9999", "290.04999999999995"]
    samples += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select("s", is_decimal("s").alias("ok"), parse_decimal("s").alias("v")).collect()
    grammar = re.compile(f"^{DECIMAL_PATTERN}$")
    for r in rows:
        expect = bool(grammar.match(r["s"]))
        assert r["ok"] == expect, r
        assert (r["v"] is not None) == expect, r
        if expect:
            assert r["v"] == float(r["s"])


def test_strict_time_parsing_matches_python(spark):
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from nimbus.functions.time import UTC_TEXT_PATTERN, parse_utc

    texts: list[str] = []

    @settings(max_examples=300, deadline=None)
    @given(
        # years Python can represent; Spark also accepts the proleptic year 0
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["-", "/"]), st.sampled_from([" ", "T"]),
    )
    def collect(y, mo, d, h, mi, s, sep, mid):
        texts.append(f"{y:04d}{sep}{mo:02d}{sep}{d:02d}{mid}{h:02d}:{mi:02d}:{s:02d}")

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_utc("s").alias("t")).collect()}
    pattern = re.compile(UTC_TEXT_PATTERN)
    for text, value in got.items():
        try:
            want = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if pattern.match(text) else None
        except ValueError:
            want = None
        assert value == want, text


def test_global_position_equals_sorted_order(spark):
    from nimbus.operators.seasonal import global_position

    rng = random.Random(3)
    rows = [(f"s{rng.randint(0, 50)}", rng.randint(2000, 2020), float(rng.randint(-20, 20))) for _ in range(3000)]
    rows = list({(s, y): (s, y, d) for s, y, d in rows}.values())  # one row per station-year
    df = spark.createDataFrame(rows, "station string, year int, diff double").repartition(11)
    order = [F.col("diff").desc(), F.col("station").asc(), F.col("year").asc()]
    got = [(r["pos"], r["station"], r["year"]) for r in global_position(df, order, "pos").collect()]
    want = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert sorted(got) == [(i + 1, s, y) for i, (s, y, _) in enumerate(want)]
