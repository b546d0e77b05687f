"""Archives: an exact round trip, and revisits against plain grouping."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from nimbus.llm.warc import archived_pages, read_archives, stored_payloads, write_archives
from nimbus.sources.tables import read_table


def expected(pages: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    for page_id, body in sorted(pages):
        first.setdefault(body, page_id)
    out = []
    for page_id, body in pages:
        again = len(body) >= 100 and first[body] != page_id
        out.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None))
    return sorted(out)


def test_pages_of_both_folders(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = [(r["page_id"], (r["html"] or "").encode()) for r in read_table(spark, folder, "pages").collect()]
        got = archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        assert sorted(map(tuple, got.collect())) == expected(pages)


def test_round_trip(spark, scratch):
    # made-up payloads: marks of the format itself, binary, long and repeated ones
    bodies = [b"", b"WARC/1.1\r\n\r\n" * 20, bytes(range(256)), b"\r\n\r\n", b"x" * 300_000, b"y" * 99, b"y" * 99, b"z" * 100, b"z" * 100, bytes(range(256))]
    rows = [(9 - k, f"http://a.example/ü {k}\r\nX: 1", b) for k, b in enumerate(bodies)]
    records = spark.createDataFrame([*rows, (50, None, None), (None, "u", b"z" * 100)], "id long, url string, payload binary").repartition(3)
    paths = write_archives(records, f"file://{scratch}/archives")
    read = read_archives(spark, paths).collect()
    assert len(read) == 12
    bodies_by_id = {r["id"]: bytes(r["payload"]) for r in read if r["payload"] is not None}
    assert all(bodies_by_id.get(i, b) == b for i, _, b in rows)
    got = [tuple(r) for r in stored_payloads(read_archives(spark, paths)).collect()]
    assert sorted(r for r in got if r[0] is not None) == expected([(i, b) for i, _, b in rows] + [(50, b"")])
    assert [r[3] for r in got if r[0] is None] == ["response"]
    text = b"".join(gzip.open(p.removeprefix("file:")).read() for p in paths)
    assert text.count(b"WARC-Refers-To-Target-URI") == 2


def test_no_records(spark, scratch):
    records = spark.createDataFrame([], "id long, url string, payload binary")
    assert read_archives(spark, write_archives(records, f"file://{scratch}/none")).collect() == []
    assert read_archives(spark, []).collect() == []


def test_rows_stay_spread_over_tasks(spark):
    names = ["id", "record_type", "url", "refers_to", "payload"]
    responses = spark.range(4000).selectExpr("id", "'response'", "'u'", "cast(null as bigint)", "encode(string(id), 'utf-8')").toDF(*names)
    revisits = spark.range(4000, 8000).selectExpr("id", "'revisit'", "'u'", "7L", "cast(null as binary)").toDF(*names)
    for records in (responses, responses.union(revisits)):
        got = stored_payloads(records.repartition(8))
        assert got.where("payload_bytes is null or payload_digest is null").isEmpty()
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == records.count() and max(sizes) < 0.4 * sum(sizes)
