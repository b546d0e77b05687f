"""Web archives (WARC 1.1) in which equal payloads are stored once.

The headers of all records are grouped by payload digest; the first record of
a group is written as a response, the others as revisits that refer to it.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.llm.files import new_file, open_fs
from nimbus.llm.hot_keys import join_with_hot_keys
from nimbus.llm.storage import shared_path, stored
from nimbus.operators.joins import broadcast_if_small
from nimbus.sources.tables import read_table

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:record:"


def resolve_revisits(headers: DataFrame, least_bytes: int = 100) -> DataFrame:
    """The records that repeat another's payload: ``id``, and ``original`` and ``original_url`` of the one they repeat.

    ``headers`` has ``id``, ``url``, ``digest`` and ``bytes``.  The original
    is the record with the smallest id among those of a digest; payloads under
    ``least_bytes`` are never revisits, nor are records without an id.
    """
    long = headers.where(F.col("bytes") >= least_bytes)
    originals = long.where("id is not null").groupBy("digest").agg(F.min(F.struct("id", "url")).alias("o"), F.count("*").alias("n")).where("n > 1")
    return long.join(originals, "digest").where("id <> o.id").select("id", F.col("o.id").alias("original"), F.col("o.url").alias("original_url")).distinct()


def write_archives(records: DataFrame, folder: str, least_bytes: int = 100, when: datetime | None = None) -> list[str]:
    """Write ``records`` (id, url, payload) as gzipped archives into ``folder``, one per task.

    Returns the paths of the archives.  Headers are made anew for all records;
    their date is ``when``, by default now.  A null payload is empty, a null
    URL is ``about:blank``.
    """
    date = (when or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = records.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    headers = records.select("id", "url", "digest", F.octet_length("payload").alias("bytes"))
    revisits = stored(resolve_revisits(headers, least_bytes), "revisits")
    resolved = records.join(broadcast_if_small(revisits), "id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(folder, ".warc.gz") as (path, stream):
            for batch in batches:
                for row in range(len(batch)):
                    record = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                    stream.write(gzip.compress(_record(record, date), 6, mtime=0))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return [r["path"] for r in resolved.transform(map_batches, write, "path string").collect()]


def _uri(text: str | None) -> str:
    # a line break would end the header
    return "".join(f"%{ord(c):02X}" if c in " \r\n" else c for c in text or "about:blank")


def _record(record: dict, date: str) -> bytes:
    repeats = record["original"] is not None
    body = HTTP_HEAD if repeats else HTTP_HEAD + record["payload"]
    fields = [
        ("WARC-Type", "revisit" if repeats else "response"),
        ("WARC-Record-ID", f"<{RECORD}{'' if record['id'] is None else record['id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _uri(record["url"])),
        ("WARC-Payload-Digest", f"sha256:{record['digest']}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if repeats:
        fields += [("WARC-Refers-To", f"<{RECORD}{record['original']}>"), ("WARC-Refers-To-Target-URI", _uri(record["original_url"])), ("WARC-Profile", PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    with gzip.open(stream) as lines:
        while (line := lines.readline()):
            if not line.strip():
                continue
            fields = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, lines.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The records of archives: ``id``, ``record_type``, ``url``, ``refers_to`` and ``payload``.

    A revisit has a null payload; ``stored_payloads`` resolves it.
    """
    schema = "id bigint, record_type string, url string, refers_to bigint, payload binary"
    if not paths:
        return spark.createDataFrame([], schema)

    def number(uri: str | None) -> int | None:
        digits = (uri or "").strip("<>").removeprefix(RECORD)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, inner = open_fs(path)
                with fs.open_input_stream(inner, compression=None) as stream:
                    for fields, block in _records(stream):
                        kind = fields["warc-type"]
                        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                        values = [number(fields["warc-record-id"]), kind, fields["warc-target-uri"], number(fields.get("warc-refers-to")), payload]
                        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=["id", "record_type", "url", "refers_to", "payload"])

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths), "path")
    return listed.transform(map_batches, read, schema)


def stored_payloads(records: DataFrame) -> DataFrame:
    """Size and digest of each record's payload; a revisit has those of the response it refers to."""
    own = stored(
        records.select("id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest")), "records"
    )
    # only revisits have to find a response; one response may have very many
    revisits = own.where("refers_to is not null")
    originals = own.where("record_type = 'response'").select(F.col("id").alias("refers_to"), F.col("bytes").alias("full"), F.col("digest").alias("same")).dropDuplicates(["refers_to"])
    found = join_with_hot_keys(revisits, originals, "refers_to").select("id", "full", "same", "record_type", "refers_to")
    return own.where("refers_to is null").select("id", "bytes", "digest", "record_type", "refers_to").union(found).toDF(
        "id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages(spark, data_dir: str) -> DataFrame:
    """All ``pages`` written to archives without repeated payloads, and what the archives hold."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    paths = write_archives(pages, shared_path(spark, "archives"))
    return stored_payloads(read_archives(spark, paths)).withColumnRenamed("id", "page_id")
