"""Document lengths from flat files of token ids.

Such files hold nothing but ids of a fixed width, each document ended by a
separator id; there is no index.  Blocks of all files are searched at once;
documents that run over block borders are put together by a running summary
of the blocks before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.llm.files import open_fs
from nimbus.llm.storage import stored

BLOCK_TOKENS = 4 << 20
OUTPUT_ROWS = 1 << 16


def document_lengths(spark: SparkSession, files: Sequence[str], separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in ``files`` of little-endian ids of ``width`` bytes.

    Returns ``file``, ``document`` (its number in the file, from 0),
    ``first`` (the position of its first token), ``n_tokens`` (without the
    separator) and ``closed`` (false for tokens after the last separator).
    Two separators in a row hold an empty document; an empty file has none.
    A file that isn't a whole number of ids long is an error.
    """
    schema = "file string, start bigint, size bigint, ends array<bigint>"
    if not files:
        return spark.createDataFrame([], "file string, document bigint, first bigint, n_tokens bigint, closed boolean")
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                fs, inner = open_fs(file)
                size = fs.get_file_info(inner).size
                if size % width:
                    raise ValueError(f"{file}: {size} bytes aren't a whole number of ids of {width} bytes")
                starts = np.arange(0, size // width, block_tokens)
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(starts), pa.string()), pa.array(starts), pa.array(np.minimum(block_tokens, size // width - starts))], names=["file", "start", "size"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size"))):
                fs, inner = open_fs(file)
                with fs.open_input_file(inner) as stream:
                    ids = np.frombuffer(stream.read_at(size * width, start * width), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator) + start
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([start]), pa.array([size]), pa.array([ends], pa.list_(pa.int64()))], names=["file", "start", "size", "ends"])

    found = listed.transform(map_batches, blocks, "file string, start bigint, size bigint").repartition("file", "start").mapInArrow(scan, schema)
    found = stored(found, "separators")

    summary = found.select("file", "start", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "file", "start",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        F.lead("start").over(Window.partitionBy("file").orderBy("start")).isNull().alias("is_last"),
    )
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                file, start, size, number, first, is_last = (batch.column(c)[row].as_py() for c in ("file", "start", "size", "number", "open", "is_last"))
                ends = batch.column("ends")[row].values.to_numpy()
                begins, closed = np.append(first, ends + 1), len(ends)
                if is_last and begins[-1] < start + size:
                    ends = np.append(ends, start + size)
                for a in range(0, len(ends), OUTPUT_ROWS):
                    b = min(len(ends), a + OUTPUT_ROWS)
                    place = np.arange(a, b)
                    columns = [pa.array([file] * (b - a)), pa.array(number + place), pa.array(begins[a:b]), pa.array(ends[a:b] - begins[a:b]), pa.array(place < closed)]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "document", "first", "n_tokens", "closed"])

    rows = found.join(carried, ["file", "start"])
    return rows.transform(map_batches, documents, "file string, document bigint, first bigint, n_tokens bigint, closed boolean")
