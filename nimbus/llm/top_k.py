"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold integers.  An index block keeps, for each dimension, the vectors
in segments of nearly equal value.  A query takes the segments of all
dimensions by how much they can add to or take from a score, the largest first,
and stops once what is left can change the k best no more, but for a few
vectors.  These are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.sources.tables import read_table

BLOCK_VECTORS = 8192
# Shares of a query's segments after which it may be proven that no others matter.
CHECKS = (0.4, 0.6, 0.8, 1)
_LARGEST = (1 << 63) - 1


class ImpactIndex:
    """Segments of one block of vectors (rows of ``values``)."""

    def __init__(self, values: np.ndarray, segments: int = 32):
        self.values = values
        self.largest = max(map(abs, (int(values.max(initial=0)), int(values.min(initial=0)))))
        self.members, low, high, dimension = [], [], [], []
        width = max(1, 2 * self.largest // segments)
        for d in range(values.shape[1]):
            order = np.argsort(values[:, d], kind="stable")
            cuts = np.flatnonzero(np.diff(values[order, d] // width)) + 1
            for rows in np.split(order, cuts):
                self.members.append(rows)
                low.append(values[rows[0], d])
                high.append(values[rows[-1], d])
                dimension.append(d)
        self.sizes = np.array([len(rows) for rows in self.members])
        self.low, self.high, self.dimension = (np.array(x, dtype=np.int64) for x in (low, high, dimension))

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, score) but for ``own``, ties to smaller ids."""
        open_ones = np.flatnonzero(ids != own)
        reach = self.largest * max(map(abs, (int(query.max(initial=0)), int(query.min(initial=0))))) * len(query)
        if reach > 1 << 50:
            # too large for exact sums in the index: exact scores for all, cut to the range of a long
            scores = np.clip(self.values[open_ones].astype(object) @ query.astype(object), -_LARGEST - 1, _LARGEST).astype(np.int64)
            rows = open_ones
        else:
            rows = self.possible(query, k, open_ones)
            scores = self.values[rows] @ query
        first = np.lexsort((ids[rows], -np.maximum(scores, -_LARGEST)))[:k]
        return list(zip(ids[rows[first]].tolist(), scores[first].tolist()))

    def possible(self, query: np.ndarray, k: int, rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` that may be among the ``k`` best for ``query``, all ties included."""
        if len(rows) <= k or not len(query):
            return rows
        weight = query[self.dimension]
        most = np.maximum(weight * self.low, weight * self.high)
        impact = np.maximum(np.abs(weight * self.low), np.abs(weight * self.high))
        order = np.argsort(-impact, kind="stable")
        upper, unread, done = np.zeros(len(self.values)), np.full(len(self.values), len(query)), 0
        for share in CHECKS:
            ahead = order[done : (done := int(len(order) * share))]
            members = np.concatenate([self.members[s] for s in ahead.tolist()] or [rows[:0]])
            upper += np.bincount(members, np.repeat(most[ahead], self.sizes[ahead]), len(upper))
            unread -= np.bincount(members, minlength=len(upper))
            # in each dimension not read yet a vector gains no more than the next segment can
            rest = impact[order[done]] if done < len(order) else 0
            found = self._proven(query, k, rows, upper + unread * rest)
            if len(found) <= max(4 * k, len(rows) // 16):
                break
        return found

    def _proven(self, query: np.ndarray, k: int, rows: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Rows whose bound reaches the k-th best exact score of the most promising ones."""
        n = min(4 * k, len(rows))
        first = rows[np.argpartition(-bound[rows], n - 1)[:n]]
        least = np.partition(self.values[first] @ query, n - k)[n - k]
        return rows[bound[rows] >= least]


def quantised(vector: Column) -> Column:
    """floor(256 * x) of each component; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best vectors for each query by integer inner product.

    ``vectors`` and ``queries`` have ``vec_id`` and ``values`` (an array of
    integers).  A query's own id is no candidate; ties go to the smaller id;
    rows without an id or values take no part, and vectors are compared with
    queries of their own length only (two empty ones have a score of 0).
    Scores beyond the range of a long count as its end.  Repeated ids give
    repeated rows.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer than ``k`` rows where there are fewer candidates.

    Vectors are dealt to blocks once, and every query goes to every block.  A
    task reads the vectors of a block first, then its queries one by one; each
    block returns ``k`` rows per query at most.
    """
    usable = lambda df: df.where("vec_id is not null and values is not null").select(
        F.col("vec_id").cast("long"), F.col("values").cast("array<bigint>"), F.size("values").alias("length")
    )
    vectors, queries = usable(vectors), usable(queries)
    blocks = 1 + vectors.count() // BLOCK_VECTORS
    held = vectors.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = queries.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = held.union(asked).repartition(blocks, "block").sortWithinPartitions("length", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index, ids, parts = None, None, None, []
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("length", "block"))))
            numbers, asks = batch.column("vec_id").to_numpy(), batch.column("asks").to_pylist()
            cuts = batch.column("values").value_lengths().to_numpy().cumsum()
            flat, out, row = batch.column("values").flatten().to_numpy(), [], 0
            while row < len(keys):
                if keys[row] != key:
                    key, index, parts = keys[row], None, []
                start = cuts[row] - key[0]
                if asks[row]:
                    if index is None and parts:
                        ids, index = np.concatenate([i for i, _ in parts]), ImpactIndex(np.concatenate([v for _, v in parts]))
                    if index is not None:
                        query = int(numbers[row])
                        out += [(query, *found) for found in index.best(flat[start : cuts[row]], k, ids, query)]
                    row += 1
                else:
                    end = row + 1
                    while end < len(keys) and keys[end] == key and not asks[end]:
                        end += 1
                    parts.append((numbers[row:end], flat[start : cuts[end - 1]].reshape(end - row, key[0])))
                    row = end
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = dealt.transform(map_batches, search, "query_id bigint, vec_id bigint, score bigint")
    # the complement turns the order of scores around without overflow
    ordered = F.slice(F.sort_array(F.collect_list(F.struct(F.bitwise_not("score").alias("s"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(ordered.alias("best")).select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", F.bitwise_not("b.s").alias("score")
    )


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The 5 best other vectors for every fiftieth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("values"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
