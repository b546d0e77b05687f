"""Near-duplicate documents by MinHash with tensored tables.

Similar documents meet in a hash table when several of their minimum hashes
are equal.  The keys of all tables are pairs from two small collections of
hashes, so 64 tables take 16 keys and 48 minima instead of 384.  Tables only
propose candidates: every link is confirmed on the full word shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.llm.components import connected_components
from nimbus.llm.shingles import min_hashes, pair_halves, shingle_sets
from nimbus.llm.storage import stored
from nimbus.llm.words import slices
from nimbus.operators.joins import broadcast_if_small
from nimbus.sources.tables import read_table

# Table keys that one task makes.
TASK_KEYS = 1_000_000
# Members that one task compares with their pivot, and their shingles; shingles on either side of a block of comparisons.
STAR_MEMBERS, STAR_SHINGLES = 512, 1_000_000
LEFT_SHINGLES, RIGHT_SHINGLES = 250_000, 2_000_000


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, groups: int = 8, minima: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Classes of documents that are linked by similar texts.

    Two documents are linked when their sets of ``shingle``-word sequences
    share at least ``percent`` % of their union (A-Z folded, words separated
    by blanks).  A shorter text is one sequence; a text without words is
    linked with nothing.  Returns per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether that is its own id).  Repeated rows share an id and
    so an answer; a row without an id is kept, with a null class.

    Candidates meet in ``groups`` ** 2 tables, each keyed by 2 * ``minima``
    minimum hashes.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(texts.transform(map_batches, _signer(shingle, groups, minima), "doc bigint, n bigint, digest binary, left array<bigint>, right array<bigint>"), "signatures")

    # equal sets are one node from here on
    same = signed.where("n > 0 and doc is not null").groupBy("digest").agg(F.min("doc").alias("first"))
    nodes = signed.join(same.select(F.col("first").alias("doc")).distinct(), "doc").dropDuplicates(["doc"])
    candidates = stored(_candidates(nodes, groups * groups), "candidates")

    texts = texts.where("doc is not null")
    links = stored(_confirm_stars(texts, nodes, candidates, shingle, percent), "confirmed").where("linked").select("a", "b")
    classes = stored(connected_components(links), "classes")
    more = stored(_confirm_rest(texts, nodes, candidates, classes, shingle, percent), "confirmed")
    joined = connected_components(more)
    final = classes.join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left").select(
        "node", F.coalesce("wider", "component").alias("component")
    )
    alone = joined.join(classes, "node", "left_anti")
    firsts = same.join(final.union(alone).withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    return signed.join(firsts, "digest", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"),
        F.coalesce(F.col("doc") == F.coalesce("component_id", "doc"), F.lit(True)).alias("kept"),
    )


def _signer(shingle: int, groups: int, minima: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                hashes, offsets = shingle_sets(rows.column("text"), shingle)
                left, right = pair_halves(min_hashes(hashes, offsets, 2 * groups * minima), minima)
                digests = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
                listed = lambda keys: pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * groups), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), listed(left), listed(right)],
                    names=["doc", "n", "digest", "left", "right"],
                )

    return sign


def _candidates(nodes: DataFrame, n_tables: int) -> DataFrame:
    """Each node of a table's bucket with the bucket's smallest node (a > b), once."""
    tables = F.expr("flatten(transform(left, x -> transform(right, y -> xxhash64(x, y))))")
    # the few bytes of a node become a row in every table, so tasks are sized by those rows
    tasks = 1 + nodes.count() * n_tables // TASK_KEYS
    keys = nodes.repartition(tasks).select("doc", F.explode(tables).alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("b"), F.max("doc").alias("a")).where("n > 1")
    # two members are their smallest and largest; only larger buckets have to find the others
    large = stored(buckets.where("n > 2").select("key", "b"), "buckets")
    others = keys.join(broadcast_if_small(large), "key").where("doc > b").select(F.col("doc").alias("a"), "b")
    return buckets.where("n = 2").select("a", "b").union(others).distinct()


def _common(own: np.ndarray, others: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many hashes of a set ``own`` each of ``n`` sets has; ``others`` is sorted, ``owner`` its sets."""
    low, high = np.searchsorted(others, own, "left"), np.searchsorted(others, own, "right")
    length = high - low
    at = np.repeat(low - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return np.bincount(owner[at], minlength=n)


def _confirm_stars(texts: DataFrame, nodes: DataFrame, candidates: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``candidates`` with ``linked``: are the two full sets similar enough?

    The members of a bucket are dealt to as many tasks as their number and the
    length of their texts ask for.
    """
    sized = candidates.join(nodes.select(F.col("doc").alias("a"), "n"), "a")
    sizes = sized.groupBy("b").agg(F.ceil(F.greatest(F.count("*") / STAR_MEMBERS, F.sum("n") / STAR_SHINGLES)).alias("parts"))
    parts = candidates.join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"))
    places = parts.select(F.col("a").alias("doc"), "b", "part").union(parts.select("b", "b", "part").distinct())

    def confirm(group: pa.Table) -> pa.Table:
        doc, pivot = group.column("doc").to_numpy(), group.column("b")[0].as_py()
        hashes, offsets = shingle_sets(group.column("text").combine_chunks(), shingle)
        own = int(np.flatnonzero(doc == pivot)[0])
        sizes = np.diff(offsets)
        order = np.argsort(hashes, kind="stable")
        common = _common(hashes[offsets[own] : offsets[own + 1]], hashes[order], np.repeat(np.arange(len(doc)), sizes)[order], len(doc))
        linked = common * 100 >= percent * (sizes + sizes[own] - common)
        return pa.table({"a": doc, "b": np.full(len(doc), pivot), "linked": linked}).filter(pa.array(doc != pivot))

    return _texts_of(texts, places).groupBy("b", "part").applyInArrow(confirm, "a bigint, b bigint, linked boolean")


def _texts_of(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the text of each ``doc``.  The texts are only shuffled where the list of places is long."""
    places = stored(places, "places")
    return texts.join(broadcast_if_small(places), "doc")


def _confirm_rest(texts: DataFrame, nodes: DataFrame, candidates: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that candidates connect but no smallest node of a bucket links.

    The members of such a neighbourhood outside its largest class are
    compared with all its members, in blocks; only links between different
    classes come back.
    """
    known = classes.select(F.col("node"), F.col("component"))
    by = lambda name: known.select(F.col("node").alias(name), F.col("component").alias(f"{name}_class"))
    between = (
        candidates.join(by("a"), "a", "left").join(by("b"), "b", "left")
        .select(F.coalesce("a_class", "a").alias("a"), F.coalesce("b_class", "b").alias("b")).where("a <> b")
    )
    areas = stored(connected_components(between), "areas").select(F.col("node").alias("class"), F.col("component").alias("area"))
    members = stored(
        nodes.select("doc", "n").join(known.withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc", "n", F.coalesce("component", "doc").alias("class")).join(areas, "class"),
        "members",
    )
    largest = members.groupBy("area", "class").agg(F.sum("n").alias("n")).groupBy("area").agg(F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("all"))
    blocks = largest.select(
        "area",
        F.col("top.class").alias("largest"),
        F.ceil((F.col("all") - F.col("top.n")) / LEFT_SHINGLES).cast("int").alias("lefts"),
        F.ceil(F.col("all") / RIGHT_SHINGLES).cast("int").alias("rights"),
    )
    placed = members.join(blocks, "area")
    dealt = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    left = placed.where("class <> largest").select("doc", "area", "class", F.lit(True).alias("is_left"), dealt("lefts").alias("i"), F.explode(F.expr("sequence(0, rights - 1)")).alias("j"))
    right = placed.select("doc", "area", "class", F.lit(False).alias("is_left"), F.explode(F.expr("sequence(0, lefts - 1)")).alias("i"), dealt("rights").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(group.column("text").combine_chunks(), shingle)
        own, is_left = group.column("class").to_numpy(), group.column("is_left").to_numpy(zero_copy_only=False)
        sizes, owner = np.diff(offsets), np.repeat(np.arange(len(own)), np.diff(offsets))
        others = ~is_left[owner]
        order = np.argsort(hashes[others], kind="stable")
        table, of = hashes[others][order], owner[others][order]
        links: set[tuple[int, int]] = set()
        for k in np.flatnonzero(is_left):
            common = _common(hashes[offsets[k] : offsets[k + 1]], table, of, len(own))
            near = (common * 100 >= percent * (sizes + sizes[k] - common)) & (own != own[k]) & ~is_left
            links.update((int(own[k]), int(x)) for x in np.unique(own[near]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return _texts_of(texts, left.union(right)).groupBy("area", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each class of ``near_duplicates``."""
    found = near_duplicates(docs, shingle, percent, doc_id=doc_id, text=text)
    gone = stored(found.where("not kept").select(F.col("doc_id").alias(doc_id)).distinct(), "duplicates")
    return docs.join(broadcast_if_small(gone), doc_id, "left_anti").select(*docs.columns)


def document_classes(spark, data_dir: str) -> DataFrame:
    """Per document: its number of 3-word shingles and its class of at least 85 % similar texts."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
