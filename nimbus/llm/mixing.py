"""Mixing of sources to target weights along a tree such as domain, language, source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.storage import stored
from nimbus.operators.joins import broadcast_if_small
from nimbus.sources.tables import read_table

Path = tuple[str, ...]

# Shares of languages in a training mix; other languages get a weight of 1 like any unlisted node.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def leaf_budgets(sizes: Mapping[Path, int], weights: Mapping[Path, float], budget: float, max_epochs: float) -> dict[Path, float]:
    """Tokens to take from each leaf of a tree.

    ``sizes`` has the tokens of each leaf by its path.  A node's budget is
    divided among its children by ``weights`` (by path; 1 where unlisted).  A
    child takes at most ``max_epochs`` times its tokens; what it can't take
    goes to its siblings by their weights, and only what all of them can't
    take is left to the siblings of their parent.
    """
    room: dict[Path, float] = {}
    for path, size in sizes.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] = room.get(path[:depth], 0) + size * max_epochs
    children: dict[Path, list[Path]] = {}
    for path in sorted(room):
        if path:
            children.setdefault(path[:-1], []).append(path)
    given = {(): min(budget, room.get((), 0))}
    for path in sorted(room, key=len):
        left, open_ones = given[path], children.get(path, [])
        while open_ones:
            total = sum(weights.get(c, 1.0) for c in open_ones)
            share = {c: left * weights.get(c, 1.0) / total if total else 0.0 for c in open_ones}
            short = [c for c in open_ones if share[c] >= room[c]]
            given.update({c: room[c] for c in short} if short else share)
            left -= sum(room[c] for c in short)
            open_ones = [c for c in open_ones if c not in short] if short else []
    return {path: given[path] for path in sizes}


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[Path, float],
    share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 1,
    doc_id: str = "doc_id",
    tokens: Column | None = None,
    out: str = "copies",
) -> DataFrame:
    """The documents of a training mix, with how many ``copies`` of each it holds.

    ``levels`` names the tree's levels from the top and gives each one's
    value for a row; null counts as an empty name.  The mix has ``share`` of
    the tokens of ``docs``, divided by ``leaf_budgets``.  Each leaf is read
    in epochs: every epoch has an order of its own, given by ``seed`` and the
    document id, and the last one stops with the document that reaches the
    leaf's budget.  Documents that share an id share a place.  ``tokens``
    counts a row's tokens (default: words of ``text`` separated by blanks).
    A column that ``docs`` already has under the name ``out`` is replaced.

    The table of leaves is handled on the driver: levels are categories, not
    keys of single documents.
    """
    size = F.coalesce(tokens if tokens is not None else F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    slim = stored(docs.select(path.alias("path"), F.col(doc_id).alias("id"), size.alias("tokens")), "sizes")
    sizes = {tuple(r["path"]): r["tokens"] for r in slim.groupBy("path").agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(sizes, weights, share * sum(sizes.values()), max_epochs)
    plan = [(list(p), int(b // max(sizes[p], 1)), float(b - b // max(sizes[p], 1) * sizes[p])) for p, b in budgets.items()]
    leaves = docs.sparkSession.createDataFrame(plan, "path array<string>, epochs int, rest double")

    # the last epoch's end: first the range of places that holds it, then the place itself
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("id"))
    placed = slim.join(broadcast_if_small(leaves), "path").where("rest > 0").select("path", "rest", "tokens", place.alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 64 - 16))
    ranges = placed.groupBy("path", "range").agg(F.sum("tokens").alias("all"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("all").over(Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = ranges.withColumn("before", before).where("before < rest and before + all >= rest").select("path", "range", "before")
    inside = Window.partitionBy("path", "range").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        placed.join(broadcast_if_small(last), ["path", "range"])
        .withColumn("reached", F.col("before") + F.sum("tokens").over(inside))
        .where("reached >= rest").groupBy("path").agg(F.min("place").alias("end"))
    )
    table = stored(leaves.join(ends, "path", "left").withColumnsRenamed({"path": "__path", "epochs": "__epochs", "end": "__end"}).drop("rest"), "leaves")

    own = F.xxhash64(F.lit(seed), F.col("__epochs"), F.col(doc_id))
    copies = F.col("__epochs") + F.coalesce((own <= F.col("__end")).cast("int"), F.lit(0))
    chosen = docs.withColumn("__own", path).join(broadcast_if_small(table), F.col("__own") == F.col("__path"))
    return chosen.withColumn("__copies", copies).where("__copies > 0").select(*docs.drop(out).columns, F.col("__copies").alias(out))


def source_levels() -> dict[str, Column]:
    """Domain, language and source of a document; a domain is the source's name without its number."""
    return {"domain": F.regexp_replace("source", "[0-9]+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def language_weights(docs: DataFrame) -> dict[Path, float]:
    """``LANGUAGE_WEIGHTS`` for the languages below every domain of ``docs``."""
    domains = docs.select(F.coalesce(source_levels()["domain"], F.lit("")).alias("d")).distinct().collect()
    return {(r["d"], lang): weight for r in domains for lang, weight in LANGUAGE_WEIGHTS.items()}


def training_mix(docs: DataFrame) -> DataFrame:
    """Half of the corpus's tokens, mixed by language and evenly over each language's sources."""
    return mix_sources(docs, source_levels(), language_weights(docs))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The documents of the training mix over the whole corpus, without their texts."""
    docs = read_table(spark, data_dir, "documents")
    return training_mix(docs).select("doc_id", "lang", "source", "copies")
