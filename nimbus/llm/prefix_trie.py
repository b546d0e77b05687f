"""The trie of conversations that start with the same turns.

Totals of subtrees are passed from children to parents, forward in time: the
nodes of a shard are sorted with the deepest first, and what a node has to tell
its parent waits in a priority queue until that parent's turn comes.  Shards
are subtrees of limited size; the few nodes above them are done last, from the
totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.llm.files import new_file, open_fs
from nimbus.llm.storage import shared_path, stored
from nimbus.operators.joins import broadcast_if_small

# A subtree with more than this share of all turns is no shard: its top node is done after the shards.
SHARDS = 512
# Messages that a task's queue holds in memory.
QUEUE_MESSAGES = 200_000
ROOT = b"\0" * 16

_MESSAGE = pa.schema([("level", pa.int64()), ("node", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64())])


class SpillingQueue:
    """A priority queue of messages that keeps sorted runs in ``folder`` once it holds ``limit``."""

    def __init__(self, folder: str, limit: int = QUEUE_MESSAGES):
        self.folder, self.limit = folder, limit
        self.heap: list[tuple] = []
        self.runs: list[Iterator[tuple]] = []
        self.in_memory = 0

    def push(self, message: tuple) -> None:
        heappush(self.heap, (*message, -1))
        self.in_memory += 1
        if self.in_memory >= self.limit:
            self._spill()

    def take(self, level: int, node: bytes) -> Iterator[tuple[int, int]]:
        """Remove and give all messages for a node; nodes must ask in order."""
        while self.heap and self.heap[0][:2] == (level, node):
            *_, leaves, saved, run = heappop(self.heap)
            self._advance(run)
            yield leaves, saved

    def _advance(self, run: int) -> None:
        if run < 0:
            self.in_memory -= 1
        elif (head := next(self.runs[run], None)) is not None:
            heappush(self.heap, (*head, run))

    def _spill(self) -> None:
        """Write the messages in memory as a sorted run, of which only the head stays."""
        own = sorted(m for m in self.heap if m[-1] < 0)
        self.heap = sorted(m for m in self.heap if m[-1] >= 0)
        with new_file(self.folder, ".run") as (path, stream), pa.ipc.new_stream(stream, _MESSAGE) as writer:
            for at in range(0, len(own), 4096):
                columns = list(zip(*own[at : at + 4096]))[:4]
                writer.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _MESSAGE)], schema=_MESSAGE))
        self.runs.append(_read_run(path))
        self.in_memory = 0
        self._advance(len(self.runs) - 1)


def _read_run(path: str) -> Iterator[tuple]:
    fs, inner = open_fs(path)
    with fs.open_input_stream(inner) as stream:
        for batch in pa.ipc.open_stream(stream):
            yield from zip(*(c.to_pylist() for c in batch.columns))
    fs.delete_file(inner)


def _with_totals(nodes: DataFrame, folder: str, limit: int) -> DataFrame:
    """``nodes``, sorted by falling depth and node within each task, with totals over their subtrees in that task."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, limit)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("node", "parent", "shard", "depth", "n_children", "n_leaves", "saved_tokens")]
            out = []
            for node, parent, shard, depth, children, leaves, saved in zip(*columns):
                for more_leaves, more_saved in queue.take(-depth, node):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                out.append((children, leaves, saved))
                # the parent of a shard's top node is elsewhere: its message would never be taken, and block those behind it
                if parent is not None and node != shard:
                    queue.push((1 - depth, parent, leaves, saved))
            for name, values in zip(("n_children", "n_leaves", "saved_tokens"), zip(*out)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
            yield batch

    return nodes.transform(map_batches, fold, nodes.schema)


def _paths(conversations: DataFrame) -> DataFrame:
    """For each conversation the hashes of its first 0, 1, 2 ... turns and the length of each last text."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, chars = [], []
            for turns in batch.column("turns").to_pylist():
                path, sizes = [ROOT], [0]
                for turn in turns or []:
                    role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                    head = role.encode()
                    path.append(hashlib.blake2b(path[-1] + len(head).to_bytes(8) + head + text.encode(), digest_size=16).digest())
                    sizes.append(len(text))
                paths.append(path)
                chars.append(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))], names=["conv_id", "path", "chars"])

    return conversations.transform(map_batches, chain, "conv_id bigint, path array<binary>, chars array<bigint>")


def conversation_trie(conversations: DataFrame, shards: int = SHARDS, queue_messages: int = QUEUE_MESSAGES) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns: array of (role, text)).

    A node is a sequence of first turns; its members are the conversations
    that start with it.  Returns ``conv_id`` (the smallest member), ``depth``
    (number of turns), ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (characters that need no second computation if
    each node's last text is shared by its members, summed over the subtree)
    and ``ends_sha256`` (digest of the ids of members that end here, ascending,
    joined by commas).

    Null turns, roles and texts are empty ones; a conversation without turns is
    a member of the root alone.  Rows without ``conv_id`` take no part; of
    several rows with one id, one counts.  A conversation must fit into one row.
    """
    spark = conversations.sparkSession
    hashed = _paths(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns"))
    paths = stored(hashed.groupBy("conv_id").agg(F.min(F.struct("path", "chars")).alias("p")).select("conv_id", "p.*"), "paths")
    step = F.posexplode(F.arrays_zip("path", "chars")).alias("depth", "step")

    # at each depth no more than `shards` nodes can hold that share of all turns
    total = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    below = paths.select(F.size("path").alias("n"), step).groupBy(F.col("step.path").alias("node")).agg(F.sum(F.col("n") - F.col("depth")).alias("turns"))
    large = stored(below.where((F.col("turns") * shards > total) | (F.col("node") == F.lit(ROOT))).select("node"), "large-subtrees")
    cuts = paths.select("conv_id", step).select("conv_id", "depth", F.col("step.path").alias("node")).join(F.broadcast(large), "node").groupBy("conv_id").agg(F.max("depth").alias("cut"))

    at = F.col("depth")
    nodes = (
        paths.join(cuts, "conv_id").select("conv_id", "path", "cut", step)
        .select(
            "conv_id", "depth", F.col("step.path").alias("node"), F.col("step.chars").alias("chars"), (F.size("path") == at + 1).alias("ends"),
            F.when(at > 0, F.get("path", at - 1)).alias("parent"), F.when(at > F.col("cut"), F.get("path", F.col("cut") + 1)).alias("shard"),
        )
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.every("ends").alias("is_leaf"),
            *(F.any_value(c).alias(c) for c in ("parent", "depth", "chars", "shard")),
        )
        .select(
            "node", "parent", "depth", "conv_id", "n_convs", "shard", F.lit(0).cast("long").alias("n_children"),
            F.col("is_leaf").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        )
    )
    nodes, runs = stored(nodes, "nodes"), shared_path(spark, "queues")
    order = [F.desc("depth"), F.asc("node")]
    in_shards = stored(_with_totals(nodes.where("shard is not null").repartition("shard").sortWithinPartitions(*order), runs, queue_messages), "shard-totals")

    roots = in_shards.where("node = shard").groupBy("parent").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    plus = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
    top = nodes.where("shard is null").join(roots.withColumnRenamed("parent", "node"), "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", "shard", plus("n_children", "children"), plus("n_leaves", "leaves"), plus("saved_tokens", "saved")
    )
    above = stored(_with_totals(top.repartition(1).sortWithinPartitions(*order), runs, queue_messages), "top-totals")

    # a node above the shards may have very many children, one inside a shard can't
    owner = lambda df: df.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inside = F.coalesce(F.col("node") != F.col("shard"), F.lit(False))
    linked = in_shards.where(inside).join(owner(in_shards), "parent").unionByName(
        in_shards.where(~inside).unionByName(above).join(broadcast_if_small(owner(above)), "parent", "left")
    )
    return linked.join(_ends(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Per node the digest of the ids that end there: sorted and joined in bounded ranges of ids, then read in order."""
    ranges = (
        paths.groupBy(F.element_at("path", -1).alias("node"), F.shiftright("conv_id", 16).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array(done[0], pa.binary()), pa.array(done[1], pa.string())], names=["node", "ends_sha256"])
        for batch in batches:
            done = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    state.update(b",")
                else:
                    if last is not None:
                        done[0].append(last)
                        done[1].append(state.hexdigest())
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield row()
        if last is not None:
            done = [last], [state.hexdigest()]
            yield row()

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").transform(map_batches, digest, "node binary, ends_sha256 string")
