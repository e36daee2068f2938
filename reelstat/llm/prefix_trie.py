"""The trie of conversations that begin alike: what each shared beginning holds below it.

A node is a beginning: the first so many turns of one conversation or more. Nodes are told apart
by 128-bit hashes, so texts are read once and never moved. Totals of subtrees are found by
time-forward processing. A shard holds stretches of conversations; its nodes are sorted in
reverse level order, deepest first, and each sends its subtree's total to its parent through a
priority queue, which spills to files. Conversations of one node may lie in several shards, so
every node counts in one shard only, that of its smallest conversation, and the shards' totals of
a node are added up. What lies below a stretch enters the shard above it at the stretch's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import file_folder, opened, stored

STRETCH = 1 << 12  # turns of one conversation in one shard
IN_MEMORY = 1 << 20  # messages that wait in a task before they spill
ID_BLOCK = 1 << 16  # conversation ids joined to one text at a time
NODE = ["depth", "key", "key2"]
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


class Trie(NamedTuple):
    """``nodes``: (depth, key, key2, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_chars).
    ``ends``: (conv_id, depth, key, key2), the node at which each conversation ends.

    The last turn of a node is turn number ``depth`` of conversation ``conv_id``, its smallest member.
    """

    nodes: DataFrame
    ends: DataFrame


class Messages:
    """Tuples of whole numbers, handed out least first; when too many wait, they go to files as sorted runs."""

    def __init__(self, folder: str, width: int, most: int = IN_MEMORY) -> None:
        self.folder, self.width, self.most = folder, width, most
        self.waiting: list[tuple] = []
        self.runs: list[tuple] = []  # the next message of each run, and the rest of the run

    def put(self, message: tuple) -> None:
        heappush(self.waiting, message)
        if len(self.waiting) > self.most:
            store, path = opened(f"{self.folder}/{uuid4().hex}")
            with store.open_output_stream(path, compression=None) as out:
                out.write(np.array(sorted(self.waiting), np.int64).tobytes())
            self.waiting = []
            self._advance(self._read(store, path))

    def _read(self, store, path: str) -> Iterator[tuple]:
        with store.open_input_stream(path, compression=None) as source:
            while part := source.read(8 * self.width * 10_000):
                yield from map(tuple, np.frombuffer(part, np.int64).reshape(-1, self.width).tolist())
        store.delete_file(path)

    def _advance(self, run: Iterator[tuple]) -> None:
        if (message := next(run, None)) is not None:
            heappush(self.runs, (message, id(run), run))

    def take(self, address: tuple) -> Iterator[tuple]:
        """Takes out the messages that begin with this address; none that wait are less."""
        while self.waiting and self.waiting[0][: len(address)] == address:
            yield heappop(self.waiting)
        while self.runs and self.runs[0][0][: len(address)] == address:
            message, _, run = heappop(self.runs)
            self._advance(run)
            yield message


def _powers(start: np.ndarray) -> np.ndarray:
    """Both factors to these powers, modulo 2^64."""
    found, square, start = np.ones((len(start), 2), np.uint64), _FACTORS.copy(), start.astype(np.uint64)
    while start.any():
        found = np.where((start & np.uint64(1) == 1)[:, None], found * square, found)
        square, start = square * square, start >> np.uint64(1)
    return found


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted turns: depth and hash of the beginning that each ends, as far as this partition knows.

    A beginning's hash is the sum of its turns' hashes, each times a factor to the power of its depth.
    """
    part, conv, depth, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.append(ids[0] != conv, ids[1:] != ids[:-1]))
        of = np.searchsorted(starts, np.arange(len(ids)), "right") - 1  # -1: goes on from the last batch
        depths = np.arange(1, len(ids) + 1) - np.where(of >= 0, starts[of] if len(starts) else 0, -depth)
        turns = np.stack([x.to_numpy() for x in batch.columns[1:3]], 1).view(np.uint64) * _powers(depths)
        sums = np.cumsum(turns, 0, dtype=np.uint64)
        before = np.concatenate([np.zeros((1, 2), np.uint64), sums])
        sums = sums - np.where((of >= 0)[:, None], before[starts[of]] if len(starts) else before[:1], before[:1] - total)
        conv, depth, total = ids[-1], int(depths[-1]), sums[-1]
        keys = np.concatenate([sums, turns], 1).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(depths), *map(pa.array, keys.T.copy()), pa.array(np.full(len(ids), part, np.int32))], _PREFIX_NAMES)


_PREFIXES = "conv_id long, n_chars long, depth long, key long, key2 long, turn long, turn2 long, part int"
_PREFIX_NAMES = [x.split()[0] for x in _PREFIXES.split(", ")]


def _earlier(parts: list) -> dict[int, tuple[int, int, np.ndarray]]:
    """Of partitions that begin within a conversation: its id, and depth and hash of its turns in earlier partitions."""
    found, last, depth, total = {}, None, 0, np.zeros(2, np.uint64)
    for r in sorted(parts, key=lambda r: r["part"]):
        own = np.array([r["last"]["key"], r["last"]["key2"]], np.int64).view(np.uint64)
        if r["first"] == last:
            found[r["part"]] = last, depth, total
        goes_on = r["first"] == last == r["last"]["conv_id"]
        total = total + own * _powers(np.array([depth]))[0] if goes_on else own
        depth = r["last"]["depth"] + (depth if goes_on else 0)
        last = r["last"]["conv_id"]
    return found


def _beginnings(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, key2, parent, parent2, n_chars) of every turn: the beginning that it ends."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "one", "two"]
    hashed = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"), F.char_length(text).cast("long").alias("n_chars"))
    hashed = stored(spark, hashed, "turns")  # sorting reads its input twice
    local = stored(spark, hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "one", "two", "n_chars").mapInArrow(_prefixes, _PREFIXES), "prefixes")
    parts = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "key", "key2")).alias("last")).collect()  # a row for each partition
    earlier = _earlier(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n_chars, depths, *keys, part = (x.to_numpy() for x in batch.columns)
            keys, depths = np.stack(keys, 1).view(np.uint64), depths.copy()
            for p in np.unique(part):
                if p in earlier:
                    conv, depth, total = earlier[p]
                    at = (part == p) & (ids == conv)
                    keys[at] *= np.tile(_powers(np.array([depth]))[0], 2)
                    keys[at, :2] += total
                    depths[at] += depth
            keys = np.concatenate([keys[:, :2], keys[:, :2] - keys[:, 2:]], 1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(depths), *map(pa.array, keys.T.copy()), batch.column(1)], ["conv_id", "depth", "key", "key2", "parent", "parent2", "n_chars"])

    return local.mapInArrow(run, "conv_id long, depth long, key long, key2 long, parent long, parent2 long, n_chars long")


def _forward(folder: str, stretch: int, in_memory: int):
    """Passes the totals of subtrees from a shard's deepest nodes upwards; returns what each node receives in this shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages, node, parent, total, own, found = Messages(folder, 6, in_memory), None, None, [0, 0, 0], 0, []

        def close() -> None:
            for *_, leaves, saved, children in messages.take(node):
                total[0] += leaves
                total[1] += saved
                total[2] += children
            if any(total):
                found.append((-node[0], *node[1:], *total))
            if (total[0] or total[1] or own) and node[0] % stretch:  # a parent beyond the stretch is told by ``_below``
                messages.put((node[0] + 1, *parent, total[0], total[1], own))

        for batch in batches:
            for depth, key, key2, up, up2, leaves, saved, children, counted in zip(*(x.to_pylist() for x in batch.columns)):
                if node != (-depth, key, key2):
                    if node is not None:
                        close()
                    node, parent, total, own = (-depth, key, key2), (up, up2), [0, 0, 0], 0
                total[0] += leaves
                total[1] += saved
                total[2] += children
                own += counted
            yield _totals(found)
            found.clear()
        if node is not None:
            close()
            yield _totals(found)

    return run


def _totals(found: list[tuple]) -> pa.RecordBatch:
    columns = np.array(found, np.int64).reshape(-1, 6).T
    return pa.RecordBatch.from_arrays([pa.array(x.copy()) for x in columns], [*NODE, "n_leaves", "saved_chars", "n_children"])


def _below(rows: DataFrame, ends: DataFrame, stretch: int) -> DataFrame:
    """For conversations of several stretches: what lies below each of them, as a row at its last node."""
    long = rows.join(ends.where(F.col("depth") >= stretch).select("conv_id"), "conv_id", "left_semi")
    stretches = long.groupBy("conv_id", F.expr(f"depth div {stretch}").alias("stretch")).agg(
        F.max(F.struct(*NODE, "parent", "parent2")).alias("end"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        F.sum(F.when(F.col("depth") % stretch == 0, F.col("own")).otherwise(0)).alias("top"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    before = deeper.rowsBetween(Window.unboundedPreceding, -1)
    told = stretches.select("conv_id", "end.*", F.sum("leaves").over(before).alias("leaves"), F.sum("saved").over(before).alias("saved"), F.lag("top").over(deeper).alias("children"), F.lit(0).cast("long").alias("own"))
    return told.where("children IS NOT NULL")


def trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH, in_memory: int = IN_MEMORY) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, NULL first, and those with one number by role and a hash of the text.
    A NULL role or text is empty. Rows without conv_id belong to no conversation. ``conversations``
    (conv_id) names those that may have no turns; like all others they are members of the root, at
    depth 0. Without conversations there are no nodes.

    ``n_leaves``: childless nodes in the subtree, its top included. ``saved_chars``: characters that
    the subtree saves by keeping each shared turn once.
    """
    zero = F.lit(0).cast("long")
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = listed.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    members = stored(spark, _beginnings(spark, turns).union(roots.select("conv_id", *[zero] * 6)), "members")
    ends = stored(spark, members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*"), "ends")
    counted = members.select(*members.columns, F.lit(1).alias("n"), F.lit(0).alias("ended")).union(ends.select("conv_id", *NODE, zero, zero, zero, F.lit(0), F.lit(1)))
    by_key = counted.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("ended").alias("n_ends"), F.max("n_chars").alias("n_chars"), F.max(F.when(F.col("n") == 1, F.struct("parent", "parent2"))).alias("up"))
    nodes = stored(spark, by_key.select(*NODE, "conv_id", "n_convs", "n_ends", "n_chars", "up.*"), "nodes")

    leaf = F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long")
    own = nodes.select("conv_id", *NODE, "parent", "parent2", leaf.alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), zero.alias("children"), F.lit(1).cast("long").alias("own"))
    rows = own.union(members.select("conv_id", *NODE, "parent", "parent2", *[zero] * 4))
    sharded = rows.union(_below(rows, ends, stretch).select(rows.columns)).repartition("conv_id", F.expr(f"depth div {stretch}"))
    levels = sharded.sortWithinPartitions(F.desc("depth"), "key", "key2").drop("conv_id")
    totals = levels.mapInArrow(_forward(file_folder(spark, "messages"), stretch, in_memory), "depth long, key long, key2 long, n_leaves long, saved_chars long, n_children long")
    summed = totals.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_chars", "n_children")])

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(summed, NODE).join(parents, ["depth", "parent", "parent2"], "left")
    return Trie(found.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """(depth, key, key2, sha256): of the ids of the conversations that end at a node, ascending and joined by commas.

    Ids are joined in blocks of near ids first, so that the task which hashes a node's list gets it in few pieces.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, found = None, None, []
        for batch in batches:
            for *at, ids in zip(*(x.to_pylist() for x in batch.columns)):
                if at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            if found:
                yield _digests(found)
                found = []
        if node is not None:
            yield _digests([(*node, digest.hexdigest())])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(run, "depth long, key long, key2 long, sha256 string")


def _digests(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], [*NODE, "sha256"])
