"""SimHash near-duplicates through a Gray-ordered hierarchical index.

A document's fingerprint takes, per bit, the majority over the hashes of its word shingles.
Distinct fingerprints are linked where they differ in few bits. To find the links, each
fingerprint is filed under masked bit patterns: of ``distance + 4`` blocks, two fingerprints
within the distance agree on at least four, so they meet under one pattern of four blocks. Under
each pattern the fingerprints lie in Gray order, where neighbours share most bits, and form a
binary tree whose nodes hold the bits that all their members share. The tree joins itself from
the top: a pair of nodes whose shared bits already differ too much is dropped with all its
members. Tasks return a spanning forest of what they link, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.decontamination import text_hash
from reelstat.llm.storage import stored

SEED = 42
#: Node pairs looked at together; bounds a task's memory.
FRONTIER = 1 << 19


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64 majority bits over the hashes of a text's word shingles, as a signed integer; 0 without words."""
    words = (text or b"").lower().split()  # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_hash(F.col("text"))).mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """Where a bit pattern stands in the Gray code's order."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def masks(distance: int) -> list[int]:
    """Masks of 4 out of ``distance + 4`` blocks of bits: two patterns within the distance agree under one."""
    n = distance + 4
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 4)]


def linked(group: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints sorted by group and Gray rank: of each, the position of its component's first member.

    Links join fingerprints of one group that differ in ``distance`` bits or fewer.
    """
    parent = np.arange(len(bits))
    levels = [(bits, bits, group, group)]  # bits that all members of a node have, that any has, first and last group
    while len(levels[-1][0]) > 1:
        every, some, first, last = levels[-1]
        odd = len(every) % 2
        up = (every[:-1:2] & every[1::2], some[:-1:2] | some[1::2], first[:-1:2], last[1::2])
        levels.append(tuple(np.append(x, y[-1:]) for x, y in zip(up, levels[-1])) if odd else up)
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > FRONTIER:
            stack += [(level, a[i : i + FRONTIER], b[i : i + FRONTIER]) for i in range(0, len(a), FRONTIER)]
            continue
        every, some, first, last = levels[level]
        shared = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = np.bitwise_count((every[a] ^ every[b]) & shared) <= distance
        width = 1 << level
        inside = last[a] - first[a] + 1 < np.minimum((a + 1) * width, len(bits)) - a * width  # a group with two members or more
        keep = near & np.where(a == b, inside, last[a] == first[b])
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if level == 0:
            _unite(parent, a, b)
            continue
        size = len(levels[level - 1][0])
        a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        keep = (b < size) & (a <= b)
        stack.append((level - 1, a[keep], b[keep]))
    return parent


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the components of a[i] and b[i]; every entry of ``parent`` keeps naming its component's first member."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (higher := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = higher


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints within ``distance`` bits, without the links these imply."""
    filed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("pattern")) for i, mask in enumerate(masks(distance))
    ])).alias("node")).select("node.*", "fingerprint")
    ordered = filed.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", gray_rank(F.col("fingerprint")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = [np.concatenate([x, y.to_numpy()]) for x, y in zip(rest, batch.columns)]
            mask, pattern, bits = rest
            if not len(bits):
                continue
            new = np.append(True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1]))
            cut = len(bits) if batch is None else np.flatnonzero(new)[-1]  # the last pattern may go on in the next batch
            rest = [x[cut:] for x in rest]
            if cut:
                parent = linked(np.cumsum(new[:cut]), bits[:cut].view(np.uint64), distance)
                moved = np.flatnonzero(parent != np.arange(cut))
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[parent[moved]])], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Each step groups with partial minima and joins on
    the node, so a node with very many neighbours is split like any skewed join.
    """

    def handed(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(least, "a").select("a", "b", F.least("a", "low").alias("low"))

    tidy = lambda pairs: pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda pairs: pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = stored(spark, tidy(edges), "links")
    before, now = None, state(pairs)
    while now != before:
        large = handed(pairs.union(pairs.select("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = tidy(large)
        small = handed(large)
        small = small.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("x")).select("x.*")
        pairs = stored(spark, tidy(small), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest doc_id that links reach.

    Texts without words share fingerprint 0 and are linked like any others. A NULL doc_id never
    names a component unless it has no other member.
    """
    return grouped(spark, docs, shingle, distance).select("doc_id", "fingerprint", "component_id")


def grouped(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """As ``near_duplicates``, with text_hash and root, which tells components apart also where ids are NULL or repeated."""
    prints = stored(spark, fingerprints(docs, shingle), "fingerprints")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(spark, links(distinct, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(spark, rooted, "rooted")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "root", "component_id")
    return prints.join(named, "fingerprint")
