"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and mapped into memory by its readers.

Tasks count n-grams by 64-bit hashes and pack the counts of one range of contexts into one row, so
that a shuffle moves arrays instead of n-grams. The counts of a range are merged and written as
sorted arrays. Each merge passes on in how many contexts every shorter n-gram occurs, and the next
shuffle merges these, down to single words. Large corpora go through in several parts, each with
some of the ranges, and Spark frees a part's shuffle files before the next one starts. Scoring maps
the arrays and finds n-grams by binary search, a range at a time.

A text is read as ends, its words, an end; every word and the last end is a token, whose context is
the ``order - 1`` words before it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import file_folder, opened, stored
from reelstat.llm.words import chunks, coded
from reelstat.sources.workspace import run_dir

ORDER = 3
RANGE = 32 << 20  # bytes of text whose n-grams are merged together
PARTS = 4  # of the ranges of a corpus that has more text than one range takes
FILES = -1  # stands for a part where rows tell of files
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
END = np.uint64(0x1F0E5A3C7D2B4968)
_PACKED = "range int, words binary, sizes binary, tails binary, next binary, counts binary, kind string, file string, total long, once array<long>"
_FIELDS = [x.split()[0] for x in _PACKED.split(", ")]
_PACKED_SCHEMA = pa.schema(list(zip(_FIELDS, [pa.int32(), *[pa.binary()] * 5, pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())])))


def windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token of the texts, A-Z in lower case: the hashes of the words before it and its own; and how many tokens each text has."""
    codes, of, words = coded(pc.ascii_lower(pc.fill_null(texts, "")))
    counts = np.bincount(of, minlength=len(texts)) + 1
    row = np.full(int(counts.sum()) + (order - 1) * len(texts), END)  # each text behind its own ends
    row[np.arange(len(of)) + of * order + order - 1] = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]  # as ``hashes``, of words that are distinct already
    token = np.arange(int(counts.sum())) + (np.repeat(np.arange(len(texts)), counts) + 1) * (order - 1)
    return np.stack([row[token - k] for k in range(order - 1, -1, -1)], 1), counts


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _contexts(before: np.ndarray) -> np.ndarray:
    """Of the words before each token: hashes of all of them, of all but the first, and so on to the last one."""
    found = [before[:, -1]]
    for k in range(2, before.shape[1] + 1):
        found.append(_pair(before[:, -k], found[-1]))
    return np.stack(found[::-1], 1)


def _rows(**columns: list) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in _PACKED_SCHEMA], schema=_PACKED_SCHEMA)


def _counted(ranges: int, order: int, chosen: int, parts: int):
    """Counts the n-grams and single words of one part of the ranges, and packs them by ranges of their contexts and of the words."""

    def mine(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(keys % np.uint64(ranges) % np.uint64(parts) == chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0):
                tokens, _ = windows(part.column(0), order)
                contexts = _contexts(tokens[:, :-1])
                if len(at := mine(contexts[:, 0])):
                    yield from _packed(contexts[at], tokens[at, -1], np.ones(len(at), np.int64), ranges, str(order))
                if len(at := mine(tokens[:, -1])):
                    words, counts = np.unique(tokens[at, -1], return_counts=True)
                    yield from _packed(words[:, None], words[:0], counts, ranges, "words")

    return run


def _packed(contexts: np.ndarray, second: np.ndarray, counts: np.ndarray, ranges: int, kind: str) -> Iterator[pa.RecordBatch]:
    """A row for each range, with repeated n-grams summed up; ``second`` is empty for single words."""
    if len(second):
        _, at, counts = _summed(_pair(contexts[:, 0], second), counts)
        contexts, second = contexts[at], second[at]
    order = np.lexsort((contexts[:, 0], contexts[:, 0] % np.uint64(ranges)))
    contexts, second, counts = contexts[order], second[order] if len(second) else second, counts[order]
    of = (contexts[:, 0] % np.uint64(ranges)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else []
    for a, b in zip(starts, np.append(starts[1:], len(of)).astype(int)):
        new = np.flatnonzero(np.append(True, contexts[a + 1 : b, 0] != contexts[a : b - 1, 0]))
        sizes = np.diff(np.append(new, b - a))
        yield _rows(range=[int(of[a])], words=[contexts[a:b, 0][new].tobytes()], sizes=[sizes.astype("u4").tobytes()], tails=[contexts[a:b, 1:][new].tobytes()], next=[second[a:b].tobytes()], counts=[counts[a:b].astype("u4").tobytes()], kind=[kind])


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column] or [np.empty(0, kind)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each first stood, and its counts' sum."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[new], order[new], np.add.reduceat(counts[order].astype(np.int64), new)


def _small(numbers: np.ndarray) -> np.ndarray:
    """The numbers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()) if len(numbers) else 0))


def _keys(hashes: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes in little more than five bytes each: where those with the same first bits start, and each one's next 32 and 8 bits."""
    bits = max(len(hashes) // 32, 1).bit_length()
    starts, rest = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)), hashes << np.uint64(bits)
    return [starts.astype("u4"), (rest >> np.uint64(32)).astype("u4"), (rest >> np.uint64(24)).astype("u1")]


def _write(folder: str, arrays: list[np.ndarray]) -> str:
    """The arrays one after another, behind their number, lengths and item sizes; returns the file's address."""
    store, path = opened(folder)
    name = uuid4().hex
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(np.array([len(arrays), *(n for x in arrays for n in (len(x), x.itemsize))], np.int64).tobytes())
        for x in arrays:
            out.write(x.tobytes() + bytes(-x.nbytes % 8))
    return f"{folder}/{name}"


def _merge(folder: str, ranges: int, order: int):
    """Of one range of contexts: writes their n-grams of ``order`` words and their totals, and passes on in how many contexts each shorter one stands."""

    def run(group: pa.Table) -> pa.Table:
        kinds = np.array(group["kind"].to_pylist())
        mine, found = group.filter(pa.array(kinds == str(order))), [_PACKED_SCHEMA.empty_table()]
        number = group["range"][0].as_py()
        if len(counted := group.filter(pa.array(kinds == "words"))):
            words, _, counts = _summed(_joined(counted["words"], "u8"), _joined(counted["counts"], "u4"))
            found.append(_written(folder, number, "words", [*_keys(words), _small(counts)], counts))
        if len(mine):
            sizes = _joined(mine["sizes"], "u4")
            contexts = np.concatenate([_joined(mine["words"], "u8")[:, None], _joined(mine["tails"], "u8").reshape(len(sizes), -1)], 1)
            contexts, second = np.repeat(contexts, sizes, 0), _joined(mine["next"], "u8")
            grams, at, counts = _summed(_pair(contexts[:, 0], second), _joined(mine["counts"], "u4"))
            contexts, second = contexts[at], second[at]
            known, which = np.unique(contexts[:, 0], return_inverse=True)
            totals = np.bincount(which, counts).astype(np.int64)
            by_count = [np.bincount(which, c).astype(np.int64) for c in (counts == 1, counts == 2, counts > 2)]
            again, more = counts > 1, totals > 1  # most n-grams and contexts occur once, and need no numbers
            arrays = [*_keys(grams[~again]), *_keys(grams[again]), _small(counts[again]), *_keys(known[~more]), *_keys(known[more]), *(_small(x[more]) for x in (totals, *by_count))]
            found.append(_written(folder, number, str(order), arrays, counts))
            once = np.ones(len(second), np.int64)
            lower = _packed(contexts[:, 1:], second, once, ranges, str(order - 1)) if order > 2 else _packed(second[:, None], second[:0], once, ranges, "1")
            found += [pa.Table.from_batches([x]) for x in lower]
        return pa.concat_tables(found)

    return run


def _merge_words(folder: str):
    """Of one range of words: writes in how many contexts each stands."""

    def run(group: pa.Table) -> pa.Table:
        words, _, contexts = _summed(np.repeat(_joined(group["words"], "u8"), _joined(group["sizes"], "u4")), _joined(group["counts"], "u4"))
        return _written(folder, group["range"][0].as_py(), "1", [*_keys(words), _small(contexts)], contexts)

    return run


def _written(folder: str, number: int, kind: str, arrays: list[np.ndarray], counts: np.ndarray) -> pa.Table:
    """Writes a range's arrays; the row that tells of the file also has the counts' sum, and how many are 1, 2, 3, 4 or anything."""
    once = [int((counts == c).sum()) for c in (1, 2, 3, 4)] + [len(counts)]
    return pa.Table.from_batches([_rows(range=[number], kind=[kind], file=[_write(folder, arrays)], total=[int(counts.sum())], once=[once])])


def trained(spark: SparkSession, texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts the texts (one column) and writes the model; returns its files, one for each range and length of n-gram, and one of words.

    The number of ranges follows the size of the texts, so that one range fits a task's memory at any
    size. Repeated texts count as often as they occur. The texts are read once for each part of the ranges.
    """
    folder, size = file_folder(spark, "language-model"), texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE))
    parts, text = PARTS if size > RANGE else 1, texts.select(F.col(texts.columns[0]).cast("string"))
    ranges = -(-ranges // parts) * parts
    counts, before = run_dir(spark, "model_counts"), spark.conf.get(FREE_SHUFFLES, "false")
    store, path = opened(counts)

    def merged(n: int, part: int) -> DataFrame:
        return spark.read.schema(f"{_PACKED}, part int").parquet(f"{counts}/{n}").where(F.col("part") == part).drop("part")

    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for n in range(order, 0, -1):
            merge = _merge(folder, ranges, n) if n > 1 else _merge_words(folder)
            for part in range(parts):
                source = text.mapInArrow(_counted(ranges, order, part, parts), _PACKED) if n == order else merged(n + 1, part)
                found = source.groupBy("range").applyInArrow(merge, _PACKED)
                found.withColumn("part", F.expr(f"IF(file IS NULL, range % {parts}, {FILES})")).write.mode("append").partitionBy("part").parquet(f"{counts}/{n}")
                if n < order and store.get_file_info(used := f"{path}/{n + 1}/part={part}").type == fs.FileType.Directory:
                    store.delete_dir(used)  # written above, and merged now
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    files = reduce(DataFrame.union, [merged(n, FILES) for n in range(1, order + 1)])
    return stored(spark, files.select("range", "kind", "file", "total", "once", F.lit(ranges).alias("ranges")), "model_files")


def _discounts(once: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(once, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])])


class Model:
    """A trained model's arrays, mapped from its files."""

    def __init__(self, files: list[tuple[int, str, str, int, list[int]]], ranges: int, order: int) -> None:
        self.ranges, self.order = ranges, order
        self.arrays: dict[str, dict[int, list[np.ndarray]]] = {kind: {} for kind in ["words", *map(str, range(1, order + 1))]}
        once, total = {kind: np.zeros(5, np.int64) for kind in self.arrays}, dict.fromkeys(self.arrays, 0)
        for number, kind, file, own, counts in files:
            self.arrays[kind][number] = _mapped(file)
            once[kind], total[kind] = once[kind] + counts, total[kind] + own
        self.tokens, self.vocabulary, self.types = total["words"], int(once["words"][4]), total["1"]
        self.discounts = {kind: _discounts(x[:4]) for kind, x in once.items()}
        n1, n2 = once["1"][:2]
        self.rest = float(self.discounts["1"][1:] @ [n1, n2, once["1"][4] - n1 - n2]) / self.types if self.types else 1.0

    def _counts(self, kind: str, words: np.ndarray) -> np.ndarray:
        found = np.zeros(len(words), np.int64)
        for number, at in _by_range(words, self.ranges):
            if number in self.arrays[kind]:
                *known, counts = self.arrays[kind][number]
                place, hit = _found(known, words[at])
                found[at[hit]] = counts[place]
        return found

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 P(last word | those before it) of every row, and how often the training texts have the last word."""
        words, which = np.unique(tokens[:, -1], return_inverse=True)
        contexts = self._counts("1", words)
        lower = np.maximum(contexts - self.discounts["1"][np.minimum(contexts, 3)], 0) / max(self.types, 1) + self.rest / (self.vocabulary + 1)
        probability = lower[which]
        hashed = _contexts(tokens[:, :-1])
        for n in range(2, self.order + 1):
            counts, totals, back = self._grams(str(n), hashed[:, self.order - n], tokens[:, -1])
            probability = np.maximum(counts - self.discounts[str(n)][np.minimum(counts, 3)], 0) / np.maximum(totals, 1) + back * probability
        return np.log10(probability), self._counts("words", words)[which]

    def _grams(self, kind: str, contexts: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of n-grams: their counts, those of their contexts, and the share of shorter n-grams behind each context."""
        counts, totals, back = np.zeros(len(second), np.int64), np.zeros(len(second), np.int64), np.ones(len(second))
        grams = _pair(contexts, second)
        for number, at in _by_range(contexts, self.ranges):
            if number not in self.arrays[kind]:
                continue
            arrays = self.arrays[kind][number]
            (total, *by_count), own = arrays[13:], self.discounts[kind][1:]
            place, hit = _found(arrays[10:13], contexts[at])
            totals[at[hit]] = total[place]
            back[at[hit]] = sum(d * n[place] for d, n in zip(own, by_count)) / total[place]
            rest = at[totals[at] == 0]
            once = rest[_found(arrays[7:10], contexts[rest])[1]]
            totals[once], back[once] = 1, own[0]
            at = at[totals[at] > 0]
            counts[at[_found(arrays[:3], grams[at])[1]]] = 1
            at = at[(counts[at] == 0) & (totals[at] > 1)]
            place, hit = _found(arrays[3:6], grams[at])
            counts[at[hit]] = arrays[6][place]
        return counts, totals, back


def _by_range(words: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    of = (words % np.uint64(ranges)).astype(np.min_scalar_type(ranges))  # small numbers are sorted by counting
    order = np.argsort(of, kind="stable")
    for at in np.split(order, np.flatnonzero(of[order][1:] != of[order][:-1]) + 1) if len(order) else []:
        yield int(of[at[0]]), at


def _found(known: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``_keys`` has the wanted hashes, and which of these it has."""
    starts, first, second = known
    if not len(first) or not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = len(starts).bit_length() - 1
    top, rest = (wanted >> np.uint64(64 - bits)).astype(np.int64), wanted << np.uint64(bits)
    one, two = (rest >> np.uint64(32)).astype("u4"), (rest >> np.uint64(24)).astype("u1")
    place, stop, last = starts[top].astype(np.int64), starts[top + 1].astype(np.int64), len(first) - 1
    for k in reversed(range(int((stop - place).max()).bit_length())):
        ahead = place + (1 << k)
        place = np.where((first.take(ahead - 1, mode="clip") < one) & (ahead <= stop), ahead, place)
    hit = np.flatnonzero((place < stop) & (first[np.minimum(place, last)] == one))
    while len(wrong := hit[second[place[hit]] < two[hit]]):  # hashes that differ only in their last bits stand side by side
        place[wrong] += 1
        hit = hit[(place[hit] < stop[hit]) & (first[np.minimum(place[hit], last)] == one[hit])]
    hit = hit[second[place[hit]] == two[hit]]
    return place[hit], hit


def _mapped(file: str) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory; one on an object store is first copied to an unnamed local file."""
    store, path = opened(file)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_stream(path, compression=None) as source, tempfile.TemporaryFile() as copy:
            while part := source.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    n = int(data[:8].view(np.int64)[0])
    at, arrays = 8 + 16 * n, []
    for length, size in data[8:at].view(np.int64).reshape(n, 2).tolist():
        arrays.append(np.frombuffer(data, f"u{size}", length, at) if length else np.empty(0, f"u{size}"))
        at += length * size + -length * size % 8
    return arrays


def scored(spark: SparkSession, docs: DataFrame, files: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    score: log10 of the text's probability; perplexity is 10 ** (-score / n_tokens). base_score:
    the same by add-one word frequencies. A NULL text is empty and has the end as its only token.
    A model without training texts knows no words that it could tell apart, and gives every text the probability 1.
    """
    model_files = [(r["range"], r["kind"], r["file"], r["total"], list(r["once"])) for r in files.collect()]  # a few for each range
    ranges, order = files.agg(F.max("ranges")).first()[0] or 1, max([2, *(int(x[1]) for x in model_files if x[1] != "words")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(model_files, ranges, order)
        for batch in batches:
            for part in chunks(batch, 1):
                tokens, sizes = windows(part.column(1), order)
                score, seen = model.score(tokens)
                starts = np.cumsum(sizes) - sizes
                base = np.log10((seen + 1) / (model.tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), base, score)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (sizes, sums[0], np.full(len(sizes), model.tokens, np.int64), *sums[1:]))], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
