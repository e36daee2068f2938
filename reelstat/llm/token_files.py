"""Token ids as Arrow files of equal-length sequences that can be mapped into memory.

Documents are tokenized in ascending order of doc_id and laid end to end. Every file holds record
batches with fixed-size lists: ``ids`` (16-bit, ``LENGTH`` to a sequence), and two bit masks,
``used`` (0 where the file's last sequence is padded) and ``ends`` (1 at a document's last id).
Sequence k of a batch is a view of the mapped file, without parsing or copying. A second file
beside it lists the documents.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.storage import file_folder, opened, stored
from reelstat.llm.words import chunks, coded

LENGTH = 2048
SEQUENCES = 256  # to a record batch
END_ID = 1
SCHEMA = pa.schema([("ids", pa.list_(pa.uint16(), LENGTH)), ("used", pa.list_(pa.uint8(), LENGTH // 8)), ("ends", pa.list_(pa.uint8(), LENGTH // 8))])


def _joined(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin and measure so, one after another."""
    shift = starts - np.cumsum(sizes) + sizes
    return pool[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Words:
    """Ids of texts by way of their words, for tokenizers that drop white space and never look across it.

    Words of Latin letters, perhaps with marks behind, are taken apart there, and new parts go straight
    to the tokenizer's BPE model; its normalizer and splitter cost several times as much and leave such
    words as they are but for their case. Trials show first whether this tokenizer treats words so;
    otherwise all words, or all texts, take the long way.
    """

    MOST = 500_000  # parts kept
    LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
    MARKS = ".,;:!?|*#$%&"
    PLAIN = f"^(?P<letters>[{LETTERS}]+)(?P<marks>[{re.escape(MARKS)}]*)$"
    TEXT = " The cat,  the hat:\n\n\tit's 12.5 élan\r\n(or so) "

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the ids of this tokenizer need more than 16 bits")
        split = self.tokenizer.pre_tokenizer
        self.written = {ord(c): "".join(x for x, _ in split.pre_tokenize_str(c)) for c in self.LETTERS if not c.isascii()} if split else {}
        self._forget()
        trial = [*self.LETTERS, *(f"Es{c}e{m}{m}" for c in self.LETTERS for m in self.MARKS), *(f"on{a}{b}" for a in self.MARKS for b in self.MARKS)]
        self.short = True
        self.short = _joined(*self._of(pa.array(trial))).tobytes() == b"".join(self._long(trial))
        self.by_words = self._long([self.TEXT]) == [b"".join(self._long(self.TEXT.split()))]

    def _forget(self) -> None:
        self.rows = {"": 0}  # of each part met; its ids lie in ``pool`` from ``starts``, ``sizes`` many
        self.starts, self.sizes, self.pool = np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0, np.uint16)

    def _long(self, words: list[str]) -> list[bytes]:
        return [array("H", x.ids).tobytes() for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _by_model(self, parts: list[str]) -> list[bytes]:
        tokenize, written = self.tokenizer.model.tokenize, self.written
        return [array("H", [x.id for x in tokenize(part if part.isascii() else part.translate(written))]).tobytes() for part in parts]

    def _learnt(self, words: pa.Array, ids_of, mark: str = "") -> np.ndarray:
        """The row of every word; ``ids_of`` gives the ids of new ones, which are kept under their name behind ``mark``."""
        coded_words = words.dictionary_encode()
        names, known = coded_words.dictionary.to_pylist(), self.rows
        if mark:
            names = [mark + x for x in names]
        new = [x for x in names if x not in known]
        found = ids_of([x[len(mark) :] for x in new])
        known.update(zip(new, range(len(known), len(known) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes, self.pool = np.append(self.sizes, sizes), np.append(self.pool, np.frombuffer(b"".join(found), np.uint16))
        return np.fromiter(map(known.__getitem__, names), np.int64, len(names))[coded_words.indices.to_numpy()]

    def _of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: a pool, and where each word's begin and how many they are."""
        if len(self.rows) > self.MOST:
            self._forget()
        parts = pc.extract_regex(words, self.PLAIN)
        plain = parts.is_valid().to_numpy(zero_copy_only=False) if self.short else np.zeros(len(words), bool)
        rows = np.zeros((len(words), 2), np.int64)
        if plain.any():
            parts = parts.filter(pa.array(plain))
            rows[plain, 0] = self._learnt(pc.utf8_lower(parts.field("letters")), self._by_model)
            rows[plain, 1] = self._learnt(parts.field("marks"), self._by_model)
        if not plain.all():
            rows[~plain, 0] = self._learnt(words.filter(pa.array(~plain)), self._long, " ")
        sizes = self.sizes[rows].sum(1)
        return _joined(self.pool, self.starts[rows.ravel()], self.sizes[rows.ravel()]), np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each closed by ``end``, and how many each has."""
        if self.by_words:
            codes, of, words = coded(texts)
            pool, starts, sizes = self._of(words)
            own, counts = _joined(pool, starts[codes], sizes[codes]), np.bincount(of, sizes[codes], len(texts)).astype(np.int64) + 1
        else:
            found = self._long([x or "" for x in texts.to_pylist()])
            own, counts = np.frombuffer(b"".join(found), np.uint16), np.array([len(x) // 2 + 1 for x in found], np.int64)
        ids, inner = np.full(int(counts.sum()), end, np.uint16), np.ones(int(counts.sum()), bool)
        inner[np.cumsum(counts) - 1] = False
        ids[inner] = own
        return ids, counts


@lru_cache(maxsize=1)
def _words(tokenizer_file: str) -> Words:
    """Loaded once per Python worker, which keeps the words met."""
    return Words(tokenizer_file)


def _batch(ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Sequences of these ids; the last is padded with zeros."""
    n = -(-len(ids) // LENGTH)
    padded, used, last = np.zeros(n * LENGTH, np.uint16), np.zeros(n * LENGTH, bool), np.zeros(n * LENGTH, bool)
    padded[: len(ids)], used[: len(ids)], last[ends] = ids, True, True
    columns = [padded, np.packbits(used, bitorder="little"), np.packbits(last, bitorder="little")]
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), type=t) for x, t in zip(columns, SCHEMA.types)], schema=SCHEMA)


def written(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Writes all documents; returns the files in order as (part, file, n_tokens).

    NULL texts are empty and consist of ``end_id`` alone. Rows that repeat a doc_id stay, ordered by
    a hash of the text; rows without doc_id come first.
    """
    folder = file_folder(spark, "tokens")
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("hash"))
    ordered = keyed.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        name, words = uuid4().hex, None
        waiting, ends, total, full = np.empty(0, np.uint16), np.empty(0, np.int64), 0, LENGTH * SEQUENCES
        for batch in batches:
            if words is None:
                words = _words(tokenizer_file)
                out, docs_out = (store.open_output_stream(f"{path}/{name}.{x}", compression=None) for x in ("tokens", "docs"))
                tokens, listed = pa.ipc.new_file(out, SCHEMA), pa.ipc.new_file(docs_out, pa.schema([("doc_id", pa.int64())]))
            for part in chunks(batch, 1):
                ids, counts = words.encode(part.column(1), end_id)
                ends, waiting = np.append(ends, len(waiting) + np.cumsum(counts) - 1), np.append(waiting, ids)
                listed.write_batch(pa.RecordBatch.from_arrays([part.column(0)], ["doc_id"]))
                while len(waiting) >= full:
                    here = np.searchsorted(ends, full)
                    tokens.write_batch(_batch(waiting[:full], ends[:here]))
                    waiting, ends, total = waiting[full:], ends[here:] - full, total + full
        if words:
            if len(waiting):
                tokens.write_batch(_batch(waiting, ends))
            for x in (tokens, listed, out, docs_out):
                x.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [f"{folder}/{name}"], "n_tokens": [total + len(waiting)]})

    return stored(spark, ordered.mapInArrow(run, "part int, file string, n_tokens long"), "token_files")


def read(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    start: how many ids all documents before it have; ids_crc32: of its ids as 32-bit numbers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # over a row for each file
    placed = files.select("file", before.alias("start")).repartition(max(1, files.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in ((x.as_py(), y.as_py()) for batch in batches for x, y in zip(*batch.columns)):
            store, path = opened(file)
            with store.open_input_file(f"{path}.tokens") as source, store.open_input_file(f"{path}.docs") as listed:
                tokens, doc_ids = pa.ipc.open_file(source), pa.ipc.open_file(listed).read_all().column(0).combine_chunks()
                lengths, sums, length, crc = [], [], 0, 0
                for k in range(tokens.num_record_batches):
                    ids, used, ends = (x.values.to_numpy() for x in tokens.get_batch(k).columns)
                    wide = ids[: int(np.unpackbits(used).sum())].astype("<u4")
                    begin = 0
                    for end in np.flatnonzero(np.unpackbits(ends, bitorder="little")) + 1:
                        lengths.append(length + int(end) - begin)
                        sums.append(zlib.crc32(wide[begin:end], crc))
                        begin, length, crc = int(end), 0, 0
                    length, crc = length + len(wide) - begin, zlib.crc32(wide[begin:], crc)
                starts = start + np.cumsum([0, *lengths[:-1]], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
