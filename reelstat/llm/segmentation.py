"""SentencePiece encoding: the model's own ids, the n most probable segmentations, and decoding.

The pieces of a SentencePiece model span a lattice over the text. A forward Viterbi pass gives the
best score up to every position; backward A* search then uses these scores as its heuristic, which
is exact, so segmentations leave the search in the order of their scores. No piece crosses from a
word into the space before the next one, so the lattice falls apart into words: each is searched
alone, and a document's n best segmentations differ from the best one only in the n - 1 words
whose second choice costs least.

A BPE model has merge ranks instead of probabilities. Those of its pieces are estimated from the
documents: how often the model's own encodings of all texts use each piece. Bytes cost more than any piece.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelstat.llm.words import chunks

BYTE_COST = 10.0  # on top of the rarest piece
CHUNK = 1 << 20  # bytes of text encoded together: their ids and segmentations take many times as much memory
COLUMNS = "ids array<int>, best_ids array<int>, score double, alternatives array<struct<score: double, edits: array<struct<at: int, length: int, ids: array<int>>>>>"


class _Rows(dict):
    """Numbers words in the order they are first met, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row


class Encoder:
    """A model that encodes texts word by word, which gives the ids of whole texts since no piece runs on over a space."""

    TOGETHER = 20_000  # words whose ids are held as lists at a time

    def __init__(self, model_file: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        if any(re.search("[^ ] ", p) for p in self.pieces.values()):
            raise ValueError("a piece of this model runs on over a space")
        joined = {c for p in self.pieces.values() if len(p) > 1 for c in p}
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        self.words = re.compile(rf"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +").findall
        self._break = len(model.encode("\n"))

    def split(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct runs of the texts, each up to the next space and with the spaces before it; the number of each run in order, and the text it stands in.

        The model puts one space before every text. A run has one word, or several around line breaks and tabs.
        """
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        parts = split.flatten().dictionary_encode()
        codes, of = parts.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        blank = pc.index(parts.dictionary, "").as_py()  # between two spaces, or at an end of a text
        kept = np.flatnonzero((codes != blank) | np.append(of[1:] != of[:-1], True)) if len(of) else np.empty(0, np.int64)
        spaces = np.diff(kept, prepend=-1)
        real = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)[of[kept]] > 0
        kept, spaces = kept[real], spaces[real]
        runs = pa.array(spaces * len(parts.dictionary) + codes[kept]).dictionary_encode()
        before, code = np.divmod(runs.dictionary.to_numpy(), max(len(parts.dictionary), 1))
        return [" " * n + part for n, part in zip(before.tolist(), parts.dictionary.to_numpy(zero_copy_only=False)[code])], runs.indices.to_numpy(), of[kept]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The model's ids of each word."""
        # The model adds a space before what it encodes: the word's own one, or one before a line break that is cut off.
        spaced = [len(word) > 1 and word[0] == " " for word in words]
        found = self.model.encode([word[1:] if s else "\n" + word for word, s in zip(words, spaced)], num_threads=1)
        return [ids if s else ids[self._break :] for ids, s in zip(found, spaced)]

    def counts(self, words: Counter[str]) -> np.ndarray:
        """How often the encodings of these words use each piece."""
        total, left = np.zeros(self.size, np.int64), iter(words.items())
        while part := dict(islice(left, self.TOGETHER)):
            ids = self.encode(list(part))
            times = np.repeat(np.fromiter(part.values(), np.int64, len(part)), np.fromiter(map(len, ids), np.int64, len(ids)))
            total += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times, self.size).astype(np.int64)
        return total


class Lattice:
    """The pieces of a model, and the searches over words; keeps the words met, up to ``MOST`` of them, then those met most often.

    counts: how often each piece is used, by id, for its probability.
    """

    MOST = 300_000
    TOGETHER = 100_000  # characters searched in one pass

    def __init__(self, encoder: Encoder, counts: np.ndarray) -> None:
        self.encoder, model, pieces = encoder, encoder.model, encoder.pieces
        total = math.log(int(counts.sum()) + len(counts))
        self.starts: dict[str, tuple[int, float] | None] = {}  # of every start of a piece: the piece that it is, if any
        for i, piece in pieces.items():
            for end in range(1, len(piece)):
                self.starts.setdefault(piece[:end], None)
            self.starts[piece] = (i, math.log(int(counts[i]) + 1) - total)
        self.longest = max(map(len, pieces.values()))
        self.byte = {x: i for i in range(model.get_piece_size()) if model.is_byte(i) for x in [int(model.id_to_piece(i)[1:-1], 16)]}
        self.byte_score = -total - BYTE_COST
        bytes_of = [pieces[i].encode() if i in pieces else b"" for i in range(model.get_piece_size())]
        for x, i in self.byte.items():
            bytes_of[i] = bytes([x])
        self.written, self.written_size = np.frombuffer(b"".join(bytes_of), np.uint8), np.array([*map(len, bytes_of)])
        self.written_at = np.cumsum(self.written_size) - self.written_size
        # the starts as states of an automaton: state 0 is no start, 1 to 4 stand for a character's bytes, 5 is the empty start
        state = {"": 5} | {start: i for i, start in enumerate(self.starts, 6)}
        moves = np.array(sorted([(state[start[:-1]] << 21 | ord(start[-1]), i) for start, i in state.items() if start]))
        self.moves, self.leads = np.append(moves[:, 0], 1 << 62), np.append(moves[:, 1], 0).astype(np.int32)
        self.near = np.zeros((len(state) + 5, 128), np.int32)  # the same moves by state and ASCII character
        ascii_ = np.flatnonzero(moves[:, 0] & 0x1FFFFF < 128)
        self.near[moves[ascii_, 0] >> 21, moves[ascii_, 0] & 127] = moves[ascii_, 1]
        found = [self.starts.get(start) or (-1, -math.inf) for start in state]
        self.piece = np.array([-1] * 5 + [i for i, _ in found], np.int32)
        self.gain = np.array([-math.inf, *(k * self.byte_score for k in range(1, 5)), *(gain for _, gain in found)])
        self.byte_ids = np.array([self.byte[x] for x in range(256)], np.int32)
        # the table of words: of each its place among ``ids``, their number, their score, what the second choice costs, and how often it was met
        self.row, self.words = _Rows(), []
        self.searched: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}
        self.ids, self.at, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.score, self.cost, self.used = np.empty(0), np.empty(0), np.empty(0, np.int64)
        self.own, self.own_at, self.own_size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)  # the model's ids

    def _forget(self) -> None:
        """Makes room among the words, but keeps those that come again and again, up to half of ``MOST``."""
        kept = np.flatnonzero(self.used > 1)
        if len(kept) > self.MOST // 2:
            kept = np.sort(kept[np.argpartition(-self.used[kept], self.MOST // 2)[: self.MOST // 2]])
        self.words, self.row = [self.words[i] for i in kept.tolist()], _Rows()
        self.row.update(zip(self.words, range(len(kept))))
        self.searched = {key: found for key, found in self.searched.items() if key[0] in self.row}
        self.ids, self.own = _joined(self.ids, self.at[kept], self.size[kept]), _joined(self.own, self.own_at[kept], self.own_size[kept])
        self.size, self.own_size, self.score, self.cost = self.size[kept], self.own_size[kept], self.score[kept], self.cost[kept]
        self.at, self.own_at = np.cumsum(self.size) - self.size, np.cumsum(self.own_size) - self.own_size
        self.used = self.used[kept] // 2  # words that do not come again go next time

    def arcs(self, word: str) -> tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]:
        """By end position: arcs (start, ids, score); and the best score up to every position."""
        into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(len(word) + 1)]
        best = [0.0] + [-math.inf] * len(word)
        starts = self.starts
        for i in range(len(word)):
            here = best[i]
            for j in range(i + 1, len(word) + 1):
                piece = starts.get(word[i:j], False)
                if piece:
                    into[j].append((i, piece[:1], piece[1]))
                    if here + piece[1] > best[j]:
                        best[j] = here + piece[1]
                elif piece is False:
                    break
            if starts.get(word[i]) is None:  # a character that is no piece: its bytes
                ids = tuple(self.byte[x] for x in word[i].encode("utf-8", "replace"))
                into[i + 1].append((i, ids, len(ids) * self.byte_score))
                best[i + 1] = max(best[i + 1], here + len(ids) * self.byte_score)
        return into, best

    def search(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations as (score, ids), best first, by A* from the end; kept, since the same words are often the cheapest to change."""
        if (word, n) not in self.searched:
            self.searched[word, n] = self._search(word, n)
        return self.searched[word, n]

    def _search(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        into, best = self.arcs(word)
        order, found = count(), []
        heap = [(-best[-1], next(order), len(word), 0.0, None)]
        while heap and len(found) < n:
            total, _, at, score, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total, ids))
                continue
            for start, piece, gain in into[at]:
                heapq.heappush(heap, (-round(best[start] + gain + score, 9), -next(order), start, gain + score, (piece, path)))
        return found

    def rows(self, words: list[str]) -> np.ndarray:
        """The words' rows in the table; new words are searched together."""
        if len(self.row) > self.MOST:
            self._forget()
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        new, self.row.new = self.row.new, []
        self.words += new
        start, parts = 0, []
        while start < len(new):  # some words at a time, so that memory follows the longest word and not the batch
            end, chars = start, 0
            while end < len(new) and (chars < self.TOGETHER or end == start):
                chars, end = chars + len(new[end]), end + 1
            found = self.encoder.encode(new[start:end])
            own_size = np.fromiter(map(len, found), np.int64, len(found))
            parts.append((*self.best(new[start:end]), np.fromiter(chain.from_iterable(found), np.int32, own_size.sum()), own_size))
            start = end
        if parts:
            ids, size, score, cost, own, own_size = map(np.concatenate, zip(*parts))
            self.own_at = np.append(self.own_at, len(self.own) + np.cumsum(own_size) - own_size)
            self.own_size, self.own = np.append(self.own_size, own_size), np.append(self.own, own)
            self.at = np.append(self.at, len(self.ids) + np.cumsum(size) - size)
            self.ids, self.size, self.score, self.cost = np.append(self.ids, ids), np.append(self.size, size), np.append(self.score, score), np.append(self.cost, cost)
        self.used = np.bincount(rows, minlength=len(self.words)) + np.append(self.used, np.zeros(len(new), np.int64))
        return rows

    def _moved(self, state: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states after one more character each; 0 where no piece starts so."""
        moved = self.near[state, chars & 127]
        far = np.flatnonzero(chars > 127)
        if len(far):
            key = np.left_shift(state[far], 21, dtype=np.int64) | chars[far]
            place = np.searchsorted(self.moves, key)
            moved[far] = np.where(self.moves[place] == key, self.leads[place], 0)
        return moved

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words' best ids one after another; per word their number, their score, and what the second choice costs.

        One forward pass over all words at once, which keeps the two best scores up to every position.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        first_node = np.cumsum(length + 1) - length - 1  # a word's characters come after a node for its start
        last_node = first_node + length
        inner = np.ones(len(chars), bool)
        inner[first_node] = False
        # positions by their distance from the word's start, longer words first: those of one step lie together
        by_length = np.argsort(-length, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[by_length] = np.arange(len(words))
        going = np.searchsorted(-length[by_length], -np.arange(1, int(length.max()) + 1), "right")  # words that have a first, second ... character
        begin = np.append(0, np.cumsum(going))
        place = np.zeros(len(chars), np.int64)
        place[inner] = begin[np.arange(len(chars))[inner] - np.repeat(first_node, length) - 1] + np.repeat(rank, length)
        # reach[end, -k]: the state after the k characters before a position; gain[-k]: its score, in order of ``place``
        reach = np.zeros((len(chars), self.longest), np.int32)
        gain = np.full((self.longest, begin[-1]), -math.inf)
        end, stop = np.flatnonzero(inner), np.repeat(last_node, length)
        state = np.full(len(end), 5, np.int32)
        for k in range(1, self.longest + 1):
            state = self._moved(state, chars[end])
            fits = np.flatnonzero(state)
            end, stop, state = end[fits], stop[fits], state[fits]
            reach[end, -k] = state
            gain[-k, place[end]] = self.gain[state]
            further = end < stop
            end, stop, state = end[further] + 1, stop[further], state[further]
            if not len(end):
                break
        raw = np.flatnonzero(inner & (self.piece[reach[:, -1]] < 0))  # characters that are no piece: their bytes
        reach[raw, -1] = 1 + (chars[raw] > 0x7F) + (chars[raw] > 0x7FF) + (chars[raw] > 0xFFFF)

        gain[-1, place[raw]] = self.gain[reach[raw, -1]]

        firsts, seconds = [np.zeros(len(words))], [np.full(len(words), -math.inf)]  # of the last steps
        length_of, score, cost = np.empty(begin[-1], np.int64), np.zeros(len(words)), np.full(len(words), math.inf)  # length_of: the last piece's on the best way
        for n, start in zip(going.tolist(), begin.tolist()):
            back = len(firsts)
            own = gain[-back:, start : start + n]
            one, two = np.array([x[:n] for x in firsts]) + own, np.array([x[:n] for x in seconds]) + own
            chosen, each = one.argmax(0), np.arange(n)
            length_of[start : start + n] = back - chosen
            first = one[chosen, each]
            one[chosen, each] = -math.inf
            second = np.maximum(one, two).max(0)
            score[:n], cost[:n] = first, first - second  # stays with a word's last step
            firsts, seconds = [*firsts, first][-self.longest :], [*seconds, second][-self.longest :]
        came = np.where(inner, length_of[place], 0)

        on_path, node = np.zeros(len(chars), bool), last_node
        while len(node):
            on_path[node] = True
            node = node - came[node]
            node = node[inner[node]]
        path = np.flatnonzero(on_path)
        state = reach[path, -came[path]]
        as_bytes = state < 5
        sizes = np.where(as_bytes, state, 1)
        ids = np.repeat(self.piece[state], sizes)
        written = chars[path[as_bytes]].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(as_bytes, sizes)] = self.byte_ids[np.frombuffer(written, np.uint8)]
        size = np.add.reduceat(sizes, np.searchsorted(path, first_node))
        return ids, size, score[rank], cost[rank]

    def encode(self, texts: list[str], n: int) -> list[tuple[np.ndarray, np.ndarray, float, list[tuple[float, list[tuple[int, int, list[int]]]]]]]:
        """Of each text the model's ids, the most probable ids, their score, and the next n - 1 segmentations as edits to these."""
        runs, which, of = self.encoder.split(pa.array(texts, pa.string()))
        words = [*map(self.encoder.words, runs)]
        length = np.fromiter(map(len, words), np.int64, len(words))
        rows = _joined(self.rows([*chain.from_iterable(words)]), (np.cumsum(length) - length)[which], length[which])
        size, own_size = self.size[rows], self.own_size[rows]
        likely, own = _joined(self.ids, self.at[rows], size), _joined(self.own, self.own_at[rows], own_size)
        at, own_at = np.append(0, np.cumsum(size)), np.append(0, np.cumsum(own_size))
        ends = np.cumsum(np.bincount(of, length[which], len(texts)).astype(np.int64)).tolist()
        return [(own[own_at[a] : own_at[b]], ids := likely[at[a] : at[b]], *self._chosen(ids, rows[a:b], at[a:b] - at[a], n)) for a, b in zip([0, *ends], ends)]

    def _chosen(self, ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, n: int) -> tuple[float, list[tuple[float, list[tuple[int, int, list[int]]]]]]:
        """The score of a text's most probable ids, and the next n - 1 segmentations; its words' ids begin at ``starts``."""
        cost, score = self.cost[rows], float(self.score[rows].sum())
        open_ = np.flatnonzero(cost < math.inf)
        if len(open_) >= n:
            open_ = open_[cost[open_] <= np.partition(cost[open_], n - 1)[n - 1]]
        cheapest = open_[np.argsort(cost[open_], kind="stable")][: n - 1]
        choices: list[tuple[float, list[tuple[int, int, list[int]]]]] = [(0.0, [])]
        for i in sorted(cheapest.tolist()):
            at, length = int(starts[i]), int(self.size[rows[i]])
            chosen = ids[at : at + length].tolist()
            own = [(float(self.score[rows[i]]), chosen), *(x for x in self.search(self.words[rows[i]], n) if x[1] != chosen)]
            choices = heapq.nsmallest(n, [(cost + own[0][0] - s, [*edits, (at, length, other)] if k else edits) for cost, edits in choices for k, (s, other) in enumerate(own)], key=lambda x: x[0])
        return score, [(score - cost, edits) for cost, edits in choices[1:]]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of these ids."""
        ids = np.asarray(ids, np.int64)
        return _joined(self.written, self.written_at[ids], self.written_size[ids])[1:].tobytes().decode("utf-8", "replace")


def _joined(ids: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of ``ids`` that start at ``at``, one after another."""
    return ids[np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())]


@lru_cache(maxsize=1)
def encoder(model_file: str) -> Encoder:
    """A model, loaded once per Python worker."""
    return Encoder(model_file)


@lru_cache(maxsize=1)
def lattice(model_file: str, counts: bytes) -> Lattice:
    """The lattice of a model, built once per Python worker."""
    return Lattice(encoder(model_file), np.frombuffer(counts, np.int64))


def piece_counts(docs: DataFrame, model_file: str) -> np.ndarray:
    """By id, how often the model's encodings of all texts use each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = encoder(model_file), Counter()
        total = np.zeros(model.size, np.int64)
        for batch in batches:
            for part in chunks(batch, 0):
                runs, which, _ = model.split(part.column(0))
                words.update(dict(zip(runs, np.bincount(which, minlength=len(runs)).tolist())))
                if len(words) > Lattice.MOST:
                    total += model.counts(words)
                    words.clear()
                pa.default_memory_pool().release_unused()  # the worker lives on, and its next steps need the memory
        total += model.counts(words)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["piece", "n"])

    counts = np.zeros(encoder(model_file).size, np.int64)
    for row in docs.select("text").mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():  # the model's pieces at most
        counts[row["piece"]] = row["n"]
    return counts


def encoded(docs: DataFrame, model_file: str, n: int = 4) -> DataFrame:
    """``docs`` with the text's ids instead of the text, its n most probable segmentations, and whether decoding ids gives the text back.

    ids: the model's own encoding. best_ids and score: the most probable segmentation and the logarithm
    of its probability. alternatives: the next n - 1, each as edits to best_ids: ``length`` ids from
    ``at`` on give way to other ids. Short texts may have fewer. NULL and empty texts have no ids and
    score 0. exact is false only for texts with a ``▁``, which the model takes for a space.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids", "best_ids", "score", "alternatives", "exact")]
    source = docs.select(*kept, "text")
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [COLUMNS, "exact boolean"])

    counts = piece_counts(docs, model_file).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model_file, counts)
        kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for whole in batches:
            for batch in chunks(whole, len(kept), CHUNK):
                ids, best, scores, others, exact = [], [], [], [], []
                texts = [text or "" for text in batch.column(len(kept)).to_pylist()]
                for text, (own, likely, score, more) in zip(texts, pieces.encode(texts, n)):
                    ids.append(own)
                    best.append(likely)
                    scores.append(score)
                    others.append([{"score": s, "edits": [{"at": a, "length": m, "ids": x} for a, m, x in edits]} for s, edits in more])
                    exact.append(pieces.decode(own) == text)
                lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)], dtype=np.int32)), pa.array(np.concatenate(x))) for x in (ids, best)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *lists, pa.array(scores, pa.float64()), pa.array(others, kind), pa.array(exact, pa.bool_())], [*kept, "ids", "best_ids", "score", "alternatives", "exact"])
                pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)
