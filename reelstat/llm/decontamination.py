"""Finds benchmark items in documents, also where their numbers, names and units were changed.

Texts become templates: a number, a unit after a number and a run of names each turn into one
typed placeholder, everything else is a lower-case literal without outer punctuation. Windows of
template tokens are joined by hash. A capitalised word that opens a sentence may be a name or not,
so every text is read both ways, and each reading is compared with its like. Hits of one item at one
alignment count only if the values in its slots map consistently: the same name or unit in the item
always meets the same one in the document, and so does the same number before the same word.
An item has leaked into a document that covers 80 % of its windows. Such a document has at least one
of the item's rarest windows, so only these look for documents, and very common windows find none.
Items that are too short for such windows, or have too few literals, are compared word by word as
they are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.storage import stored
from reelstat.llm.words import chunks, coded, hashes

WINDOW = 5
MIN_LITERALS = 3  # of a window's tokens; mere placeholders say nothing
MIN_COVERED = 0.8
FILTER_BITS = 1 << 25  # of the filter that documents' windows pass before the join: 4 MB, whatever the benchmark's size

#: Words that count as a unit after a number.
UNITS = frozenset(
    "% percent mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg t lb lbs pound pounds oz ounces ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks "
    "month months year years $ € £ dollar dollars cent cents euro euros usd eur gbp kmh mph km/h m/s w kw kwh v a hz °c °f degrees".split()
)
#: Numbers as words, alone or joined by hyphens.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
LITERAL, NUMBER, UNIT, NAME = range(4)
_MARKS = ".,;:!?\"'()[]{}<>«»“”‘’¿¡…*#&|=_~`"
_ENDS = "[.!?:][\"')\\]»”’*#&$%|]*$"  # of a sentence
_IN_FIGURES = r"^(?P<number>[$€£]?[+-]?[0-9][0-9.,:/]*)(?P<unit>[^0-9]*)$"
_IN_WORDS = "^(?:{0})(?:-(?:{0}))*$".format("|".join(NUMBER_WORDS))
#: A character of a script without spaces between words; each is a token.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WINDOW_COLUMNS = "id long, text_hash long, reading int, at int, window long, slots array<long>"
PLAIN, NAMED = range(2)  # readings: words that open a sentence are literals, or names if capitalised; -n: windows of n words as written


def _bits(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column, False).to_numpy(zero_copy_only=False)


def _facts(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Of distinct words: kind, hash, the hash of a unit written onto a number (else 0), and whether it ends a sentence."""
    core = pc.utf8_trim(words, _MARKS)
    core = pc.if_else(pc.equal(core, ""), words, core)
    core = pc.replace_substring_regex(core, "(.)['’]s$", "\\1")
    low = pc.utf8_lower(core)
    unit = _bits(pc.is_in(low, pa.array(sorted(UNITS))))
    figures = pc.extract_regex(low, _IN_FIGURES)
    in_figures = _bits(figures.is_valid()) & ~unit
    number = in_figures | (_bits(pc.match_substring_regex(low, _IN_WORDS)) & ~unit)
    name = _bits(pc.and_(pc.utf8_is_title(core), pc.and_(pc.utf8_is_alpha(core), pc.greater(pc.utf8_length(core), 1)))) & ~unit & ~number
    kind = np.select([unit, number, name], [UNIT, NUMBER, NAME], LITERAL).astype(np.int8)
    value, written = hashes(low), np.zeros(len(words), np.uint64)
    if in_figures.any():
        found = figures.filter(pa.array(in_figures))
        value[in_figures] = hashes(pc.utf8_rtrim(found.field("number"), ".,:/"))
        known = _bits(pc.is_in(found.field("unit"), pa.array(sorted(UNITS))))
        written[in_figures] = np.where(known, hashes(found.field("unit")), 0)
    ends = _bits(pc.and_(pc.match_substring_regex(words, _ENDS), pc.match_substring_regex(words, r"[\pL\pN]")))
    return kind, value, written, ends


def _joined(token: np.ndarray, of: np.ndarray, n: int, reading: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n tokens, and whether each lies within one text."""
    size = max(0, len(token) - n + 1)
    hashes = np.full(size, reading, np.int64).view(np.uint64)
    for k in range(n):
        hashes = (hashes ^ token[k : size + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes, of[:size] == of[n - 1 : size + n - 1]


def template_windows(texts: pa.Array, wanted: np.ndarray | None = None, written_sizes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Of all windows of the texts' templates: the text's number, reading, position, hash and slot values (0 for literals).

    With ``wanted``, only those windows that this filter lets pass, and also windows of so many words
    as written. Without it, the texts are items: a number's slot is named by the word behind it as well,
    and texts that have no template windows get windows of words as written instead.
    """
    codes, of, words = coded(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "))
    kind, value, unit, ends = (fact[codes] for fact in _facts(words))
    if len(written := np.flatnonzero(unit)):  # "5km" reads as "5 km"
        kind, value, ends, of = np.insert(kind, written + 1, UNIT), np.insert(value, written + 1, unit[written]), np.insert(ends, written + 1, False), np.insert(of, written + 1, of[written])
    starts_text = np.append(True, of[1:] != of[:-1])[: len(of)]
    opens = np.append(True, ends[:-1])[: len(of)] | starts_text
    after_number = np.append(False, kind[:-1] == NUMBER)[: len(of)] & ~starts_text
    kind[(kind == UNIT) & ~after_number] = LITERAL
    found = [_template(np.where((kind == NAME) & opens, LITERAL, kind) if reading == PLAIN else kind, value, of, opens, reading, wanted) for reading in (PLAIN, NAMED)]
    if wanted is None:
        sizes = np.minimum(np.bincount(of, minlength=len(texts)), WINDOW)
        sizes[np.concatenate([x[0] for x in found])] = 0
        written_sizes = tuple(np.unique(sizes[sizes > 0]).tolist())
    for n in written_sizes:
        hashes, whole = _joined(value, of, n, -n)
        at = _passing(np.flatnonzero(whole if wanted is not None else whole & (sizes[of[: len(whole)]] == n)), hashes, wanted)
        found.append((of[at], np.full(len(at), -n), at - np.searchsorted(of, of[at]), hashes[at], np.zeros((len(at), WINDOW), np.uint64)))
    return tuple(map(np.concatenate, zip(*found)))


def _template(kind: np.ndarray, value: np.ndarray, of: np.ndarray, opens: np.ndarray, reading: int, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The windows of one reading."""
    named = kind == NAME
    starts = np.flatnonzero(~(named & np.append(False, named[:-1])[: len(of)] & ~opens))  # a run of names is one slot
    if len(starts) < WINDOW:
        return *(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64), np.empty((0, WINDOW), np.uint64)
    value, kind, of = np.add.reduceat(value, starts), kind[starts], of[starts]
    literal = kind == LITERAL
    hashes, whole = _joined(np.where(literal, value, kind.astype(np.uint64)), of, WINDOW, reading)
    literals = sum(literal[k : len(hashes) + k].astype(np.int8) for k in range(WINDOW))
    at = _passing(np.flatnonzero((literals >= MIN_LITERALS) & whole), hashes, wanted)
    if wanted is None:
        behind = np.append(np.where(of[1:] == of[:-1], value[1:], np.uint64(0)), np.uint64(0))
        value = np.where(kind == NUMBER, (value ^ behind) * np.uint64(0x9E3779B97F4A7C15), value)
    slots = np.where(literal, np.uint64(0), value | np.uint64(1))
    return of[at], np.full(len(at), reading), at - np.searchsorted(of, of[at]), hashes[at], np.lib.stride_tricks.sliding_window_view(slots, WINDOW)[at]


def _passing(at: np.ndarray, hashes: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    if wanted is None:
        return at
    bit = hashes[at] & np.uint64(FILTER_BITS - 1)
    return at[(wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]


def windows(texts: DataFrame, wanted: np.ndarray | None = None, written_sizes: tuple[int, ...] = ()) -> DataFrame:
    """``template_windows`` of (id, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1):
                own = pc.fill_null(part.column(1), "")
                of, reading, at, hashes, slots = template_windows(own, wanted, written_sizes)
                if not len(of):
                    continue
                found, back = np.unique(of, return_inverse=True)
                text_hash = np.array([xxhash.xxh64_intdigest(own[i].as_buffer(), 42) for i in found], np.uint64).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32)), pa.array(slots.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(of)), pa.array(text_hash[back]), pa.array(reading.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)), lists], ["id", "text_hash", "reading", "at", "window", "slots"])

    return texts.mapInArrow(run, _WINDOW_COLUMNS)


def _filter(item_windows: DataFrame) -> np.ndarray:
    """A bit for every hash among the items' windows, as FILTER_BITS / 64 numbers at most on the driver."""
    bit = F.expr(f"window & {FILTER_BITS - 1}")
    words = item_windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(window & 63 as int))")).alias("bits")).toPandas()
    wanted = np.zeros(FILTER_BITS // 64, np.uint64)
    wanted[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return wanted


def leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """(doc_id, text_hash, item_id, covered): items whose template windows a document covers.

    NULL texts and those without words have no windows and are never reported. A very short item has
    leaked into every text that has its words in a row. Rows that repeat a document or an item give one row. A document without id
    is reported with a NULL id; ``text_hash`` (xxhash64 of the text) tells such documents apart.
    """
    read = lambda rows, name: rows.select(F.col(name).cast("long"), F.col("text").cast("string"))
    items = windows(read(benchmark, "item_id")).distinct()
    items = stored(spark, items.select(F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), "reading", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots")), "items")
    sizes = items.groupBy("item_id", "item_hash", "reading").agg(F.count(F.lit(1)).alias("n_windows"))
    sizes_as_written = tuple(-r["reading"] for r in items.where("reading < 0").select("reading").distinct().collect())  # WINDOW at most
    found = stored(spark, windows(read(docs, "doc_id"), _filter(items), sizes_as_written), "windows")
    item, doc = ["item_id", "item_hash", "reading"], ["id", "text_hash"]

    met = found.groupBy("window", "reading").agg(F.count(F.lit(1)).alias("met"))
    own = Window.partitionBy(*item)
    ranked = items.join(met, ["window", "reading"], "left").select(*item, "window", F.row_number().over(own.orderBy(F.col("met").asc_nulls_first(), "item_at")).alias("rank"), F.count(F.lit(1)).over(own).alias("of"))
    rare = ranked.where(F.col("rank") <= F.col("of") - F.ceil(F.col("of") * min_covered) + 1).select(*item, "window").distinct()
    likely = found.join(rare, ["window", "reading"]).select(*doc, *item).distinct()
    expected = likely.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}).join(items.withColumnsRenamed({c: f"i_{c}" for c in item}), [F.col(c).eqNullSafe(F.col(f"i_{c}")) for c in item]).drop("i_item_id", "i_item_hash", "i_reading")
    expected = expected.withColumnsRenamed({"window": "_window", "reading": "_reading"})
    hits = found.join(expected, [F.col("id").eqNullSafe(F.col("_id")), F.col("text_hash") == F.col("_hash"), F.col("window") == F.col("_window"), F.col("reading") == F.col("_reading")])
    doc = [F.col("id").alias("doc_id"), "text_hash"]
    pairs = F.flatten(F.collect_set(F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)))
    aligned = hits.groupBy(*doc, *item, (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("found"), F.array_distinct(pairs).alias("pairs"))
    consistent = aligned.where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda x: x["item_slots"]))))
    covered = consistent.select("doc_id", "text_hash", *item, F.explode("found").alias("item_at")).groupBy("doc_id", "text_hash", *item).agg(F.count_distinct("item_at").alias("n"))
    share = covered.join(sizes, covered["item_id"].eqNullSafe(sizes["item_id"]) & (covered["item_hash"] == sizes["item_hash"]) & (covered["reading"] == sizes["reading"])).select("doc_id", "text_hash", covered["item_id"], (F.col("n") / F.col("n_windows")).alias("covered"))
    return share.where(F.col("covered") >= min_covered).groupBy("doc_id", "text_hash", "item_id").agg(F.max("covered").alias("covered"))


def text_hash(text: Column) -> Column:
    """The hash by which ``leaks`` names a document's text."""
    return F.xxhash64(F.coalesce(text.cast("binary"), F.lit(b"")))


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that a benchmark item has leaked into."""
    found = stored(spark, leaks(spark, docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "leaks")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (text_hash(docs["text"]) == found["_hash"]), "left_anti")
