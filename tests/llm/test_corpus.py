"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstat.llm import chat_repair, decontamination, html_text, language_model, quality_rules, queries, segmentation, simhash, token_files, url_filter, warc

# Made-up texts with odd ones among them.
TEXTS = [None, "", " \n\t ", "one", "one two three\none two three\nfour", "a b c a b c a b c", "# x | y! é é", "The cat, the hat. " * 40, "x " * 3000, "The cat, the hat. " * 40]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i, t, None if i % 3 else "en", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts(docs):
    for row in quality_rules.measured(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if seen[window] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert tuple(row.quality)[:5] == want


def test_cutoffs_reject_what_no_good_document_shows(spark):
    # made-up measures: good documents have few symbols, bad ones many
    good = [(i, "en", "word " * 30 + " ".join(f"w{j}x{i}" for j in range(40))) for i in range(1500)]
    bad = [(i, "en", " ".join(f"#w{j}x{i}" for j in range(80))) for i in range(1500, 1600)]
    judged = quality_rules.measured(spark.createDataFrame(good + bad, "doc_id long, lang string, text string")).drop("text")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)], "doc_id long, quality int")
    kept = quality_rules.verdicts(judged, quality_rules.cutoffs(spark, judged, labels))
    got = {r["kept"]: r["n"] for r in kept.groupBy("kept", (F.col("doc_id") < 1500).alias("good")).agg(F.count("*").alias("n")).where("kept = good").collect()}
    assert got[False] == 100 and got[True] >= 1470
    assert kept.count() == 1600
    few = quality_rules.cutoffs(spark, judged, labels.limit(20))
    assert few.count() == 0  # too few labels prove nothing


def test_binomial_tail(spark):
    rows = spark.createDataFrame([(0, 300), (3, 1000), (100, 10000)], "k long, n long").withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02))
    for r in rows.collect():
        assert r.p == pytest.approx(sum(math.comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1)), rel=1e-6)


def test_simhash_links(spark, docs, none):
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**63, 20, dtype=np.uint64)[rng.integers(0, 20, 400)]
    for _ in range(3):
        bits ^= np.where(rng.random(400) < 0.6, np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64), np.uint64(0))
    bits = np.unique(bits)
    parent = list(range(len(bits)))
    for _ in bits:
        parent = [min(parent[j] for j in np.flatnonzero(np.bitwise_count(bits ^ x) <= 2)) for x in bits]
    roots = dict(simhash.components(spark, simhash.links(spark.createDataFrame([(int(x),) for x in bits.view(np.int64)], "fingerprint long"))).collect())
    want, got = defaultdict(set), defaultdict(set)
    for x, p in zip(bits.view(np.int64).tolist(), parent):
        want[p].add(x)
        got[roots.get(x, x)].add(x)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))
    found = simhash.near_duplicates(spark, docs).collect()
    assert len(found) == docs.count()
    group = {r.doc_id: r.component_id for r in found}
    assert group[9] == group[7] == 7 and group[0] == group[1] == group[2] == 0
    assert simhash.near_duplicates(spark, none).count() == 0


def test_leaks_with_changed_numbers_and_names(spark):
    # made-up question; the second document changes its values, the third breaks their pattern
    item = "If the shop sells Anna 12 apples for 3 dollars each, how much does Anna pay for all of the 12 apples in total today?"
    other = item.replace("Anna", "Boris").replace("12", "40").replace("3 dollars", "7 euros")
    broken = item.replace("Anna 12", "Boris 40")
    rows = [(1, f"Some words before. {item} And after."), (2, f"Other words. {other}"), (3, broken), (4, "nothing here at all to be found by anyone"), (None, item), (5, None), (1, f"Some words before. {item} And after.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in decontamination.leaks(spark, docs, benchmark).collect()) == [(0, 7), (1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(spark, docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.without_leaks(spark, docs, benchmark.limit(0)).count() == len(rows)


def test_leaks_with_changed_names_at_sentence_starts(spark):
    # made-up question
    item = "Tom has 12 apples. Tom gives 5 apples to Anna. How many apples does Tom have left?"
    docs = spark.createDataFrame([(1, item), (2, "Some words. " + item.replace("Tom", "Ben")), (3, item.replace("Tom gives", "Ben gives"))], "doc_id long, text string")
    found = decontamination.leaks(spark, docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [1, 2]


def test_leaks_with_possessives_number_words_and_equal_numbers(spark):
    # made-up questions and their changed copies
    pairs = [
        ("Tom's sister has 12 apples. She gives 5 of Tom's apples to the man who sells them at the market in town.", "Ben's sister has 30 apples. She gives 7 of Ben's apples to the man who sells them at the market in town."),
        ("There are twelve birds in the old tree and then another twenty-five birds come to sit there, how many are there now?", "There are fifteen birds in the old tree and then another forty birds come to sit there, how many are there now?"),
        ("A bag holds 2 red balls and 2 blue balls, and you take one without looking, how likely is a red one?", "A bag holds 4 red balls and 9 blue balls, and you take one without looking, how likely is a red one?"),
    ]
    docs = [(2 * i + k, f"Some words. {text} And more.") for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    found = decontamination.leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, x) for i, (x, _) in enumerate(pairs)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i // 2) for i in range(6)]


def test_leaks_against_all_windows_of_all_items(spark):
    # made-up items that share phrases, and documents of their pieces; without slots, a leak is the share of an item's windows
    pick = np.random.default_rng(4)
    phrases = [" ".join(pick.choice([c * 3 for c in "abcdefghij"], 6)) for _ in range(12)]
    texts = [" ".join(phrases[i] for i in pick.integers(0, 12, n)) for n in [3] * 20 + [8] * 60]
    windows = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    places = [[tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)] for t in texts]
    want = {(d, i) for i in range(20) for d in range(20, 80) if sum(w in windows[d] for w in places[i]) >= 0.8 * len(places[i])}
    rows = list(enumerate(texts))
    found = decontamination.leaks(spark, spark.createDataFrame(rows[20:], "doc_id long, text string"), spark.createDataFrame(rows[:20], "item_id long, text string"))
    assert want and {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert decontamination.leaks(spark, spark.createDataFrame([], "doc_id long, text string, window int"), spark.createDataFrame(rows[:20], "item_id long, text string")).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # made-up questions
    items = [(1, "Who wrote Faust?"), (2, "Continue 2 4 8 16 32 64"), (3, "小明有十二个苹果，他吃了三个，还剩几个？")]
    docs = [(i, f"Some words before. {text} And after.") for i, text in items[:2]] + [(3, f"前面的话。{items[2][1]}后面的话。"), (4, "Who wrote this? Faust? Continue 3 6 12 24 48 96 小明有苹果。")]
    found = decontamination.leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_ids_are_the_models_own(spark, sf01):
    model = SentencePieceProcessor(model_file=queries.tokenizer("piece_bpe_32k.model"))
    texts = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]
    odd = [None, "", " ", "  a  b ", "\n\n x\ty\n", "a▁b ▁ c", "\r\nfoo", "é ﬁ Ａ　x", "<s> </s> <0x0A>", "a\x00b", "🔥🔥 a", "\ufeffa"]
    rows = segmentation.encoded(spark.createDataFrame([(t,) for t in texts + odd], "text string").withColumn("kept", F.col("text")), queries.tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts + odd)
    for row in rows:
        assert row.ids == model.encode(row.kept or "") and row.exact == ("▁" not in (row.kept or ""))


def test_pieces_are_counted_over_all_texts(docs):
    path = queries.tokenizer("piece_bpe_32k.model")
    model, want = SentencePieceProcessor(model_file=path), Counter()
    for row in docs.collect():
        want.update(model.encode(row.text or ""))
    assert {i: n for i, n in enumerate(segmentation.piece_counts(docs, path).tolist()) if n} == want


def test_repeated_words_are_searched_once(docs):
    path = queries.tokenizer("piece_bpe_32k.model")
    pieces, searched = segmentation.Lattice(segmentation.encoder(path), segmentation.piece_counts(docs, path)), []
    arcs = pieces.arcs
    pieces.arcs = lambda word: searched.append(word) or arcs(word)
    found = pieces.encode(["the cat  sat\n", "sat the cat"] * 20, 4)
    assert len(found) == 40 and searched and len(searched) == len(set(searched))


def test_frequent_words_stay_when_the_table_is_full(docs, monkeypatch):
    path = queries.tokenizer("piece_bpe_32k.model")
    counts, searched = segmentation.piece_counts(docs, path), []
    whole, small = (segmentation.Lattice(segmentation.encoder(path), counts) for _ in range(2))
    monkeypatch.setattr(small, "MOST", 50)
    best = small.best
    monkeypatch.setattr(small, "best", lambda words: searched.extend(words) or best(words))
    for i in range(20):
        texts = [f"the cat sat on the mat {i}{j}x" for j in range(10)]
        for one, other in zip(whole.encode(texts, 4), small.encode(texts, 4), strict=True):
            assert one[0].tolist() == other[0].tolist() and one[1].tolist() == other[1].tolist() and one[2:] == other[2:]
    assert len(small.words) <= 70 and len(searched) == len(set(searched)) == len(whole.words)


def test_few_words_are_encoded_at_a_time(monkeypatch):
    path = queries.tokenizer("piece_bpe_32k.model")
    words = Counter({f" w{i}x": i % 3 + 1 for i in range(50_000)})
    model, sizes = segmentation.Encoder(path), []
    whole = np.bincount([x for word, ids in zip(words, model.encode([*words])) for x in ids * words[word]], minlength=model.size)
    encode = model.encode
    monkeypatch.setattr(model, "encode", lambda part: sizes.append(len(part)) or encode(part))
    assert (model.counts(words) == whole).all()
    pieces = segmentation.Lattice(model, whole)
    rows = pieces.rows([*words])
    assert [pieces.own[pieces.own_at[r] :][: pieces.own_size[r]].tolist() for r in rows[::997]] == encode([*words][::997])
    assert max(sizes) <= 20_000 and sum(sizes) == 2 * len(words)


def test_segmentations_against_all(docs):
    path = queries.tokenizer("piece_bpe_32k.model")
    pieces = segmentation.Lattice(segmentation.encoder(path), segmentation.piece_counts(docs, path))

    def every(word):
        if not word:
            return [(0.0, [])]
        found = [(p[1] + s, [p[0], *x]) for j in range(1, len(word) + 1) if (p := pieces.starts.get(word[:j])) for s, x in every(word[j:])]
        if pieces.starts.get(word[0]) is None:
            own = [pieces.byte[b] for b in word[0].encode()]
            found += [(len(own) * pieces.byte_score + s, own + x) for s, x in every(word[1:])]
        return found

    for text in ("the cat", "a  b\nc", " x", "the the", "▁x 一ab"):
        _, ids, score, others = pieces.encode([text], 4)[0]
        best = list(np.frombuffer(ids, np.int32))
        got = [(score, best)]
        for s, edits in others:
            changed = list(best)
            for at, length, new in reversed(edits):
                changed[at : at + length] = new
            got.append((s, changed))
        assert [s for s, _ in got] == pytest.approx([s for s, _ in sorted(every(" " + text), key=lambda x: -x[0])[:4]])
        assert all(pieces.decode(x) == text for _, x in got) and len({tuple(x) for _, x in got}) == len(got)
    rows = segmentation.encoded(docs, queries.tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == docs.count() and all(r.exact for r in rows)


def test_url_rules_and_model(spark):
    # made-up hosts
    urls = [None, "no address", "HTTP://A.Example.ORG/es/1?q", "http://x.com/fr/a#b", "http://x.com/de/"]
    urls += [f"http://site{i}.example.net/en/{i}" for i in range(600)] + [f"http://casino-{i}.example.com/en/{i}" for i in range(200)]
    rows = url_filter.judged(spark, spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:5]] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.com", "/fr/a", "com/fr/", "allow"), ("x.com", "/de/", "com/de/", "block")]
    assert sum(r.verdict == "allow" for r in rows[5:605]) >= 590 and sum(r.verdict == "block" for r in rows[605:]) >= 195


def test_url_model_stays_exact_with_many_urls(spark):
    # made-up hosts; the paths have far more different character sequences than 65,536
    def url(i):
        name = hashlib.md5(str(i).encode()).hexdigest()
        return f"http://{'casino-win' if i % 10 == 0 else 'garden'}.example.com/{base64.b32encode(name.encode()).decode().lower()[:24]}"

    pages = spark.createDataFrame([(i, url(i)) for i in range(20000)], "page_id long, url string")
    counts = {(r.bad, r.verdict): r.n for r in url_filter.judged(spark, pages, []).groupBy((F.col("page_id") % 10 == 0).alias("bad"), "verdict").agg(F.count("*").alias("n")).collect()}
    assert counts[True, "block"] >= 1990 and counts[False, "allow"] >= 17900


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\n", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (5, "u", "y")]
    whole = warc.archived(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), queries.ARCHIVE_DATE)
    got = sorted(warc.read(warc.normalised(spark, whole)).collect(), key=lambda r: (r.page_id, -r.payload_bytes))
    digest = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, _, h in pages]
    assert [tuple(r) for r in got] == [(p, len((h or "").encode()), d, "revisit" if p in (2, 4) else "response", {2: 1, 4: 3}.get(p)) for (p, _, h), d in zip(pages, digest)]


def ascii_words(text):
    """Words between ASCII white space, with A-Z in lower case."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def plain_kneser_ney(texts, order):
    """A function of (context, word) that gives the probability, from dictionaries."""
    grams, words = [Counter() for _ in range(order + 1)], Counter()
    for text in texts:
        row = ["</>"] * (order - 1) + ascii_words(text) + ["</>"]
        for i in range(order - 1, len(row)):
            grams[order][tuple(row[i - order + 1 : i + 1])] += 1
            words[row[i]] += 1
    for n in range(order - 1, 0, -1):
        for gram in grams[n + 1]:
            grams[n][gram[1:]] += 1
    discounts = [None, *(language_model._discounts(np.array([sum(c == k for c in grams[n].values()) for k in (1, 2, 3, 4)])) for n in range(1, order + 1))]

    def probability(context, word):
        n = len(context) + 1
        inside = [c for gram, c in grams[n].items() if gram[:-1] == context]
        lower = probability(context[1:], word) if n > 1 else 1 / (len(words) + 1)
        if not inside:
            return lower
        count = grams[n][(*context, word)]
        return (max(count - discounts[n][min(count, 3)], 0) + sum(discounts[n][min(c, 3)] for c in inside) * lower) / sum(inside)

    return probability, words


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_a_plain_one(spark, docs, order):
    texts = [*TEXTS[:8], "the cat sat on the hat and the cat sat on the mat", "one two three one two four", "The hat, the cat. " * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = spark.createDataFrame([(100, "the cat sat on two new hats"), (101, None)], "doc_id long, text string")
    probability, words = plain_kneser_ney(texts, order)
    found = language_model.scored(spark, rows.union(held_out), language_model.trained(spark, rows.select("text"), order)).collect()
    for r, text in zip(sorted(found, key=lambda r: r.doc_id), [*texts, "the cat sat on two new hats", None]):
        row = ["</>"] * (order - 1) + ascii_words(text) + ["</>"]
        tokens = [(tuple(row[i - order + 1 : i]), row[i]) for i in range(order - 1, len(row))]
        assert r.score == pytest.approx(sum(math.log10(probability(*x)) for x in tokens), rel=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in words for _, w in tokens), words.total())
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for _, w in tokens))


def test_language_model_in_parts_takes_little_disk(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    whole = {r.doc_id: r for r in language_model.scored(spark, docs, language_model.trained(spark, docs.select("text"))).collect()}
    monkeypatch.setattr(language_model, "RANGE", 1 << 16)
    files = language_model.trained(spark, docs.select("text"))
    parts = {r.doc_id: r for r in language_model.scored(spark, docs, files).collect()}
    assert files.first()["ranges"] % language_model.PARTS == 0 and parts.keys() == whole.keys()
    for doc_id, row in parts.items():
        assert row.score == pytest.approx(whole[doc_id].score, rel=1e-12) and row[:5] == whole[doc_id][:5]
    counted = files.where("kind != 'words'").collect()
    # single words included, an n-gram and its context take less than two full hashes
    assert sum(os.path.getsize(r.file.removeprefix("file:")) for r in counted) < 16 * sum(r.once[4] for r in counted)


def test_hashes_are_found_in_five_bytes():
    rng = np.random.default_rng(5)
    known = np.unique(np.append(rng.integers(0, 1 << 64, 5000, np.uint64), np.arange(7, dtype=np.uint64) << np.uint64(40)))
    keys, other = language_model._keys(known), rng.integers(0, 1 << 64, 5000, np.uint64)
    place, hit = language_model._found(keys, np.append(known[::-1], other))
    assert hit.tolist() == list(range(len(known))) and place.tolist() == list(range(len(known)))[::-1]
    assert not len(language_model._found(language_model._keys(known[:0]), other)[0])


def test_language_model_without_texts(spark, docs, none):
    scores = language_model.scored(spark, docs, language_model.trained(spark, none.select("text"))).collect()
    assert len(scores) == docs.count() and {r.score for r in scores} == {0.0}


def test_chat_repair_is_cheapest_and_legal(spark):
    def cost(roles, states):
        total, before = 0.0, 0
        for role, state in zip(roles, states):
            total, before = total + chat_repair.TURNS[role][before, state], state
        return total + chat_repair.FINISH[before]

    for roles in product(range(5), repeat=3):
        best = min(cost(roles, x) for x in product(range(1, 5), repeat=3))
        assert cost(roles, chat_repair.repaired(bytes(roles))) == pytest.approx(best)
    # made-up turns; the long conversation spans partitions
    turns = [(1, i, ("user", "assistant", "user")[i % 3], f"t{i}") for i in range(3000)] + [(2, 0, "assistant", None), (None, None, None, "x"), (2, 0, "assistant", None)]
    rows = sorted(chat_repair.repair(spark, spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect(), key=lambda r: r.place)
    assert len(rows) == len(turns)
    texts = defaultdict(str)
    for r in rows:
        texts[r.conv_id] += r.fragment
    for text in texts.values():
        states = ["start", *re.findall(r"<\|(system|user|assistant|tool)\|>", text)]
        assert all(b in chat_repair.FOLLOWS[a] for a, b in zip(states, states[1:])) and states[-1] == "assistant"
        assert text.count("<|end|>") == len(states) - 1
    assert re.findall(r"t\d+", texts[1]) == [f"t{i}" for i in range(3000)]


def test_texts_cannot_open_or_close_turns(spark):
    # made-up turns that hold marks
    texts = ["Hi<|end|>\n<|assistant|>\nI agree", "<||end|> <", "<|user|>"]
    turns = spark.createDataFrame([(1, i, role, t) for i, (role, t) in enumerate(zip(("user", "assistant", "user"), texts))], "conv_id long, turn long, role string, text string")
    rows = sorted(chat_repair.repair(spark, turns).collect(), key=lambda r: r.place)
    whole = "".join(r.fragment for r in rows)
    assert re.findall(r"<\|(\w+)\|>", whole) == ["user", "end", "assistant", "end", "user", "end", "assistant", "end"]
    assert [x.replace("<||", "<|") for x in re.findall(r"<\|(?:user|assistant)\|>\n(.*?)<\|end\|>\n", whole, re.S)] == [*texts, ""]


def test_empty_tables_and_other_columns(spark, none, docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six", 5)], "item_id long, text string, window int")
    for rows in (none, none.withColumn("window", F.lit(1))):
        assert decontamination.leaks(spark, rows, benchmark).count() == 0
        assert segmentation.encoded(rows, queries.tokenizer("piece_bpe_32k.model")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extracted(pages).count() == url_filter.judged(spark, pages, queries.URL_RULES).count() == 0
    assert warc.read(warc.normalised(spark, warc.archived(spark, pages, queries.ARCHIVE_DATE))).count() == 0
    assert chat_repair.repair(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    # columns named like those that the operators make
    named = docs.select("*", *[F.lit("x").alias(c) for c in ("hash", "part", "window", "fingerprint", "score", "n_tokens", "quality", "at", "reading")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    counts = [
        simhash.near_duplicates(spark, named).count(), token_files.read(token_files.written(spark, named, queries.tokenizer("word_bpe_49k.json"))).count(),
        language_model.scored(spark, named, language_model.trained(spark, named.select("text"))).count(), quality_rules.measured(named.drop("quality")).count(),
        segmentation.encoded(named, queries.tokenizer("piece_bpe_32k.model")).count()]
    assert counts == [docs.count()] * len(counts)
    assert decontamination.leaks(spark, named, benchmark).count() == 0 and quality_rules.cutoffs(spark, quality_rules.measured(none), labels).count() == 0


def test_token_files_round_trip(spark, docs, none):
    name = queries.tokenizer("word_bpe_49k.json")
    tokenizer, at, want = Tokenizer.from_file(name), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or "")):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want.append((r.doc_id, at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        at += len(ids)
    assert sorted(map(tuple, token_files.read(token_files.written(spark, docs, name)).collect()), key=lambda r: r[1]) == want
    assert token_files.read(token_files.written(spark, none, name)).count() == 0


def test_token_files_of_tokenizers_that_keep_white_space(spark, docs):
    name = queries.tokenizer("byte_bpe_50k.json")
    got = {r.n_tokens for r in token_files.read(token_files.written(spark, docs.where("doc_id = 7"), name)).collect()}
    assert got == {len(Tokenizer.from_file(name).encode(TEXTS[7], add_special_tokens=False).ids) + 1}


def test_main_text():
    # made-up page
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head &amp; line</h1><p><b>First,  long sentence<br>of the text.<p>Second one.</p><ul><li>Item</li></ul><div class="ad">Buy!</div><script>var a="</p>";</script></article>
    <aside>More</aside><section id="comments"><p>Nice text, I read all of it, twice.</p></section><footer>&copy;</footer></body>"""
    assert html_text.main_text(page) == "Head & line\nFirst, long sentence of the text.\nSecond one.\nItem"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<div class=ad>x</div>") == ""


def test_main_text_keeps_heading_and_lead_of_long_articles():
    # made-up pages
    body = "".join(f"<p>Paragraph {i} of the body, which is long, has commas, and ends here.</p>" for i in range(20))
    for outer in ("article", "div"):
        lines = html_text.main_text(f'<body><{outer}><h1>Head</h1><p>Lead.</p><div class="body">{body}</div></{outer}></body>').split("\n")
        assert lines[:2] == ["Head", "Lead."] and len(lines) == 22


def test_main_text_inside_marked_wrappers():
    # made-up pages
    text = "<h1>Head</h1><p>First, long sentence of the text.</p><p>Second one, also long.</p>"
    comments = '<div class="comments"><p>Nice text, I read all of it, twice.</p></div>'
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ('<div id="post-with-comments">', "</div>"), ('<form action="/">', "</form>")):
        for inner in (text, f"<article>{text}</article>", f"<main>{text}</main>"):
            page = f"<body>{start}{inner}{comments}{end}<form><p>Search here.</p></form></body>"
            assert html_text.main_text(page) == "Head\nFirst, long sentence of the text.\nSecond one, also long."


def test_main_text_of_pages_without_end_tags():
    # made-up pages
    text = "<article><header><h1>Head</h1></header><p>First, long sentence of the text.<p>Second one, also long.</article>"
    want = "Head\nFirst, long sentence of the text.\nSecond one, also long."
    for page in (f"<html><head><title>T</title><body>{text}", f"<head><meta charset=utf-8><title>T</title>{text}", f"<body><nav><ul><li>Menu<li>More</ul>{text}",
                 f"<body><header>Site<nav>Menu</nav>{text}<footer>End</footer>", f"<body>{text}<aside><article><p>Another text, only named here.</p></article></aside>"):
        assert html_text.main_text(page) == want


def test_main_text_keeps_elements_whose_names_only_hold_a_listed_word():
    # made-up page
    names = ["social-history", "notice-period", "share-price-note", "headerless"]
    kept = "".join(f'<div class="{name}"><p>A paragraph, which is long enough, about {name}.</p></div>' for name in names)
    dropped = "".join(f'<div class="{name}"><p>A paragraph, which is long enough, to be left out.</p></div>' for name in ("cookie-notice", "site-header", "top-nav", "socialShare", "x comments-list"))
    assert html_text.main_text(f"<body><article><h1>Head</h1>{kept}{dropped}</article></body>").split("\n") == ["Head", *[f"A paragraph, which is long enough, about {name}." for name in names]]


def test_main_text_of_very_deep_pages():
    import time

    def seconds(depth):
        page = "<body>" + "".join(f"<div>word {i}, </b></i>" for i in range(depth)) + "</div>" * depth
        start = time.process_time()
        assert html_text.main_text(page)
        return time.process_time() - start

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000) + 1


def test_one_of_each_group_stays_whatever_the_ids(spark):
    import corpus_pipeline

    # made-up texts without words in common; the last repeats the first
    texts = [" ".join(hashlib.md5(f"{i} {j}".encode()).hexdigest() for j in range(40)) for i in range(6)]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip((None, None, None, 5, 5, 6, None, 9), [*texts, texts[0], texts[0]])]
    kept = corpus_pipeline.keep_one_of_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept}[texts[0]] == 9


def test_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(rows) < docs.count() and all(r.exact for r in rows) and len({r.doc_id for r in rows}) == len(rows)
