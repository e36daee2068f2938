"""The trie of conversations against a plain one built in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reelstat.llm import prefix_trie, queries

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def conversations():
    # made-up turns: many share beginnings, one conversation is long, three are alike
    pick = random.Random(5)
    found = {i * 40_000 + i: [(pick.choice(["user", "assistant"]), pick.choice(["a", "é 😀", ""])) for _ in range(pick.randrange(7))] for i in range(150)}
    found[7] = [("user", str(i % 10)) for i in range(900)]
    found[8] = found[9] = found[10] = found[7][:700]
    return found


def test_nodes_of_long_and_shared_conversations(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns, ids = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_trie(conversations)
    assert {tuple(r) for r in queries.prefix_nodes(spark, turns, ids).collect()} == want
    # short stretches and little memory take the ways of long conversations and wide levels
    cut = prefix_trie.trie(spark, turns, ids, stretch=5, in_memory=3).nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()
    assert len(cut) == len(want) and {tuple(r) for r in cut} == {x[:-1] for x in want}


def test_nulls_ties_repeats_and_other_columns(spark):
    # made-up turns
    rows = [(1, None, None, None, 5), (1, 0, "user", "x", 5), (2, None, "", "", 6), (2, 0, "user", "x", 6), (3, 0, "user", "x", 7), (3, 0, "user", "x", 7), (None, 0, "user", "x", 8)]
    turns = spark.createDataFrame(rows, TURNS + ", depth long")
    want = plain_trie({1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x")], 3: [("user", "x")] * 2})
    assert {tuple(r) for r in queries.prefix_nodes(spark, turns).collect()} == want


def test_no_conversations(spark):
    assert queries.prefix_nodes(spark, spark.createDataFrame([], TURNS)).count() == 0


def test_messages_come_least_first_also_from_files(spark, tmp_path):
    messages, pick = prefix_trie.Messages(str(tmp_path), 2, most=7), random.Random(2)
    sent = sorted((pick.randrange(20), i) for i in range(100))
    for message in pick.sample(sent, len(sent)):
        messages.put(message)
    assert list(tmp_path.iterdir())
    assert [sorted(messages.take((address,))) for address in range(20)] == [[x for x in sent if x[0] == address] for address in range(20)]
    assert not list(tmp_path.iterdir())
