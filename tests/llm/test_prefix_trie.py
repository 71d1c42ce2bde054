from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm.prefix_trie import conversation_trie, find_closing, least_between

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(conversations):
    """{conv_id: [(role, text), ...]} to the rows of the trie."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(x) > len(other) and x[:len(other)] == other for x in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up(rng, count):
    """Conversations that share beginnings; the texts are made up for the test."""
    return {int(c) * 7 - 50: [(("user", "assistant")[d % 2], "ä" * int(rng.integers(3))) for d in range(int(rng.integers(7)))]
            for c in rng.permutation(count)}


@pytest.mark.parametrize("shard_turns", [1, 9, 10_000])
def test_agrees_with_brute_force(spark, shard_turns):
    conversations = made_up(np.random.default_rng(shard_turns), 150)
    conversations |= {5000 + i: [("user", "hot")] * 40 for i in range(60)} | {6000: [("user", "hot")] * 300}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, everyone, shard_turns).select(*COLUMNS).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 3, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumns(
        {"path": F.lit("clash"), "key": F.lit(1), "a.b": F.lit(2)})
    found = {tuple(r) for r in conversation_trie(turns).select(*COLUMNS).collect()}
    assert found == brute_force({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]})
    assert conversation_trie(turns.limit(0)).count() == 0
    only_named = conversation_trie(turns.limit(0), turns).select(*COLUMNS).collect()
    assert {tuple(r) for r in only_named} == brute_force({1: [], 2: []})


def test_searches():
    rng = np.random.default_rng(1)
    steps, excess = [1], 1
    while excess or len(steps) < 500:
        steps.append(int(rng.choice([-1, 1])) if excess > 1 or len(steps) > 500 else 1)
        excess += steps[-1]
    running, stack, closing = np.cumsum(steps), [], {}
    for place, step in enumerate(steps):
        if step > 0:
            stack.append(place)
        else:
            closing[stack.pop()] = place
    openings = np.array(sorted(closing))
    assert find_closing(running, openings).tolist() == [closing[place] for place in openings]
    first = rng.integers(0, 400, 200)
    last = first + rng.integers(0, len(steps) - 400, 200)
    assert least_between(running, first, last).tolist() == [running[a:b + 1].min() for a, b in zip(first, last)]
