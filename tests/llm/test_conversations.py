"""The prefix trie against one built turn by turn. All conversations are made up for the test."""

import collections
import hashlib
import random

import pytest

from shoplens.llm import conversations

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def talks():
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "né?", "no"]))
    found = {i: [turn() for _ in range(rng.randint(1, 9))] for i in range(150)}
    found |= {i: found[3] for i in range(200, 260)} | {300: [turn() for _ in range(70)]}
    return found | {301: found[300][:40] + [turn() for _ in range(20)]}


def expected(found):
    members = collections.defaultdict(list)
    for c, turns in found.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    out = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(found[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("stretch", [1024, 8])
def test_matches_plain_trie(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "MEMBERS", 7)
    rows = [(c, i if i else None, role or None, text or None, c) for c, turns in talks().items() for i, (role, text) in enumerate(turns)]
    schema = "conv_id bigint, turn bigint, role string, text string, depth bigint"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], schema).repartition(3)
    silent = spark.createDataFrame([(500,), (501,)], "conv_id bigint")
    got = conversations.prefix_trie(turns, turns.select("conv_id").union(silent)).select(*COLUMNS).collect()
    want = expected(talks() | {500: [], 501: []})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_turns_with_one_number_keep_a_fixed_order(spark):
    rows = [(c, 1, "user", text) for c, texts in ((1, "abb"), (2, "bab")) for text in texts]
    got = conversations.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in got.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.prefix_trie(none).count() == 0
