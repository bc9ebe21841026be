"""The prefix trie against a plain recursive version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from keyfold.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def nodes(conversations):
    """The rows of the trie of {conv_id: [(role, text), ...]}, built by listing every opening."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    words = lambda path: len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
    rows = set()
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        leaves = sum(all(q[:len(p)] != p or len(q) == len(p) for q in subtree) for p in subtree)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), leaves,
                  sum((len(members[p]) - 1) * words(p) for p in subtree), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, n):
    """Made-up conversations: few different turns, one very common conversation, one very long one, some without a turn."""
    r = random.Random(seed)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "hello there"), ("user", "a\tb  c\n")]
    talks = {c: [r.choice(turns) for _ in range(r.randrange(5))] for c in range(n)}
    talks |= {c: turns[:3] for c in range(n, 2 * n)}
    return talks | {3 * n: [turns[k % 2] for k in range(60)], 3 * n + 1: [turns[k % 2] for k in range(70)]}


def table(spark, talks):
    """Rows in any order; empty roles and texts are stored as null now and then, and the first turn has no number."""
    rows = [(c, None if k == 0 else k, role or None, text or (None if c % 2 else ""), "x", "x")
            for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long")


def test_trie_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ENDS_PER_ROW", 3)
    talks = made_up(5, 90)
    want = nodes(talks)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for coalesced in ("true", "false"):  # one shard, then many whose borders fall into the common conversation
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
        got = [tuple(r) for r in prefix_trie.prefix_trie(*table(spark, talks)).collect()]
        assert len(got) == len(want)
        assert set(got) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_no_conversations_and_no_turns(spark):
    assert prefix_trie.prefix_trie(*table(spark, {})).count() == 0
    assert {tuple(r) for r in prefix_trie.prefix_trie(*table(spark, {4: [], 9: []})).collect()} == nodes({4: [], 9: []})


def test_ids_without_a_turn_need_the_list_of_conversations(spark):
    turns, _ = table(spark, {1: [("user", "a")], 2: []})
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == nodes({1: [("user", "a")]})
