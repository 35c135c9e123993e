"""The prefix trie against a plain dictionary of beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from contrail.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, parent string"


def rows(conversations):
    return [(c, i, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        turns = [(role or "", text or "") for role, text in conversations[conv]]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = ",".join(str(c) for c, last in convs if last)
        found.append((
            convs[0][0], len(path), members[path[:-1]][0][0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p and q for q in members) for p in below),
            sum((len(members[p]) - 1) * words(p) for p in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, conversations, **more):
    turns = spark.createDataFrame(rows(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, conversation_trie(turns, ids, **more).collect()), key=str)


def test_trie_equals_a_dictionary_of_beginnings(spark):
    rng = random.Random(3)
    conversations = {0: [], 5: [], 900: [("user", None), (None, "a\tb  c\n")], 901: [("user", "")], 902: [("us", "er")]}
    for conv in range(10, 150):
        like = conversations[rng.choice(list(conversations))]
        conversations[conv] = like[: rng.randint(0, len(like))] + [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "no way", "one two  three"])) for _ in range(rng.randint(0, 3))]
    conversations |= {conv: [("user", "the same"), ("assistant", "all over")] for conv in range(200, 260)}
    expected = plain_trie(conversations)
    for size in (4, 30, 1000):
        assert trie(spark, conversations, range_size=size) == expected, size


def test_long_conversation_and_empty_table(spark):
    conversations = {1: [("user", f"turn {i}") for i in range(400)], 2: [("user", f"turn {i}") for i in range(390)]}
    assert trie(spark, conversations) == plain_trie(conversations)
    assert trie(spark, {}) == []


def test_order_of_turns(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (None, 1, "user", "c", 0, ""),
                                   (2, 1, "user", "a", 0, ""), (2, 5, "user", "b", 0, "")], SCHEMA)
    assert {(r["depth"], r["n_convs"]) for r in conversation_trie(turns).collect()} == {(0, 2), (1, 2), (2, 2)}
