"""The trie's nodes equal those built by grouping all starts of all conversations in memory."""

import random
from collections import defaultdict
from hashlib import sha256

from wicketgraph.llm.prefix_trie import prefix_trie


def grouped_starts(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for start, ids in members.items():
        below = [s for s in members if s[:len(start)] == start]
        parents = {s[:-1] for s in members if s}
        ends = sorted(i for i in ids if len(conversations[i]) == len(start))
        rows.append((min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids),
                     sum(len(s) == len(start) + 1 for s in below), sum(s not in parents for s in below),
                     sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in below if s),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_of_many_small_conversations(spark):
    # The turns are made up for the test.
    choose = random.Random(5)
    turns = [("user", "hello there"), ("user", "hello"), ("", "hello"), ("assistant", ""), ("assistant", "a\tlonger\n answer ")]
    conversations = {choose.randrange(-10**6, 10**12): [choose.choice(turns) for _ in range(choose.randrange(6))] for _ in range(400)}
    conversations |= {i: [turns[0]] * 3 for i in range(70_000, 70_200)} | {5: [turns[1]] * 40}
    rows = [(c, n, role or None, text or None, 1) for c, held in conversations.items() for n, (role, text) in enumerate(held)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None, 5]], "conv_id long")
    found = prefix_trie(table, everyone).collect()
    assert sorted(map(tuple, found), key=str) == grouped_starts(conversations)


def test_order_of_turns_and_no_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "u", "last"), (1, None, "u", "first"), (1, 1, "u", "next"), (2, 5, "u", "first"), (2, 6, "u", "next"), (None, 1, "u", "lost")]
    found = prefix_trie(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == grouped_starts(
        {1: [("u", "first"), ("u", "next"), ("u", "last")], 2: [("u", "first"), ("u", "next")]})
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
