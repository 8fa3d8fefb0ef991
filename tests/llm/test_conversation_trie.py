"""Tries equal a plain version, also where nodes reach over many shards."""

import random
from collections import defaultdict

import pytest

from chemfold.llm import conversation_trie
from tests.llm import plain


def trie(convs):
    """``convs``: lists of (role, text) by id."""
    members = defaultdict(list)
    for i, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    leaves = {p for p in members if len(below[p]) == 1}
    saved = {p: (len(ids) - 1) * (len(plain.words(p[-1][1])) if p else 0) for p, ids in members.items()}
    return sorted((ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), sum(len(q) == len(p) + 1 for q in below[p]),
                   sum(q in leaves for q in below[p]), sum(saved[q] for q in below[p]), plain.sha(",".join(str(i) for i in ids if len(convs[i]) == len(p))))
                  for p, ids in members.items()) if convs else []


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("n, letters, shard_size", [(0, 1, 3), (1, 1, 3), (200, 2, 3), (300, 4, 7), (80, 30, 1), (120, 1, 5), (150, 3, 1024)])
def test_trie(spark, n, letters, shard_size):
    """Conversations made up of few turns, many of them copies or the beginnings of others."""
    rng = random.Random(n)
    made_up = {rng.randrange(10 ** 12) - 10 ** 6: [("user", "word " * rng.randrange(letters)) for _ in range(rng.randrange(7))] for _ in range(n)}
    made_up |= {-i: [("user", "same"), ("bot", "reply to all")] * 3 for i in range(1, n // 3)}
    turns = [(i, t, role, text) for i, own in made_up.items() for t, (role, text) in enumerate(own)]
    convs = conversation_trie.conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    without = spark.createDataFrame([(i, []) for i, own in made_up.items() if not own], convs.schema)
    assert rows(conversation_trie.prefix_trie(convs.union(without).repartition(5), shard_size)) == trie(made_up)


def test_odd_turns(spark):
    """Nulls, repeated rows, equal turn numbers, a very long text and a column named like a result."""
    turns = [(1, None, None, None, 0), (1, 2, "user", "b", 0), (1, 2, "user", "a", 0), (2, 0, "", "", 0), (2, 1, "user", "a", 0), (2, 1, "user", "a", 0),
             (None, 1, "user", "lost", 0), (3, 5, "user", "x " * 1_000_000, 0), (4, 1, "user", "x " * 1_000_000, 0)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth int")
    expected = {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")],
                3: [("user", "x " * 1_000_000)], 4: [("user", "x " * 1_000_000)]}
    assert rows(conversation_trie.prefix_trie(conversation_trie.conversations(df), 2)) == trie(expected)
