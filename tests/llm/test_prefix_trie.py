"""The trie of conversation beginnings, against a dictionary of all of them."""

import hashlib
import random
from collections import defaultdict

import pytest

from chatlens.llm import prefix_trie as module
from chatlens.llm.prefix_trie import prefix_trie
from tests.helpers import bag

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def brute_trie(conversations):
    """Nodes of ``(conv_id, turns)`` pairs, in the order of the operator's columns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return [(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items()]


@pytest.mark.parametrize("block", [1 << 20, 60, 1])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "hé 🙂"), ("assistant", "hi"), (None, None), ("", "x")]  # made-up turns
    rows = [(i, rng.choices(turns, (9, 1, 1, 1, 1), k=rng.choice([0, 1, 2, 3, 5, 8]))) for i in rng.sample(range(-50, 2000), 300)]
    rows += [(5000 + i, [turns[0]] * 30) for i in range(40)] + [(7000, [turns[4]] * 120), (7000, [turns[4]] * 120), (7001, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows] + [(None, [turns[0]], 1)], SCHEMA).repartition(5)
    assert bag(prefix_trie(df).collect()) == bag(brute_trie(rows))


def test_few_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert bag(prefix_trie(spark.createDataFrame([(4, None, 0)], SCHEMA)).collect()) == bag(brute_trie([(4, [])]))
