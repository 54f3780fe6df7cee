import hashlib
import random

import numpy as np
import pytest

from basketflow.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def slow_trie(conversations):
    """Every prefix of every conversation (a list of (role, text) pairs by id) and all below it."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}

    def below(node):
        return [node, *(m for child in children[node] for m in below(child))]

    rows = []
    for node, convs in members.items():
        subtree = below(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[m] for m in subtree),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in subtree if m),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, rows, silent=()):
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    ids = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    return sorted((tuple(r) for r in trie.prefix_trie(trie.digest_turns(turns), ids).collect()), key=str)


def expected(rows, silent=()):
    conversations = {c: [] for c in silent}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    return slow_trie(conversations)


# All turns are made up for the tests.
def test_small_conversations(spark):
    rows = [
        (5, 0, "user", "hello you"), (5, 1, "bot", "good day to you"),
        (3, 0, "user", "hello you"), (3, 1, "bot", "good day to you"), (3, 2, "user", "bye"),
        (9, 0, "user", "hello you"), (9, 1, "user", "good day to you"),
        (2, None, None, None), (2, 4, "user", "late"), (4, 7, "", ""), (4, 7, "", ""),
        (8, 0, "user", "hello you"), (8, 1, "bot", "good day to you"),
        (6, 0, "user", "word " * 5000),
    ]
    assert found(spark, rows, silent=(1, 12)) == expected(rows, silent=(1, 12))


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_random_conversations_over_many_shards(spark, monkeypatch, frequent):
    monkeypatch.setattr(trie, "FREQUENT", frequent)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, rows = random.Random(3), []
    for conv in rng.sample(range(1000), 150):
        length = 60 if conv % 50 == 0 else rng.randrange(1, 7)
        rows += [(conv, t, "user", "a b c d"[: 1 + 2 * rng.randrange(1 + (t > 0) * 3)]) for t in range(length)]
    rows += [(2000 + c, t, "user", f"copied {t}") for c in range(40) for t in range(5)]
    try:
        assert found(spark, rows) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_subtree_ends_of_random_trees():
    rng = random.Random(1)
    for _ in range(200):
        signs, depth = [], 0
        for _ in range(rng.randrange(1, 80)):
            sign = 1 if depth == 0 or rng.random() < 0.5 else -1
            signs.append(sign)
            depth += sign
        signs += [-1] * depth
        stack, closes = [], {}
        for i, sign in enumerate(signs):
            if sign == 1:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.flatnonzero(np.array(signs) == 1)
        assert trie.subtree_ends(np.cumsum(signs), opens).tolist() == [closes[i] for i in opens]
