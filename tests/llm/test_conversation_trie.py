"""The trie of conversation beginnings against one built turn by turn."""

import hashlib
import random

from skyfact.llm.conversation_trie import shared_beginnings

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node_id int"


def plain_trie(conversations):
    """{conv_id: [(role, text)]} to rows, following the definition."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parent = min(members[node[:-1]]) if node else None
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_matches_a_trie_built_turn_by_turn(spark):
    """Made-up turns: nulls, an emoji, shared beginnings across several blocks
    of eight turns, repeated turns, copies, and conversations without turns."""
    rng = random.Random(5)
    base = [(rng.choice(["user", None]), rng.choice(["a", "bb", "", None, "\U0001f600c"])) for _ in range(40)]
    convs = {7: [], 3: []}
    for c in range(10, 60):
        shared = rng.choice([0, 1, 7, 8, 9, 16, 17, 33, 40])
        convs[c] = base[:shared] + [("user", str(rng.random()))] * rng.choice([0, 0, 1, 9])
    rows = [(c, i - 1 if i else None, role, text, "x", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    want = plain_trie({c: [(role or "", text or "") for role, text in turns] for c, turns in convs.items()})
    assert sorted(map(tuple, shared_beginnings(turns, ids).collect()), key=str) == want


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
