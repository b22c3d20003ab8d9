"""The prefix trie against a plain table of all prefixes, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm.tries import prefix_trie


def plain_trie(conversations):
    """Nodes of {id: sequence of (role, text)}, in the operator's columns."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += not children[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node],
                   saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items())


@pytest.fixture(scope="module")
def conversations():
    """Many share first turns, a third are the same, some are long or have no turns."""
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["a b", "c", "", "d e f"]))
    found = {c: tuple(turn() for _ in range(rng.randint(0, 6))) for c in range(200)}
    found |= {c: found[7] + (("user", "x y"),) * 5 for c in range(200, 300)}
    return found | {c: found[200] + (("user", f"own {c}"),) * 30 for c in range(300, 304)}


@pytest.mark.parametrize("limit", [100_000, 50, 1])
def test_nodes_match_all_prefixes(spark, conversations, limit):
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, head string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, ids, limit=limit).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == plain_trie(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
