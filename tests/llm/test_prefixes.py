import random
from collections import defaultdict

import pytest

from civicledger.llm import prefixes


def slow_trie(turns, conversations):
    """Nodes and ends by the tuple of their turns."""
    paths = {c: [] for c in conversations if c is not None}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if c is not None:
            paths.setdefault(c, []).append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                below[tuple(path[:d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = own + sum(saved[n] for n in below[node])
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n],
                   sorted(c for c in m if len(paths[c]) == len(n))) for n, m in members.items())


def trie_of(turns, conversations=None):
    trie, ends = prefixes.prefix_trie(turns, conversations)
    ended = defaultdict(list)
    for r in ends.collect():
        ended[r.node_high, r.node_low].append(r.conv_id)
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_bytes, sorted(ended[r.node_high, r.node_low])) for r in trie.collect())


@pytest.mark.parametrize("band", [2, 16])
def test_trie_against_brute_force(spark, monkeypatch, band):
    """Conversations of many lengths, over several levels of bands. All turns are made up."""
    monkeypatch.setattr(prefixes, "BAND", band)
    draws = random.Random(band)
    turns = []
    for c in range(120):
        path = [(draws.choice("ua"), draws.choice(["hé", "", "ok"])) for _ in range(draws.choice([0, 1, 2, 3, 5, 40]))]
        turns += [(c, i, *turn) for i, turn in enumerate(path)]
    turns += [(200 + c, i, "u", f"same {i}") for c in range(30) for i in range(37 - c % 2)]
    turns += [(7, None, None, None), (7, 3, "u", "tie"), (7, 3, "u", "tie"), (7, 3, "a", None), (None, 1, "u", "x")]
    rows = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id long, turn int, role string, text string, depth int, block int")
    every = [*range(120), 999, None]
    named = spark.createDataFrame([(c,) for c in every], "conv_id long")
    assert trie_of(rows.repartition(7), named) == slow_trie(turns, every)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    trie, ends = prefixes.prefix_trie(turns)
    assert trie.count() == 0 and ends.count() == 0
