import random
from collections import defaultdict

import pytest

from timelines.llm import turn_trie


def brute(conversations):
    """Every distinct start of the made-up conversations, with the counts that the tree gives."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    nodes = {}
    for start, ids in members.items():
        below = [s for s in members if s[:len(start)] == start]
        children = [s for s in below if len(s) == len(start) + 1]
        leaves = [s for s in below if not any(len(o) > len(s) and o[:len(s)] == s for o in below)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s)
        nodes[min(ids), len(start)] = (min(members[start[:-1]]) if start else None, len(ids), len(children), len(leaves), saved,
                                       sorted(i for i in ids if len(conversations[i]) == len(start)))
    return nodes


def result(tree):
    nodes, ends = tree
    at = defaultdict(list)
    for r in ends.collect():
        at[r.conv_id, r.depth] += [r.ends]
    rows = nodes.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                                  sum(sorted(at[r.conv_id, r.depth]), [])) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("shard", [200_000, 40])
def test_matches_every_distinct_start(spark, monkeypatch, shard):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard)
    draw = random.Random(6)
    # Made-up turns; many conversations start alike or are the same.
    conversations = {i: tuple((draw.choice(["user", ""]), draw.choice(["a", "é", "yes"])) for _ in range(draw.randint(0, 5)))
                     for i in range(150)}
    conversations |= {i: (("user", "same"),) * 3 for i in range(200, 260)} | {300: (("user", "long"),) * 70}
    rows = [(i, None if t == 0 else t, r or None, x) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(i,) for i in conversations] * 2 + [(None,)], "conv_id long")
    assert result(turn_trie.prefix_tree(turns, ids)) == brute(conversations)


def test_ties_repeats_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (1, 1, None, None, "x"), (2, 0, "user", "a", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    got = result(turn_trie.prefix_tree(turns))
    assert got == brute({1: (("user", "a"), ("user", "a"), ("", "")), 2: (("user", "a"),)})
    assert result(turn_trie.prefix_tree(turns.limit(0))) == {}


def test_median_insertion_keeps_branches_short():
    tree = turn_trie.TernaryTree()
    assert len(set(tree.insert_sorted([[i] for i in range(1000)]))) == 1000

    def height(node):
        return 0 if not node else 1 + max(height(tree.low[node]), height(tree.high[node]))

    assert height(tree.first[0]) == 10
