import hashlib
import random

import pytest

from timelines.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Top of a tree and, for each of its leaves, the runs on the way with the own place in them."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for i, own in enumerate(owners):
            for o in own:
                paths[o].append((runs[i // 3], i % 3))
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(owners), 3)]
        nodes = [h(*r) for r in runs]
    return nodes[0], paths


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row[:3]), leaf((*row[:2], row[3]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([d for _, _, d, _ in sorted(groups[g])]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    for g, up in zip(names, above):
        subroot, paths = trees[g]
        for (has, i, digest, folded), path in zip(sorted(groups[g]), paths):
            proof = "".join(d for run, own in path + up for k, d in enumerate(run) if k != own)
            for run, own in path + up:
                folded = h(*run[:own], folded, *run[own + 1:])
            yield i if has else None, digest, subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("shared", [6, 1])
@pytest.mark.parametrize("groups", [[None, "", "a", "é", "z", "one", "two", "x", "y", "v", "w"], ["only"]])
def test_proofs_match_a_tree_built_by_hand(spark, monkeypatch, shared, groups):
    monkeypatch.setattr(manifest, "SHARED_LEVELS", shared)
    draw = random.Random(3)
    rows = []
    for i in range(130):
        text = draw.choice([None, "", "some text", "größer\n", f"line {i}\n"])
        # Some rows are damaged on the way on purpose.
        rows.append((i if i % 40 else None, draw.choice([*groups[:3], groups[0]] if i < 100 else groups), text,
                     text and (text.replace("\n", "") if i % 2 else text)))
    rows += rows[50:55]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, received string")
    found = manifest.check_rows(docs, ["doc_id", "source", "text"], {"text": "received"})
    got = [tuple(r) for r in found.collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(brute(rows), key=key)
    assert {r[-1] for r in got} == {True, False}


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "text", 5)], "doc_id long, source string, text string, leaf int")
    row = manifest.check_rows(docs, ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "text")) and row.proof == "" and row.verified
    assert manifest.check_rows(docs.limit(0), ["doc_id", "text"]).collect() == []
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") != "-1"
