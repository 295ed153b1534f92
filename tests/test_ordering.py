"""Global positions and running sums match a sort, whatever the partitioning."""

from __future__ import annotations

import random

import pytest

from timelines.operators import ordering as OR
from timelines.operators.evaluation import roc_auc, split_by_entity


@pytest.mark.parametrize("ranges", [None, 1, 13])
def test_running_totals_match_sorted_order(spark, ranges):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 1, 2]), i, rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, a int, b int, v int").repartition(5)
    got = {r["b"]: r["total"] for r in
           OR.running_total(df, ["a", "b"], {"total": "v"}, ["g"], exclusive=True, ranges=ranges).collect()}
    want, sums = {}, {}
    for g, _, b, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        want[b], sums[g] = sums.get(g, 0), sums.get(g, 0) + v
    assert got == want


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(3)
    vals = [(rng.randint(0, 40), i) for i in range(500)]
    df = spark.createDataFrame(vals, "a int, b int").repartition(7)
    got = {(r["a"], r["b"]): r["position"] for r in OR.global_row_number(df, ["a", "b"]).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(vals))}
    assert got == want


def test_split_is_positional_and_whole(spark):
    ids = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 2, 8, 7, 6, 4]], "id int")
    got = {r["id"]: r["side"] for r in split_by_entity(ids, "id", 0.3).collect()}
    assert sorted(k for k, v in got.items() if v == "test") == [1, 2]


def test_roc_auc_exact_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.5, 0), (1, 0.5, 0), (1, 0.8, 1), (1, 0.3, 0)],
                               "label int, score double, cls int")
    assert roc_auc(df, "label", "score").first()["auc"] == pytest.approx(0.75)
    assert roc_auc(df, "label", "cls").first()["auc"] == pytest.approx(2 / 3)
