"""Influence and circles on random graphs with loops, repeated edges, hubs, chains and vertices without edges."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tellerframe.operators import communities
from tellerframe.operators.communities import circles, influence, linked_groups
from tellerframe.operators.graph import make_graph
from tellerframe.sources.tables import materialize

EDGES = "src string, dst string, relationship string"


def graph(spark, n, edges):
    return make_graph(spark.createDataFrame([(f"v{i:03}",) for i in range(n)], "id string"), spark.createDataFrame(edges, EDGES))


@pytest.mark.parametrize("seed", [1])
def test_influence_solves_the_equation(spark, seed):
    rng = random.Random(seed)
    n = 60
    edges = [(rng.randrange(50), 0 if rng.random() < 0.3 else rng.randrange(n)) for _ in range(150)] + [(1, k) for k in range(2, 40)]
    rows = [(f"v{a:03}", f"v{b:03}", rng.choice(["friend", None])) for a, b in edges]
    found = {r.id: r.score for r in influence(graph(spark, n, [*rows, ("v001", "nobody", None), ("nobody", "v002", None)]), rows_per_task=20).collect()}
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[b, a] += 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    assert [found[f"v{i:03}"] for i in range(n)] == pytest.approx(list(want), rel=1e-3)


def test_influence_without_edges_is_equal(spark):
    assert {r.score for r in influence(graph(spark, 4, [])).collect()} == {0.25}
    assert influence(graph(spark, 0, [])).collect() == []


def test_a_step_of_influence_moves_only_what_the_edges_bring(spark, monkeypatch):
    plans = []

    def noted(df, name):
        if name == "influence-step":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(communities, "materialize", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        influence(graph(spark, 3, [("v000", "v001", None), ("v001", "v002", None)]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for each step, and the stored vertices at the start and the end.
    assert plans[-1].count("Exchange hashpartitioning") <= communities.STEPS + 2


@pytest.mark.parametrize("seed", [1])
def test_circles_are_connected_components(spark, seed):
    rng = random.Random(seed)
    n = 300
    order = list(range(100, 200))
    rng.shuffle(order)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + list(zip(order, order[1:])) + [(299, k) for k in range(200, 260)]
    rows = [(f"v{a:03}", f"v{b:03}", "friend") for a, b in links] * 2 + [("v000", "v299", "follow"), ("v000", "nobody", "friend"), ("v150", "nobody", "friend")]
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = {(f"v{i:03}", f"v{r:03}", root.count(r)) for i, r in enumerate(root)}
    assert {tuple(r) for r in circles(graph(spark, n, rows), rows_per_task=20).collect()} == want


def test_a_long_chain_is_one_group(spark):
    links = spark.range(3000).selectExpr("lpad(id, 5, '0') as src", "lpad(id + 1, 5, '0') as dst")
    found = linked_groups(links).groupBy("root").count().collect()
    assert [tuple(r) for r in found] == [("00000", 3001)]
