"""Link ranks against a dense solution of the same equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from appsift.operators.ranking import link_rank


def solved(edges):
    edges = sorted({(a, b) for a, b in edges if a and b and a != b})
    nodes = sorted({x for e in edges for x in e})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b in edges:
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    return {x: (scores[i], sum(b == x for _, b in edges)) for x, i in at.items()}


def random_graph():
    rng = random.Random(3)
    return [(f"a{rng.randrange(40)}", f"a{min(rng.randrange(60), rng.randrange(60))}") for _ in range(250)]


GRAPHS = {
    "random": random_graph(),
    "circle": [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")],
    "hub and spokes": [e for i in range(8) for e in (("hub", f"s{i}"), (f"s{i}", "hub"))] + [("x", "s0")],
    "chain with repeats": [("a", "b"), ("a", "b"), ("b", "c"), ("c", "c"), ("c", None), (None, "a"), ("A", "a")],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_scores_solve_the_equations(spark, name):
    expected = solved(GRAPHS[name])
    found = {r.app_id: r for r in link_rank(spark.createDataFrame(GRAPHS[name], "src string, dst string")).collect()}
    assert set(found) == set(expected)
    for node, (score, n_lists) in expected.items():
        assert found[node].score == pytest.approx(score, rel=5e-4)
        assert found[node].n_lists == n_lists
    assert sum(r.score for r in found.values()) == pytest.approx(1, abs=1e-3)


def test_no_links_give_no_ranks(spark):
    assert link_rank(spark.createDataFrame([("a", "a")], "src string, dst string")).count() == 0
