"""Connected components: hard chains, random graphs and hubs."""

from __future__ import annotations

import random

from addrkit.operators import components as K


def plain(edges):
    label = {}

    def find(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        label[max(a, b)] = min(a, b)
    return {x: find(x) for x in label}


def found(spark, edges, kind="long"):
    table = spark.createDataFrame(edges, f"x {kind}, y {kind}")
    return {r.node: r.component for r in K.connected_components(table).collect()}


def test_hard_chain_settles_in_few_rounds(spark, monkeypatch):
    """Ids fall along the chain, and the smallest comes right after the largest."""
    rounds = []
    monkeypatch.setattr(K, "_large_star", lambda links, step=K._large_star: rounds.append(1) or step(links))
    ids = [0, *range(511, 0, -1)]
    result = found(spark, list(zip(ids, ids[1:])))
    assert set(result) == set(range(512)) and set(result.values()) == {0}
    assert len(rounds) <= 15


def test_random_graphs_and_a_hub(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(350)]
    edges += [(1000, 1001 + i) for i in range(2000)] + [(5000 + i, 5001 + i) for i in range(0, 40, 2)]
    linked = plain([e for e in edges if e[0] != e[1]])
    assert found(spark, edges + edges[:50]) == linked
    words = [(f"n{a}", f"n{b}") for a, b in edges[:350]]
    assert found(spark, words, "string") == plain([e for e in words if e[0] != e[1]])


def test_no_links(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, 1), (None, 2)]) == {}
