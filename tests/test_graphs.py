"""Connected components against a union-find, with hubs, long paths and odd edges."""

import random

import pytest

from recordkit.operators import graphs


@pytest.mark.parametrize("few_edges", [0, graphs.FEW_EDGES])
def test_components_equal_union_find(spark, few_edges, monkeypatch):
    monkeypatch.setattr(graphs, "FEW_EDGES", few_edges)
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    edges += [(900 + i, 901 + i) for i in range(20)] + [(500, i) for i in range(600, 700)] + [(7, 7), (None, 8), (9, None)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = graphs.connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()
    assert len(found) == len(root)
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for x in root}


def test_no_edges_give_no_components(spark):
    assert graphs.connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").collect() == []
