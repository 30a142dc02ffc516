"""Connected components against a plain union-find, on graphs that are hard for label passing."""

import random

import pytest

from feedspark.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def two_valleys(n):
    """A chain whose ids fall towards two places, far from each other."""
    order = [abs(n // 4 - i) * 2 if i < n // 2 else abs(3 * n // 4 - i) * 2 + 1 for i in range(n)]
    ids = {v: i for i, v in enumerate(sorted(set(zip(order, range(n)))))}
    nodes = [ids[(v, i)] for i, v in enumerate(order)]
    return list(zip(nodes, nodes[1:]))


def shuffled_chain(n):
    nodes = list(range(n))
    random.Random(7).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        two_valleys(400),
        shuffled_chain(1000),
        [(0, i) for i in range(1, 300)] + [(500, 501), (501, 501), (501, 500)],
        [(random.Random(i).randrange(300), random.Random(-i).randrange(300)) for i in range(1, 150)],
    ],
    ids=["two valleys", "random order", "star and repeats", "random graph"],
)
def test_components_match_union_find(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    linked = [(a, b) for a, b in edges if a != b]
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(linked)


def test_no_links_and_null_ends(spark):
    empty = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "src long, dst long")
    assert connected_components(empty).collect() == []
