"""Connected components against a union-find over the same links."""

from __future__ import annotations

import random

from ledgerline.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, links):
    table = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(table, "a", "b").collect()}


def test_random_graph_chain_star_and_odd_links(spark):
    rng = random.Random(7)
    chain = [(i + 1, i) for i in range(1000, 1300)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    loose = [(rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400)) for _ in range(250)]
    odd = [(1, 1), (None, 2), (3, None), (7, 8), (8, 7), (7, 8)]
    links = chain + star + loose + odd
    rng.shuffle(links)
    assert components(spark, links) == union_find(links)


def test_no_links(spark):
    assert components(spark, []) == {}
