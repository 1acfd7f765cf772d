"""Groups of linked ids against a union-find over the same links."""

import random

import pytest

from absentia.llm.links import connected_groups


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


rng = random.Random(3)
CASES = {
    "no links": [],
    "only itself": [(1, 1)],
    "star": [(5, 1), (4, 1), (4, 1)],
    "chain": [(i, i + 1) for i in range(40)],
    "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(220)],
}


@pytest.mark.parametrize("links", CASES.values(), ids=CASES.keys())
def test_groups_match_union_find(spark, links):
    groups = connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.root for r in groups} == union_find(links)
    assert len({r.id for r in groups}) == len(groups)
