import random

import pytest

from clubledger.operators.components import component_labels


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent) if find(x) != x}


@pytest.mark.parametrize("order", ["smallest-then-descending", "random"])
def test_long_chains_settle(spark, order):
    n = 300
    ids = list(range(1, n + 1))
    if order == "smallest-then-descending":
        ids = [1, *range(n, 1, -1)]
    elif order == "random":
        random.Random(7).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = {r.id: r.component for r in component_labels(links).collect()}
    assert got == {i: 1 for i in range(2, n + 1)}


def test_random_links_repeats_loops_and_nulls(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    rows = pairs + pairs[:40] + [(5, None), (None, None), (7, 7)]
    got = {r.id: r.component for r in component_labels(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == _components(pairs)


def test_no_links(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
