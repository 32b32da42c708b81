"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from linewise.llm.components import connected_components


def slow_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root if find(x) != x}


def test_chains_stars_and_random_links(spark):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    draw.shuffle(chain)
    links = chain + [(5000, 5000 + i) for i in range(1, 200)] + [(7, 7), (-3, 4), (4, -3)]
    links += [(draw.randint(10_000, 10_300), draw.randint(10_000, 10_300)) for _ in range(200)]
    found = connected_components(spark.createDataFrame(links, "_a long, _b long")).collect()
    assert {r._id: r._component for r in found} == slow_components(links)
    assert len(found) == len({r._id for r in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "_a long, _b long")).collect() == []
