"""Mixing: targets, exact quotas, limits and repeatability."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from linewise.llm import mixing
from linewise.llm.queries import source_weights

SCHEMA = "doc_id long, source string, size long, target string, shards string"


def slow_targets(sizes, weights):
    """Share by weight; fix sources at their limit one after the other."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = {s: weights[s] for s in sizes if s not in full}
        if not rest:
            return full
        level = (total - sum(full.values())) / sum(rest.values())
        over = [s for s in rest if weights[s] * level > mixing.MAX_PASSES * sizes[s]]
        if not over:
            return full | {s: weights[s] * level for s in rest}
        full |= {s: mixing.MAX_PASSES * sizes[s] for s in over}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_sources_meet_their_targets(spark):
    draw = random.Random(8)
    rows = [(i, "hot" if i % 3 else draw.choice(["a", "é", "", None, "tiny"]), draw.randint(0, 300))
            for i in range(3000)]
    rows = [r for r in rows if r[1] != "tiny"] + [(9001, "tiny", 40), (9002, "tiny", 0), (9003, "none", 0)]
    docs = frame(spark, rows)
    weights = {r.source: r.weight for r in source_weights(docs).collect()}
    names = sorted((s for s in {r[1] for r in rows} if s is not None)) + [None]
    assert weights == {s: i % 3 + 1 for i, s in enumerate(names)}

    plan = mixing.plan_mix(docs, source_weights(docs), shard_words=40_000).collect()
    assert sorted(r.doc_id for r in plan) == sorted(r[0] for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        targets[r.source] = r.target
        assert len(r.shards) <= mixing.MAX_PASSES
    expected = slow_targets(sizes, weights)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 40
    words = defaultdict(int)
    for r in plan:
        for shard in r.shards:
            words[shard] += r.size
    assert len(words) == round(sum(sizes.values()) / 40_000)
    again = mixing.plan_mix(docs.repartition(7), source_weights(docs), shard_words=40_000).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    made = mixing.mixture(mixing.plan_mix(docs, source_weights(docs), shard_words=40_000))
    assert made.count() == sum(len(r.shards) for r in plan)


def test_documents_are_not_gathered_by_source(spark):
    docs = frame(spark, [(i, "hot", 5) for i in range(50)])
    sources = docs.select("source").distinct()
    plan = mixing._with_source(docs, sources)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_tree_deals_every_block_once(spark):
    quotas = {"a": 700, "b": 5, "c": 1300, None: 1}
    rows = [(s, i, n) for i, (s, n) in enumerate(quotas.items())]
    dealt = mixing.deal_blocks(spark.createDataFrame(rows, "source string, _rank long, _blocks long"),
                               150).collect()
    draws = defaultdict(list)
    per_shard = Counter()
    for r in dealt:
        draws[r.source] += range(r._first, r._first + r._blocks)
        per_shard[r.shard] += r._blocks
    assert {s: sorted(d) for s, d in draws.items()} == {s: list(range(n)) for s, n in quotas.items()}
    assert len(per_shard) == 150 and max(per_shard.values()) - min(per_shard.values()) <= 8


def test_a_split_follows_the_sources_shares():
    parts = list(mixing._split(np.array([6000, 3000]), 0, 4, 4, np.random.default_rng(1)))
    assert [(a, b) for a, b, _ in parts] == [(0, 1), (1, 2), (2, 3), (3, 4)]
    assert sum(p for _, _, p in parts).tolist() == [6000, 3000]
    assert all(abs(p[0] / p.sum() - 2 / 3) < 0.05 for _, _, p in parts)


def test_odd_tables(spark):
    empty = frame(spark, [])
    assert mixing.plan_mix(empty, source_weights(empty)).collect() == []
    zero = frame(spark, [(1, "a", 0), (2, None, 0)])
    assert [(r.target, r.shards) for r in mixing.plan_mix(zero, source_weights(zero)).collect()] \
        == [(0.0, []), (0.0, [])]
    same = frame(spark, [(1, "a", 10), (1, "a", 10), (None, "a", 10)])
    assert sum(r.size * len(r.shards) for r in mixing.plan_mix(same, source_weights(same)).collect()) == 30
