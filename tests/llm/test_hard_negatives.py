"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, size string"


def slow_negatives(rows, anchors):
    usable = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    found = []
    for a in sorted(set(anchors) & set(usable)):
        label, own = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, other)
                        for i, (other, v) in usable.items() if len(v) == len(own))
        for score, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fits = [(-s, i) for s, i, other in scored
                    if other != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            found += [(a, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def check(spark, rows, anchors):
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(3)
    found = hn.mine_hard_negatives(table, F.col("id").isin(anchors))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                             "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == slow_negatives(rows, anchors)


@pytest.mark.parametrize(("dimensions", "kinds"), [(2, 3), (12, 2), (40, 4)])
def test_equals_scoring_all_rows(spark, monkeypatch, dimensions, kinds):
    monkeypatch.setattr(hn, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 15)
    draw = random.Random(dimensions)
    # Coarse components give many ties; one label holds most rows.
    rows = [(i, [draw.randint(-6, 6) / 8 for _ in range(dimensions)],
             0 if draw.random() < .6 else draw.randrange(kinds)) for i in range(700)]
    check(spark, rows, list(range(0, 700, 20)))


def test_odd_rows(spark):
    near = [.5, .25]
    rows = [(1, near, 1), (2, near, 1), (2, near, 1), (2, [.5, .5], 1), (3, near, 2), (4, near, 2), (4, near, 2),
            (5, None, 1), (6, near, None), (None, near, 2), (7, [.5, None], 2), (8, [.5, float("nan")], 2),
            (9, [float("inf"), .1], 2), (10, [.5], 2), (11, [], 1), (12, [], 1), (13, [], 2), (14, [0., 0.], 3),
            (15, [0., 0.], 3), (16, [-.5, -.25], 4), (17, [.5, .25], 4)]
    check(spark, rows, [1, 2, 5, 6, 10, 11, 14, 16, 99])
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_stops_before_all_rows_are_scored():
    vectors = np.array([[i, 0] for i in range(5000)])
    ids = np.arange(5000)
    best, scores = hn.search(vectors, np.argsort(vectors.T, axis=1), ids, ids % 2 == 0,
                             np.array([3, 0]), [(0, 14_900)], 2)
    assert best[0].tolist() == [4966, 4964] and 0 < np.count_nonzero(scores) < 200


def test_scores_beyond_64_bits_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9], 1, "", ""), (2, [1e9], 1, "", "")], SCHEMA)
    with pytest.raises(Exception, match="64 bits"):
        hn.mine_hard_negatives(table, F.lit(True)).collect()
