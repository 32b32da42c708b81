"""Periodic runs against a scan of every period."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm import periodic_runs as pr


def slow_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_runs_of_few_words(words):
    assert pr.find_runs(np.array(words, np.int64)) == slow_runs(words)


@pytest.mark.parametrize("seed", range(40))
def test_long_and_nested_periods(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < 1500:
        piece = [draw.randrange(draw.choice([2, 5, 1000])) for _ in range(draw.randint(1, 150))]
        if draw.random() < .5:  # a period that holds runs of its own
            piece += piece[-draw.randint(1, 20):] * draw.randint(1, 6)
        repeated = piece * draw.randint(1, 7)
        words += repeated[draw.randrange(len(piece)):]
    assert pr.find_runs(np.array(words, np.int64)) == slow_runs(words)


SCHEMA = "doc_id long, text string, runs string, n_words string"


def test_texts(spark):
    draw = random.Random(1)
    long = " ".join(f"w{i % 900}" for i in range(60_000)) + " end"
    texts = [None, "", " \n\t", "one", "a a a a a", "a  a\na\ta a a", "x a b a b a b a b a y",
             "é é é é é é\x85 ü", " ".join(draw.choice("ab") for _ in range(300)), long,
             "a a a a a a b b b b b b", "a a a a a a"]
    docs = spark.createDataFrame([(i, t, "r", "n") for i, t in enumerate(texts)], SCHEMA)
    found = pr.mark_runs(docs.repartition(3))
    assert found.columns == [*docs.columns, "repeated"]
    rows = found.withColumn("most", pr.most_repeated("repeated.runs")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = slow_runs(words) if r.text != long else [(0, 60_000, 900)]
        assert [tuple(x) for x in r.repeated.runs] == runs and r.repeated.n_words == len(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.repeated.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.most and tuple(r.most)) == best
        assert (r.runs, r.n_words) == ("r", "n")


def test_empty_table_and_taken_name(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pr.mark_runs(docs).collect() == []
    with pytest.raises(ValueError, match="n_words"):
        pr.mark_runs(docs, alias="n_words")
