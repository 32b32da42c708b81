"""Groups of near copies against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm import shingle_join as sj
from linewise.llm import similar_texts

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def slow_set(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(upper, upper.lower())))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def slow_groups(rows):
    sets = [(i, slow_set(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((str(i), len(slow_set(t)), None if i is None else find(i)) for i, t in rows)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aB é\t\x85\xa0\n"), max_size=80))
def test_set_sizes(text):
    assert len(similar_texts.shingle_set(text, sj.WORDS)) == len(slow_set(text))


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"e{draw.random()}"
    return " ".join(words)


def made_up_rows(draw):
    rows, doc_id = [], 100
    passage = [f"p{i}" for i in range(60)]
    for _ in range(12):  # groups around the threshold, and one long chain of edits
        base = [f"v{draw.randrange(5000)}" for _ in range(draw.randint(20, 200))]
        for changes in (0, 0, 1, 2, 3, 5, 8):
            rows.append((doc_id := doc_id + 1, edited(draw, base, changes)))
    step = [f"c{i}" for i in range(120)]
    for i in range(25):
        step[i * 4] = f"s{i}"
        rows.append((doc_id := doc_id + 1, " ".join(step)))
    for _ in range(40):  # one passage in otherwise different documents
        rows.append((doc_id := doc_id + 1, " ".join(passage + [f"o{draw.random()}" for _ in range(40)])))
    for _ in range(300):  # short texts, and the same with a few words more
        words = [f"s{draw.random()}" for _ in range(draw.randint(5, 50))]
        more = [f"m{draw.random()}" for _ in range(draw.randint(1, max(1, (len(words) - 4) // 3)))]
        rows += [(doc_id := doc_id + 1, " ".join(words)), (doc_id := doc_id + 1, " ".join(words + more))]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = made_up_rows(random.Random(seed))
    long = " ".join(f"w{i}" for i in range(60_000))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "few words"), (5, "FEW\nwords"), (6, "words few"),
             (7, long), (8, long + " end"), (None, "few words"), (4, "few words"), (4, "ü other text")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = sj.group_similar(docs.repartition(4)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == slow_groups(rows)


def test_drops_all_but_the_first_of_a_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (2, text + " more"), (9, "else"), (None, text), (5, None), (6, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    kept = sj.drop_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, None, 5, 6}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert sj.group_similar(docs).collect() == [] and sj.drop_similar(docs).collect() == []


def copies_of_one_text(draw, copies):
    """One text and near copies of it, of which many have no link to each other."""
    words = [f"w{i}" for i in range(150)]
    return [(i, edited(draw, words, i and draw.randint(1, 14))) for i in range(copies + 1)]


def test_compared_pairs_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    compared = []

    def counting(keys, items, similarity, plausible, verify, tokens):
        def counted(pairs):
            pairs = pairs.persist()
            compared[-1] += pairs.count()
            return verify(pairs)
        return gather(keys, items, similarity, plausible, counted, tokens)
    gather = similar_texts.components_of_similar
    monkeypatch.setattr(similar_texts, "components_of_similar", counting)
    for copies in (150, 600):
        rows = copies_of_one_text(random.Random(3), copies)
        compared.append(0)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = sj.group_similar(docs).collect()
        assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == slow_groups(rows)
    assert max(n / copies for n, copies in zip(compared, (150, 600), strict=True)) < 20, compared
