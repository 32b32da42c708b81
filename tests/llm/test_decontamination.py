"""Benchmark passages against a search that tries every position."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm import decontamination as dc

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_scan(text, items, window):
    spans = [(m.start(), m.end()) for m in dc.WORD.finditer((text or "").translate(UPPER))]
    words = [(text or "").translate(UPPER)[a:b] for a, b in spans]
    hit, found = set(), set()
    for item_id, item in items:
        own = dc.WORD.findall((item or "").translate(UPPER))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


TEXTS = st.text(st.sampled_from("aB é9-\n."), max_size=60)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.lists(TEXTS, max_size=4), st.integers(1, 4))
def test_scan_agrees_with_trying_every_position(text, items, window):
    items = list(enumerate(items))
    found = dc.scan(text, dc.Patterns(items, window))
    assert found[:3] == slow_scan(text, items, window)


def test_short_items_and_halves_of_windows_are_told_apart():
    long, half = "a b c d e f g h i j", "a b c d e"
    items = [("whole", long), ("half", half), (None, "x y"), ("short", "a a a a"), ("whole", "z " * 10)]
    texts = [long, half, "f g h i j", f"{half} {half}", "a b c d e - f g h i", "x y", "a " * 7, "z " * 9,
             "z " * 12, "", None]
    patterns = dc.Patterns(items)
    for text in texts:
        assert dc.scan(text, patterns)[:3] == slow_scan(text, items, dc.WINDOW)


def test_first_node_has_few_branches_for_a_large_vocabulary():
    words = [f"w{i}" for i in range(2500)]
    patterns = dc.Patterns([(1, " ".join(words))])
    assert len({key[0] for key in patterns.automaton.keys()}) <= 51


def test_passages_are_offsets_in_the_original_text():
    text = "Ünrelated -- One, two;\nTHREE four... five"
    *_, passages = dc.scan(text, dc.Patterns([(1, "one two three four")], 3))
    assert [text[a:b] for a, b in passages] == ["One, two;\nTHREE four"]


def test_finds_passages_in_a_table(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    item = " ".join(draw.choices(words, k=30))
    short = "Seven words only in this one item"
    items = [(1, item), (2, short), (3, None), (4, "..."), (None, "nobody knows this id"), (5, item)]
    inside = " ".join(draw.choices(words, k=50)) + " " + " ".join(item.split()[4:18]).upper()
    docs = [(1, inside), (2, "x" * 500_000), (3, None), (4, ""), (5, short.replace(" ", " - ")),
            (5, short), (6, "so nobody knows THIS id"), (7, " ".join(item.split()[:9]))]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, leaked string")
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    rows = dc.find_passages(table, bench).collect()
    expected = [(i, *slow_scan(text, items, dc.WINDOW)) for i, text in docs]
    assert sorted((r.doc_id, r.leaked.n_words, r.leaked.n_hit, r.leaked["items"]) for r in rows) \
        == sorted(expected)
    assert expected[0][2] == 14 and expected[6][2] == 4
    assert dc.find_passages(table.limit(0), bench).collect() == []
    clean = dc.find_passages(table, bench.limit(0)).select("leaked.n_hit").distinct().collect()
    assert [r.n_hit for r in clean] == [0]


def test_a_benchmark_over_the_limit_is_refused(spark, monkeypatch):
    monkeypatch.setattr(dc, "MAX_BENCHMARK_BYTES", 3)
    items = spark.createDataFrame([(1, "four")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    try:
        dc.find_passages(docs, items)
    except ValueError as error:
        assert "in parts" in str(error)
    else:
        raise AssertionError("the limit was not checked")
