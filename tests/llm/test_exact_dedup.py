"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from linewise.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, _digest string"
LONG = "word " * 40_000


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


ROWS = [
    (5, "a  b\tc"), (3, "a b\nc"), (9, "a b c"), (4, " a b c"), (7, "a b c"),
    (8, None), (2, ""), (1, "   "), (6, "\t"), (10, LONG), (11, LONG.replace(" ", "\n")),
    (None, "only copies have ids"), (12, "only copies  have ids"), (None, "alone"),
    (13, "twice"), (13, "twice"), (14, "twice"),
]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("heavy_share", [exact_dedup.HEAVY_SHARE, 0.15])
def test_marks_copies_like_a_dictionary(spark, monkeypatch, heavy_share):
    monkeypatch.setattr(exact_dedup, "HEAVY_SHARE", heavy_share)
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalised(text)].append(doc_id)
    marked = exact_dedup.mark_copies(frame(spark, ROWS).repartition(3)).collect()
    assert len(marked) == len(ROWS)
    by_digest = defaultdict(list)
    for row in marked:
        by_digest[row.text_sha256].append(row)
    for text, ids in groups.items():
        rows = by_digest[sha256(text.encode()).hexdigest()]
        first = min((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        assert {(r.keep_id, r.group_size) for r in rows} == {(first, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [first]


def test_drops_all_but_one_copy_and_keeps_columns(spark):
    docs = frame(spark, ROWS)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    texts = [normalised(r.text) for r in rows]
    assert sorted(texts) == sorted({normalised(t) for _, t in ROWS})
    assert {r.doc_id for r in rows} == {3, 4, 7, 2, 1, 10, 12, None, 13}


def test_summaries_name_every_frequent_digest(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COUNTERS", 40)
    monkeypatch.setattr(exact_dedup, "HEAVY_SHARE", 0.1)
    rows = [(i, "hot" if i % 5 == 0 else f"text {i}") for i in range(2000)]
    digests = exact_dedup._digests(frame(spark, rows).repartition(6), "doc_id", "text")
    found = [bytes(r[0]) for r in exact_dedup.frequent_digests(digests).collect()]
    assert found == [sha256(b"hot").digest()]


def test_empty_table(spark):
    assert exact_dedup.mark_copies(frame(spark, [])).collect() == []
    assert exact_dedup.drop_copies(frame(spark, [])).collect() == []


def test_other_columns_of_any_name_stay(spark):
    rows = [(1, "a b", 7, "x"), (1, "a  b", 7, "w"), (2, "a b", 8, "v"), (3, None, 9, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest int, _keep_id string")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a  b", 7, "w"), (3, None, 9, "u")]
