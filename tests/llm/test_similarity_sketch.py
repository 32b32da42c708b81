"""Sketches against exact similarities, and groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linewise.llm import similarity_sketch as ss

SCHEMA = "doc_id long, text string, n_shingles string, kept string"


def random_set(draw, n):
    return np.array([draw.getrandbits(64) for _ in range(n)], np.uint64)


def slow_sketch(shingles):
    """One round after the other, for all rounds."""
    bins = np.full(ss.COORDINATES, np.uint64((1 << 64) - 1))
    for i, key in enumerate(ss._ROUNDS[:, 0]):
        for h in ss.mixed(shingles ^ key):
            at = int(h) % ss.COORDINATES if i < ss.COORDINATES else i - ss.COORDINATES
            value = i << 56 | int(ss.mixed(np.array([h]))[0]) >> 8
            bins[at] = min(int(bins[at]), value)
    return bins


@pytest.mark.parametrize("size", [1, 2, 7, 90])
def test_sketch_does_not_depend_on_where_its_rounds_stop(size):
    shingles = random_set(random.Random(size), size)
    assert (ss.sketch(shingles) == slow_sketch(shingles)).all()


@pytest.mark.parametrize("size", [7, 40, 400, 5000])
def test_share_of_equal_bins_is_the_similarity(size):
    draw = random.Random(size)
    shares = []
    for _ in range(150):
        common, a, b = (random_set(draw, n) for n in (size, size // 7, size // 7))
        shares.append((ss.sketch(np.append(common, a)) == ss.sketch(np.append(common, b))).mean())
    similarity = size / (size + 2 * (size // 7))
    assert abs(np.mean(shares) - similarity) < .02
    # No wider than independent minima would be, give or take the sample's own error.
    assert np.std(shares) < 1.25 * (similarity * (1 - similarity) / ss.COORDINATES) ** .5


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def slow_groups(rows):
    sets, group = {i: slow_set(t) for i, t in rows}, {}
    for i in sorted(sets):
        if i in group:
            continue
        group[i], open_ids = i, [i]
        while open_ids:
            x = sets[open_ids.pop()]
            near = [j for j, y in sets.items() if j not in group and len(x) <= len(y) / .85 and x and y
                    and 100 * len(x & y) >= 85 * len(x | y)]
            group |= dict.fromkeys(near, i)
            open_ids += near
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"e{draw.random()}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    texts = [None, "", " \t", "Two Words", "two\nwords", "words two", "two", "a b a b a b a b", "a b a",
             " ".join(f"w{i}" for i in range(40_000)), " ".join(f"w{i}" for i in range(40_000)) + " end"]
    for _ in range(40):
        base = [f"v{draw.randrange(5000)}" for _ in range(draw.randint(15, 200))]
        texts += [edited(draw, base, n) for n in (0, 0, 1, 2, 3, 5)]
    hot = [f"h{i}" for i in range(150)]  # many copies of one text, most without a link to each other
    texts += [edited(draw, hot, draw.randint(0, 6)) for _ in range(300)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = ss.mark_near_copies(docs.repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == slow_groups(rows)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "some few words here", "", ""), (3, "some few words here", "", ""),
                                  (3, "some few words here", "", ""), (2, "SOME few words here", "", "")], SCHEMA)
    assert sorted(map(str, (tuple(r) for r in ss.mark_near_copies(docs).collect()))) == [
        "(2, 2, 2, True)", "(3, 2, 2, False)", "(3, 2, 2, False)", "(None, 2, None, True)"]
    assert ss.mark_near_copies(docs.where("false")).collect() == []
