"""Repeated lines against comparing every pair of lines."""

from __future__ import annotations

import random
import re
from pathlib import Path

from linewise.llm import fuzzy_lines as fl
from linewise.session import shared_dir

SCHEMA = "doc_id long, text string, line string, kept_in string"
UNSPACED = "[一-鿿぀-ヿ฀-๿]"


def slow_set(line):
    starts = {m.start() for m in re.finditer(rf"(?<![^\W_])[^\W_]|{UNSPACED}", line)}
    runs, at = set(), 0
    while at < len(line):
        runs.add(line[at:at + 8])
        at = next((i for i in range(at + 1, at + 8) if i in starts), at + 8)
        while line[at:at + 1].isspace():
            at += 1
    return runs


def slow_repeats(rows):
    places = [(doc, no, line.strip(" ").lower()) for doc, text in rows if doc is not None
              for no, line in enumerate((text or "").split("\n"))]
    places = sorted({p for p in places if p[2]})
    root = {line: line for *_, line in places}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    sets = [(line, slow_set(line)) for line in root if len(line) >= 30]
    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x | y and 100 * len(x & y) >= fl.SIMILARITY * len(x | y):
                root[find(a)] = find(b)
    first, out = {}, []
    for doc, no, line in places:
        if find(line) in first:
            out.append((doc, no, first[find(line)]))
        else:
            first[find(line)] = doc
    return sorted(out)


def test_repeats_equal_those_of_all_pairs(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9)))
    bases = [[word() for _ in range(draw.randint(8, 40))] for _ in range(25)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(draw.randint(0, 6)):
            line = list(draw.choice(bases))
            for _ in range(draw.choice([0, 0, 1, 2])):
                line[draw.randrange(len(line))] = word()
            lines.append(" ".join(line).upper() if draw.random() < 0.2 else " ".join(line))
        rows.append((doc, "\n".join([*lines, "short", ""])))
    same = "this very line is in one document twice"
    rows += [(100, f"{same}\n  {same.title()} "), (101, None), (102, ""), (None, same), (103, "-" * 40),
             (104, "-" * 40), (105, "文字が続いているだけの行です。空白はどこにもありませんので一字ずつ始まります。"),
             (106, "文字が続いているだけの行です。空白はどこにもありませんので一字ずつ始まります!"),
             (107, "word " * 20_000), (107, "word " * 20_000)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = fl.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.line, r.kept_in) for r in found) == slow_repeats(rows)


def test_one_changed_word_of_eight_is_near_equal(spark):
    words = ["mountain", "elephant", "notebook", "computer", "hospital", "language", "festival", "triangle"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:3], "keyboard", *words[4:]]))],
                                 "doc_id long, text string")
    assert [tuple(r)[:3] for r in fl.repeated_lines(docs).collect()] == [(2, 0, 1)]


def test_lines_of_few_words_are_not_missed(spark):
    draw = random.Random(3)
    rows = []
    for pair in range(300):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(9)]
        rows += [(2 * pair, " ".join(words[:8])), (2 * pair + 1, " ".join(words[1:]))]
    found = fl.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept_in) for r in found) == [(2 * pair + 1, 2 * pair) for pair in range(300)]


def test_long_words_are_compared_to_their_end(spark):
    draw = random.Random(4)
    start, *ends = ["".join(draw.choices("acgt", k=k)) for k in (24, 60, 60)]
    docs = spark.createDataFrame([(1, start + ends[0]), (2, start + ends[1]), (3, start + ends[0][:-1] + "n"),
                                  (4, f"{7:040}"), (5, f"{8:040}")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in fl.repeated_lines(docs).collect()] == [(3, 0, 1)]


def test_short_lines_repeat_only_when_equal(spark):
    long = "a line that is long enough to be compared with all of the others"
    docs = spark.createDataFrame([(1, f"All rights reserved.\n\n{long}"), (2, f"\n all rights reserved. \n{long}!"),
                                  (3, f"All rights reserved!\n{long}")], "doc_id long, text string")
    assert sorted(map(tuple, fl.repeated_lines(docs).collect())) == [
        (2, 1, 1, True, 20), (2, 2, 1, False, len(long) + 1), (3, 1, 1, True, len(long))]


def test_dropping_lines_leaves_the_rest(spark):
    line = "a line that is long enough to be compared"
    docs = spark.createDataFrame([(1, f"one\n{line}"), (2, f"{line}\ntwo\n\n{line}\nthree"), (3, None), (None, line)],
                                 "doc_id long, text string")
    left = fl.drop_lines(docs, fl.repeated_lines(docs)).collect()
    assert {r.doc_id: r.text for r in left} == {1: f"one\n{line}", 2: "two\n\nthree", 3: None, None: line}


def test_empty_table_and_no_python(spark):
    docs = spark.createDataFrame([], SCHEMA)
    found = fl.repeated_lines(docs)
    assert found.collect() == []
    assert "Python" not in found._jdf.queryExecution().toString()


def test_line_ends_do_not_part_equal_lines_and_short_lines_can_be_compared(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\r\nSee the terms of use\n"),
                                  (2, "\tall rights reserved.\n! See the terms of use")], "doc_id long, text string")
    found = fl.repeated_lines(docs).collect()
    assert [(r.doc_id, r.line, r.kept_in, r.exact) for r in found] == [(2, 0, 1, True)]
    found = fl.repeated_lines(docs, min_chars=10).collect()
    assert sorted((r.doc_id, r.line, r.exact) for r in found) == [(2, 0, True), (2, 1, False)]


def test_lines_without_near_copies_are_not_written(spark):
    draw = random.Random(8)
    rows = [(doc, " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(200)))
            for doc in range(500)]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert fl.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
    written = sum(file.stat().st_size for file in set(folder.rglob("*.parquet")) - before if file.is_file())
    assert 0 < written < sum(len(text) for _, text in rows) / 4


def test_lines_of_the_same_common_words_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60)]
    lines = [draw.sample(words, 12) for _ in range(400)]
    rows = [(doc, " ".join(line)) for doc, line in enumerate([*lines, lines[7][:11]])]
    compared, components = [], fl.components_of_similar

    def counted(keys, items, similarity, plausible, verify, tokens):
        def counting(pairs):
            compared.append(pairs.count())
            return verify(pairs)
        return components(keys, items, similarity, plausible, counting, tokens)
    monkeypatch.setattr(fl, "components_of_similar", counted)
    found = fl.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:3] for r in found] == [(400, 0, 7)]
    assert sum(compared) == 1


def test_lines_without_a_possible_partner_go_no_further(spark, monkeypatch):
    draw = random.Random(10)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    rows = []
    for pair in range(100):
        common = [word() for _ in range(20)]
        rows += [(2 * pair + side, " ".join([*common, *(word() for _ in range(10))])) for side in (0, 1)]
    rows.append((200, f"{rows[7][1]} {word()}"))
    passed, components = [], fl.components_of_similar

    def counted(keys, *rest):
        passed.append(keys.select("_id").distinct().count())
        return components(keys, *rest)
    monkeypatch.setattr(fl, "components_of_similar", counted)
    found = fl.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:3] for r in found] == [(200, 0, 7)]
    assert passed[0] <= 3


def test_lines_that_share_many_keys_are_paired_once(spark, monkeypatch):
    draw = random.Random(11)
    lines = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30)) for _ in range(20)]
    rows = [(2 * pair + side, line + " again" * side) for pair, line in enumerate(lines) for side in (0, 1)]
    passed, components = [], fl.components_of_similar

    def counted(keys, *rest):
        passed.append(keys.count())
        return components(keys, *rest)
    monkeypatch.setattr(fl, "components_of_similar", counted)
    found = fl.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept_in) for r in found) == [(2 * pair + 1, 2 * pair) for pair in range(20)]
    assert passed == [40]
