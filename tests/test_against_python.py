"""Column functions agree with plain Python on many generated lines.

The lines are made up for the test from a fixed seed: mixed scripts, the
token delimiters and the characters that are not delimiters, quotes and
commas inside CSV fields, and malformed numbers.
"""

from __future__ import annotations

import csv
import io
import random
import re

from pyspark.sql import functions as F

from linewise.functions.text import count_plain_tokens, count_tokens, lower_tokens
from linewise.sources import records as rec
from lines import line_table

ALPHABET = (list("abcXYZ019_-',.\"") + ["é", "Ö", "ß", "İ", "Σ", "σ", "ж", "Ж", "語", "K"]
            + [" ", " ", "\t", "\f", "\r", "\u000b", " ", "  "])


def _random_lines(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def test_tokens_match_python(spark):
    lines = _random_lines(3000, 7)
    df = line_table(spark, {"f.txt": lines})
    rows = (df.select("byte_offset", lower_tokens(F.col("line")).alias("toks"),
                      count_tokens(F.col("line")).alias("n"),
                      count_plain_tokens(F.col("line")).alias("plain"))
            .orderBy("byte_offset").collect())
    pattern = re.compile(r"[^ \t\n\r\f]+")
    for line, row in zip(lines, rows):
        want = [t.lower() for t in pattern.findall(line)]
        assert list(row.toks) == want, line
        assert row.n == len(want)
        assert row.plain == sum(1 for t in want if re.fullmatch(r"[a-zA-Z0-9]+", t))


def test_quoted_csv_matches_python_csv(spark):
    rnd = random.Random(11)
    pieces = ["Orchard", ", The", ' "Kiva" ', "(1997)", " ", "a,b", '""', "Ж", "x", "\u0085",
              "\u2028", "\u2029"]
    records = []
    for i in range(1500):
        title = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 5)))
        genres = "|".join(rnd.sample(["Drama", "War", "(no genres listed)", "IMAX"],
                                     rnd.randint(0, 3)))
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([str(i), title, genres])
        records.append((out.getvalue(), title, genres))
    df = line_table(spark, {"movies.csv": [r[0] for r in records]})
    got = {r.line: (r.title, r.genres_text, r.kind)
           for r in rec.movie_records(df).collect()}
    for line, title, genres in records:
        assert got[line] == (title, genres, "valid"), line


def _python_rating_kind(line: str) -> tuple[str, str | None]:
    f = line.split(",")
    if f[0] == "userId":
        return "header", None
    integer = re.compile(r"[+-]?[0-9]+")
    decimal = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def is_int(x):
        return bool(integer.fullmatch(x.strip(" "))) and -2**63 <= int(x.strip(" ")) < 2**63
    if len(f) < 4:
        return "rejected", "too_few_fields"
    if not decimal.fullmatch(f[2].strip(" ")):
        return "rejected", "bad_rating"
    if not (is_int(f[0]) and is_int(f[1])):
        return "rejected", "bad_id"
    if not is_int(f[3]):
        return "rejected", "bad_timestamp"
    return "valid", None


def test_rating_validation_matches_python(spark):
    rnd = random.Random(5)
    parts = ["1", "02", " 3 ", "-4", "+5", "x", "", "3.5", " 4 ", "NA", ".5", "1e3", "4.",
             "99999999999999999999", "userId", "1 2", "5\r", "\r", "6\u0085", "\u2028", "x\u2029"]
    lines = [",".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6))) for _ in range(3000)]
    df = line_table(spark, {"r.csv": lines})
    got = [(r.kind, r.reason) for r in rec.rating_records(df).orderBy("byte_offset").collect()]
    want = [_python_rating_kind(line) for line in lines]
    assert got == want
