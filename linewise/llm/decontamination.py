"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words. Every run of ``WINDOW`` consecutive words of
a benchmark item is a pattern; an item with fewer words is one pattern. All patterns
form a single automaton, built once in each Python worker and kept for its later tasks,
so each document is scanned once whatever their number.
Matches are mapped back to word numbers and to character offsets in the
original text.

The benchmark is a published test set whose size does not follow the corpus. It
is shipped whole to the workers, after a check that its texts have at most
``MAX_BENCHMARK_BYTES``; a larger one raises an error and can be passed in parts.

A NULL or empty text has no words and no matches. Items without words match
nothing. Items with a NULL id still mark words as hit but are not counted.
"""

from __future__ import annotations

import math
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import product, repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Letters, digits and every character outside ASCII; all else separates words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
# The automaton takes about 60 bytes of memory per byte of text, so 480 MB per worker here.
MAX_BENCHMARK_BYTES = 8 << 20
# The code of every word that the benchmark does not have.
UNKNOWN = "\0\0"
NO_PIECE = -1
NOTHING = np.empty(0, np.int64)
FOUND = ("n_words long, n_hit long, items array<string>, "
         "passages array<struct<begin: int, end: int>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def word_codes(items) -> dict[bytes, str]:
    """Two characters for every word of the benchmark.

    First and second characters differ, so that no match begins inside a word.
    """
    words = dict.fromkeys(w for _, text in items for w in words_of(text))
    base = math.isqrt(len(words)) + 1
    codes = product(map(chr, range(1, base + 1)), map(chr, range(base + 1, 2 * base + 1)))
    return {w: "".join(code) for w, code in zip(words, codes, strict=False)}


class Patterns:
    """The automaton over the benchmark's patterns, with the items of each.

    A pattern of ``window`` words is stored as two pieces, its first and its last half;
    the pattern of a shorter item is one piece. Each word is written as two characters:
    a node of the automaton tries its branches one by one, and with one symbol for each
    word the first node would have a branch for nearly every word of the benchmark.
    """

    def __init__(self, items, window: int = WINDOW):
        self.window, self.half = window, (window + 1) // 2
        self.names = [None if item_id is None else str(item_id) for item_id, _ in items]
        self.codes = word_codes(items)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        sizes, first, last, item_of = array("i"), array("i"), array("i"), array("i")
        for item, (_, text) in enumerate(items):
            code = self._code(words_of(text))
            n_words = len(code) // 2
            size = self.half if n_words >= window else n_words
            pieces = [self._piece(code[2 * i:2 * (i + size)], sizes)
                      for i in range(n_words - size + 1 if n_words else 0)]
            if n_words >= window:
                first.extend(pieces[:n_words - window + 1])
                last.extend(pieces[window - size:])
            else:
                first.extend([NO_PIECE] * len(pieces))
                last.extend(pieces)
            item_of.extend([item] * (len(last) - len(item_of)))
        if sizes:
            self.automaton.make_automaton()
        self.sizes = np.asarray(sizes)
        patterns = self._pattern(np.asarray(first, np.int64), np.asarray(last))
        order = np.argsort(patterns, kind="stable")
        self._patterns, self._items = patterns[order], np.asarray(item_of)[order]

    def _code(self, words: list[bytes]) -> str:
        return "".join(map(self.codes.get, words, repeat(UNKNOWN)))

    def _piece(self, code: str, sizes: array) -> int:
        """The number of a piece, which is new if the automaton does not have it."""
        number = self.automaton.get(code, len(sizes))
        if number == len(sizes):
            self.automaton.add_word(code, number)
            sizes.append(len(code) // 2)
        return number

    def _pattern(self, first: np.ndarray | int, last: np.ndarray) -> np.ndarray:
        """One number for each pair of pieces; ``first`` is ``NO_PIECE`` in a short item."""
        return (first - NO_PIECE) * len(self.sizes) + last

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, set[str]]:
        """Last word and size of every occurrence of a pattern in ``words``, and the ids
        of the items found."""
        found = list(self.automaton.iter(self._code(words))) if len(self.sizes) and words else []
        if not found:
            return NOTHING, NOTHING, set()
        end, piece = np.array(found).T
        last, size = end // 2, self.sizes[piece]
        # A window ends with its last half, if its first half ended ``gap`` words before.
        is_half, gap = size == self.half, self.window - self.half
        before = np.full(len(words) + gap, NO_PIECE)
        before[last[is_half] + gap] = piece[is_half]
        joined = is_half & (before[last] != NO_PIECE)
        pattern = np.concatenate((self._pattern(NO_PIECE, piece),
                                  self._pattern(before[last[joined]], piece[joined])))
        last = np.concatenate((last, last[joined]))
        size = np.concatenate((size, np.full(joined.sum(), self.window)))
        begin, end = (np.searchsorted(self._patterns, pattern, side) for side in ("left", "right"))
        known = begin < end
        ranges = set(zip(begin[known].tolist(), end[known].tolist(), strict=True))
        items = {self.names[i] for a, b in ranges for i in self._items[a:b]}
        return last[known], size[known], items - {None}


def _passages(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges in ``text`` of the runs of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    wanted = dict(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))
    out, begin, last = [], 0, -1
    for i, word in enumerate(WORD.finditer(text)):
        if i in wanted:
            begin, last = word.start(), wanted[i]
        if i == last:
            out.append((begin, word.end()))
    return out


def scan(text: str | None, patterns: Patterns):
    """(words, hit words, item ids, character ranges) of one text."""
    words = words_of(text)
    last, size, items = patterns.matches(words)
    if not len(last):
        return len(words), 0, [], []
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1 - size, 1)
    np.add.at(change, last + 1, -1)
    hit = (np.cumsum(change[:-1]) > 0).astype(np.int8)
    return len(words), int(hit.sum()), sorted(items), _passages(text, hit)


# The patterns that this Python worker built last, by the name of their benchmark.
_built: dict[str, Patterns] = {}


def _patterns_of(name: str, shipped) -> Patterns:
    if name not in _built:
        _built.clear()
        _built[name] = Patterns(*shipped.value)
    return _built[name]


def _scanner(shipped):
    name = uuid.uuid4().hex

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = _patterns_of(name, shipped)
        for texts in batches:
            yield pd.DataFrame([scan(text, patterns) for text in texts],
                               columns=["n_words", "n_hit", "items", "passages"])
    return F.pandas_udf(run, FOUND)


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """``documents`` with a struct column ``leaked``: ``n_words``, ``n_hit``,
    the ``items`` found and the character ranges (``passages``) they cover."""
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts "
                         f"of at most {MAX_BENCHMARK_BYTES}")
    items = [tuple(r) for r in benchmark.select(item_id, item_text).collect()]
    shipped = documents.sparkSession.sparkContext.broadcast((items, window))
    return documents.withColumn("leaked", _scanner(shipped)(F.col(text)))
