"""Periodic runs of words: text that repeats one passage over and over.

A run is a stretch of consecutive words in which words one period apart are equal, with
at least ``REPEATS`` periods and ``LEAST_WORDS`` words, that no neighbouring word
extends. Its period is the smallest one.

* Periods of up to ``SHORT`` words are found by a direct scan: a text is compared with
  itself that many words on.
* Longer ones are found by minimizers on several scales. A scale of length L serves the
  periods above L/2 and up to L: every stretch of L words has a hash, and the least
  hash of each window of L/2 stretches is marked. Inside a run the windows repeat, so
  the same stretch is marked again exactly one period on, and no nearer. Each pair of
  equal neighbours among the marked stretches is extended in both directions. Such a
  pair already is a passage that repeats itself at once, which ordinary text hardly
  ever has, so little is extended in vain.

The work for a text of n words grows with n log^2 n, and memory with n. Documents are
independent of each other and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.similar_texts import mixed

REPEATS = 4
LEAST_WORDS = 6
SHORT = 8

RUNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _spread(x: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or greatest of each ``width`` (a power of two) neighbours."""
    step = 1
    while step < width:
        x = choose(x[:-step], x[step:])
        step *= 2
    return x


def _marked(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width``."""
    least = _spread(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(
        _spread(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def _reach(words: np.ndarray, at: int, period: int, forward: bool) -> int:
    """Number of equal words from ``at`` on, or before it, looked for in growing steps."""
    done, step = 0, 32
    most = len(words) - period - at if forward else at
    while done < most:
        step = min(2 * step, most - done)
        low = at + done if forward else at - done - step
        same = words[low:low + step] == words[low + period:low + step + period]
        if not same.all():
            return done + int((same if forward else same[::-1]).argmin())
        done += step
    return done


def _scanned(words: np.ndarray, found: dict) -> None:
    for period in range(1, min(SHORT, len(words) // REPEATS) + 1):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        turns = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
            _keep(found, start, end + period, period)


def _keep(found: dict, start: int, end: int, period: int) -> None:
    # Periods come in ascending order: the first one found for a stretch is its smallest.
    if end - start >= max(LEAST_WORDS, REPEATS * period):
        found.setdefault((start, end), period)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start and
    then period."""
    found: dict[tuple[int, int], int] = {}
    _scanned(words, found)
    hashes, size = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while len(words) >= REPEATS * (max(size, SHORT) + 1):
        # From hashes of ``size`` words to those of twice as many.
        hashes = mixed(hashes[:-size] * np.uint64(3) + hashes[size:])
        size *= 2
        if size <= SHORT:
            continue
        at = _marked(hashes, size // 2)
        at = at[np.argsort(hashes[at], kind="stable")]
        gaps = np.diff(at)
        pairs = np.flatnonzero((hashes[at[1:]] == hashes[at[:-1]])
                               & (gaps > size // 2) & (gaps <= size))
        reached: dict[int, int] = {}
        for period, start in sorted(zip(gaps[pairs].tolist(), at[pairs].tolist(), strict=True)):
            if start >= reached.get(period, 0):
                last = start + _reach(words, start, period, forward=True)
                first = start - _reach(words, start, period, forward=False)
                _keep(found, first, last + period, period)
                reached[period] = last
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _describe(text: str | None):
    words = (text or "").encode("utf-8", "surrogatepass").split()  # at ASCII white space
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    once = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
    return (len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs],
            b" ".join(once).decode("utf-8", "surrogatepass"))


def _described(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_describe(t) for t in texts], columns=["n_words", "runs", "collapsed"])


def most_repeated(runs: str | Column) -> Column:
    """The run with the most periods, the first of equal ones; NULL without runs.

    Lengths and periods are compared as fractions of whole numbers, without rounding.
    """
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))


def mark_runs(documents: DataFrame, text: str = "text", alias: str = "repeated") -> DataFrame:
    """The documents with a struct ``alias``: ``n_words``, ``runs`` (start and length in
    words, period; by start and then period) and ``collapsed``, the text with only the
    first period of each run.

    Words are separated by ASCII white space, and by one space in ``collapsed``. A NULL
    or empty text has no words, no runs and an empty ``collapsed``. A column named
    ``alias`` is refused rather than replaced.
    """
    if alias in documents.columns:
        raise ValueError(f"the documents have a column {alias!r} already; choose another alias")
    return documents.withColumn(alias, F.pandas_udf(_described, RUNS)(text))
