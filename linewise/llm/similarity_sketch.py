"""Near-duplicate documents by fast similarity sketching.

Two documents are linked when the sets of their shingles of ``WORDS`` consecutive words
have a similarity of at least ``SIMILARITY``.

A sketch has ``COORDINATES`` bins. In every round each shingle is hashed into one bin,
and each bin keeps the least value that it has seen, values of earlier rounds being
smaller. A set with many shingles fills all bins in a round or two, where a signature
of as many minima would hash every shingle once for each. From round ``COORDINATES`` on,
all shingles go to one given bin a round, so every bin is filled in the end, however
small the set. Two sets agree in a bin with a probability equal to their similarity,
and the share of bins in which they agree is as concentrated around it as with
independent minima (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).

``ROWS`` bins at a time form a band, and documents that agree in a band are candidates.
A link at exactly 0.85 agrees in none of the 24 bands with probability 2e-8.
:mod:`linewise.llm.similar_texts` compares the whole texts of the candidates and groups
the links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.similar_texts import Method, group_texts, mixed

WORDS = 3
SIMILARITY = 85  # percent
COORDINATES = 96
ROWS = 4
# A link at 85 % differs in 14.4 of the 96 bins, give or take 3.5.
MOST_DIFFERING = 38
# Small sets go through several rounds at once, with about so many hashes.
HASHES_AT_ONCE = 1024

_random = np.random.default_rng(13)
_ROUNDS = _random.integers(1, 1 << 63, (2 * COORDINATES, 1), dtype=np.uint64)
_BAND_KEYS = _random.integers(1, 1 << 63, (COORDINATES // ROWS, ROWS), dtype=np.uint64) | np.uint64(1)
_EMPTY = np.uint64((1 << 64) - 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least value in each bin: the round in the upper 8 bits, then a random number."""
    bins = np.full(COORDINATES, _EMPTY)
    at_once = max(1, HASHES_AT_ONCE // len(shingles))
    for first in range(0, 2 * COORDINATES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * COORDINATES), dtype=np.uint64)[:, None]
        hashes = mixed(shingles ^ _ROUNDS[first:first + at_once])
        placed = np.where(rounds < COORDINATES, hashes % np.uint64(COORDINATES),
                          rounds - np.uint64(COORDINATES) * (rounds >= COORDINATES))
        values = rounds << np.uint64(56) | mixed(hashes) >> np.uint64(8)
        np.minimum.at(bins, placed.ravel().astype(np.int64), values.ravel())
        if (bins != _EMPTY).all():
            break
    return bins


def _describe(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    numbers = mixed(sketch(shingles))
    bands = (numbers.reshape(-1, ROWS) * _BAND_KEYS).sum(axis=1)
    return mixed(bands + np.arange(len(bands), dtype=np.uint64)), numbers


BANDED_SKETCHES = Method(WORDS, SIMILARITY, _describe, MOST_DIFFERING)


def mark_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id
    that it reaches through links) and ``kept``: whether it is that one.

    Documents without words have no links and stay, as do rows without an id. Rows
    that repeat an id count as one document and are all kept or all dropped.
    """
    return group_texts(documents, BANDED_SKETCHES, doc_id, text).withColumn(
        "kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
