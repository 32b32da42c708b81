"""Near-duplicate documents by several global token orders.

Two documents are linked when the sets of their shingles of ``WORDS`` consecutive words
have a similarity of at least ``SIMILARITY``.

Each order ranks all shingles anew, and a document's prefix is its first shingle in
that order. A filter asks for the same prefix under ``ORDERS`` orders at once: the
product of the single filters, kept as one hash, so their intersection is a plain
equi-join. Texts that merely share a passage rarely pass it. ``FILTERS`` such filters
on separate orders are tried. Two documents of similarity s agree in one with
probability s^4, so a link at exactly 0.75 misses all 40 with probability 2.5e-7 and a
closer one more rarely. :mod:`linewise.llm.similar_texts` compares the whole texts of
the candidates and groups the links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from linewise.llm.similar_texts import Method, drop_similar_texts, group_texts, mixed

WORDS = 5
SIMILARITY = 75  # percent
ORDERS = 4
FILTERS = 40
# A link at 75 % differs in 40 of the 160 orders, give or take 5.5.
SKETCH_ORDERS = 66

_random = np.random.default_rng(7)
# An odd factor and an offset, modulo 2^32, put random numbers in a new random order.
_FACTORS, _OFFSETS = _random.integers(0, 1 << 32, (2, ORDERS * FILTERS, 1), dtype=np.uint32)
_FACTORS |= np.uint32(1)
_FILTER_KEYS = _random.integers(1, 1 << 63, (FILTERS, ORDERS), dtype=np.uint64) | np.uint64(1)


def _first_in_each_order(shingles: np.ndarray) -> np.ndarray:
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    firsts = np.full(ORDERS * FILTERS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(upper), 1024):  # blocks that stay in the processor's cache
        np.minimum(firsts, (upper[i:i + 1024] * _FACTORS + _OFFSETS).min(axis=1), out=firsts)
    return firsts.astype(np.uint64)


def _describe(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    firsts = mixed(_first_in_each_order(shingles))
    keys = mixed((firsts.reshape(FILTERS, ORDERS) * _FILTER_KEYS).sum(axis=1)
                 + np.arange(FILTERS, dtype=np.uint64))
    return keys, firsts


TOKEN_ORDERS = Method(WORDS, SIMILARITY, _describe, SKETCH_ORDERS)


def group_similar(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, ``n_shingles`` and ``component_id``: see
    :func:`linewise.llm.similar_texts.group_texts`."""
    return group_texts(documents, TOKEN_ORDERS, doc_id, text)


def drop_similar(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, columns unchanged, less all but the smallest id of each component."""
    return drop_similar_texts(documents, TOKEN_ORDERS, doc_id, text)
