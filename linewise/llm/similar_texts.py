"""Groups of texts whose sets of word shingles are similar.

A document's set holds its distinct shingles of some consecutive words. Documents are
linked when the Jaccard similarity of their sets reaches a threshold, and grouped by
links. How candidates are found is left to a :class:`Method`; this module makes the
sets, puts equal ones together first (one document stands for each), compares the
candidates' whole texts and groups the links. Only documents in candidate pairs are
read again as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import components_of_similar, connected_components, written
from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint

BROADCAST_BYTES = 32 << 20

_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Each set has a bitmap of so many parities. Two sets differ in at least as many shingles
# as their bitmaps in bits, which rules out most pairs of sets of up to a few times as
# many shingles without losing a link.
PARITIES = 512

SET = "n long, same binary, keys array<long>, sketch array<long>, parity array<long>"


@dataclass(frozen=True)
class Method:
    """What is compared, and how candidates are found.

    ``describe`` turns a set's hashes (at least one) into the keys under which a text
    is compared with others, and one random number for each coordinate of a sketch.
    Two sets agree in a coordinate with a probability equal to their similarity; a
    pair that differs in over ``most_differing`` of them is taken for no link.
    """

    words: int
    similarity: int  # percent
    describe: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    most_differing: int


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, scattered."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles of ``size`` words.

    Words are hashed together by prefix sums of a polynomial modulo 2^64. A text
    with fewer words has its whole sequence as its only shingle.
    """
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass") + b" ", np.uint8)
    inside = _IS_WORD[data]
    last = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = last[::2] + 1, last[1::2]
    if not len(begin):
        return np.empty(0, np.uint64)
    power, inverse = _powers_up_to(len(data))
    sums = np.cumsum(_CODES[data] * power[:len(data)])
    words = mixed((sums[end] - sums[begin - 1]) * inverse[begin])
    size = min(size, len(words))
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    found = np.sort(mixed(joined + np.uint64(size)))
    return found[np.append(True, found[1:] != found[:-1])]


def _described(method: Method):
    def describe(text: str | None):
        shingles = shingle_set(text, method.words)
        if not len(shingles):
            return 0, b"", [], [], []
        keys, numbers = method.describe(shingles)
        bits = (numbers & np.uint64(15)).astype(np.uint8)  # four of each coordinate
        odd = np.bincount((shingles % PARITIES).astype(np.int64), minlength=PARITIES) & 1
        return (len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                keys.view(np.int64), (bits[::2] | bits[1::2] << 4).view(np.int64),
                np.packbits(odd.astype(bool)).view(np.int64))

    def batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=["n", "same", "keys", "sketch", "parity"])
    return F.pandas_udf(batch, SET)


def _shingles(method: Method):
    def batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, method.words).view(np.int64))
    return F.pandas_udf(batch, "array<long>")


def _linked(method: Method):
    def batches(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        # Pairs come sorted by one side, whose set serves all pairs in a row.
        known = lru_cache(maxsize=16)(lambda text: shingle_set(text, method.words))
        for left, right in pairs:
            found = []
            for a, b in zip(left, right, strict=True):
                x, y = known(a), known(b)
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * common >= method.similarity * (len(x) + len(y) - common))
            yield pd.Series(found, dtype=bool)
    return F.pandas_udf(batches, "boolean")


def _plausible(method: Method) -> Callable[[str, str], Column]:
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for distance in (2, 1):  # gather each group of four bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, distance))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    def plausible(a: str, b: str) -> Column:
        sizes = [F.col(f"{side}.n") for side in (a, b)]
        coordinates = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", differing), F.lit(0),
                                  lambda total, n: total + n)
        different = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                        for i in range(PARITIES // 64))
        return ((100 * F.least(*sizes) >= method.similarity * F.greatest(*sizes))
                & ((100 + method.similarity) * different
                   <= (100 - method.similarity) * (sizes[0] + sizes[1]))
                & (coordinates <= method.most_differing))
    return plausible


def _components(documents: DataFrame, method: Method, doc_id: str,
                text: str) -> tuple[DataFrame, DataFrame]:
    """Every row's id and set size, and the component of every id that has links."""
    sets = reliable_checkpoint(documents.select(
        F.col(doc_id).alias("_id"), _described(method)(text).alias("_set"))
        .select("_id", "_set.*"))
    usable = sets.where("_id IS NOT NULL AND n > 0")
    classes = usable.groupBy("same").agg(F.min("_id").alias("_first"))
    members = reliable_checkpoint(usable.join(classes, "same"))
    equal = (members.where("_id != _first")
             .select(F.col("_id").alias("_a"), F.col("_first").alias("_b")))
    items = members.where("_id = _first").dropDuplicates(["same"])

    def texts_of(ids: DataFrame) -> DataFrame:
        return lookup_join(documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")),
                           ids, "_id", "inner", max_broadcast_bytes=BROADCAST_BYTES)

    def tokens(ids: DataFrame) -> DataFrame:
        return (texts_of(ids).select("_id", F.explode(_shingles(method)("_text")).alias("_token"))
                .distinct())

    def verify(pairs: DataFrame) -> DataFrame:
        pairs, _ = written(pairs)
        wanted, _ = written(pairs.select(F.explode(F.array("_a", "_b")).alias("_id")).distinct())
        texts = reliable_checkpoint(texts_of(wanted))
        for side in ("_a", "_b"):
            pairs = pairs.join(texts.select(F.col("_id").alias(side),
                                            F.col("_text").alias(f"{side}_text")), side)
        return pairs.where(_linked(method)("_a_text", "_b_text")).select("_a", "_b").distinct()

    near = components_of_similar(items.select(F.explode("keys").alias("_key"), "_id"),
                                 items.select("_id", "n", "sketch", "parity"), method.similarity,
                                 _plausible(method), verify, tokens)
    links = equal.unionByName(near.select(F.col("_id").alias("_a"),
                                          F.col("_component").alias("_b")))
    return sets.select("_id", "n"), connected_components(links)


def group_texts(documents: DataFrame, method: Method, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id that it reaches through links, itself included.

    Documents without words have no shingles and no links. Rows that repeat an id
    count as one document with several texts, linked when any of them is. A row
    whose id is NULL has its shingles counted and a NULL component.
    """
    sizes, components = _components(documents, method, doc_id, text)
    return (sizes.join(components, "_id", "left")
            .select(F.col("_id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("_component", "_id").alias("component_id")))


def drop_similar_texts(documents: DataFrame, method: Method, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The documents, columns unchanged, less all but the smallest id of each component."""
    _, components = _components(documents, method, doc_id, text)
    dropped = components.select(F.col("_id").alias(doc_id))
    return lookup_join(documents, dropped, doc_id, "left_anti",
                       max_broadcast_bytes=BROADCAST_BYTES).select(*documents.columns)
