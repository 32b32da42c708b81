"""Hard negatives: vectors of another label that score almost as high as a true match.

Components become whole numbers (``SCALE`` times the value, rounded down), and a row's
score for an anchor is the inner product, so scores are exact and ties are real ties.
Higher scores come first, then smaller ids. An anchor's positives are its best rows of
the same label. Each positive opens a window of scores, from ``LOW`` percent of its own up
to its own, and the best rows of other labels within it are the hard negatives.

Rows and anchors are dealt into blocks, and every block of rows meets every block of
anchors once. In each meeting Fagin's threshold algorithm searches the rows:

* Each dimension has a list of the rows by that component. An anchor reads it from the
  end at which its own component gives the greatest products.
* Every row met in any list is scored in full.
* The components where the lists stand give the greatest score that a row not met yet
  can have. Once it is strictly below the last wanted score of every window, or below
  the window itself, no other row matters, not even as a tie.

In dense vectors of many dimensions most rows of a block are met before that. Once half
of them are, the others are scored without the lists, so no search costs much more than
scoring the block. The blocks' results, a few rows for each
anchor, are merged by ordinary window functions. Memory is bounded by the block sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import reliable_checkpoint

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LOW = 80  # percent of the positive's score
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 1024
# Rows that are read from each list at first; the depth doubles from there.
FIRST_DEPTH = 32

FOUND = "anchor_id long, top long, id long, score long"


def _top(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the greatest score, ties by smaller id."""
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        rows = rows[scores[rows] >= least]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def search(vectors: np.ndarray, order: np.ndarray, ids: np.ndarray, wanted: np.ndarray,
           anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[list, np.ndarray]:
    """The ``k`` best of the ``wanted`` rows in each window of scores, and all scores met.

    ``order`` has, for each component, the rows of ``vectors`` in ascending order.
    """
    n = len(vectors)
    scores, met, depth = np.zeros(n, vectors.dtype), np.zeros(n, bool), 0
    from_end, from_start = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    lowest_top = min(top for _, top in windows)
    while True:
        # Lists that lead to known rows mostly are no help: the rest is scored without them.
        helpful = anchor.any() and 2 * np.count_nonzero(met) <= n
        reach = min(n, max(FIRST_DEPTH, 2 * depth)) if helpful else n
        new = np.full(n, reach == n)
        if reach < n:
            new[order[from_start, depth:reach]] = True
            new[order[from_end, n - reach:n - depth]] = True
        new = np.flatnonzero(new & ~met)
        scores[new] = vectors[new] @ anchor
        met[new], depth = True, reach
        # The greatest score that a row not met yet can have.
        threshold = None if met.all() else int(
            vectors[order[from_start, depth - 1], from_start] @ anchor[from_start]
            + vectors[order[from_end, n - depth], from_end] @ anchor[from_end])
        if threshold is not None and threshold >= lowest_top:
            continue  # no score in that window is above it
        inside = np.flatnonzero(met & wanted)
        own = scores[inside]
        best = [_top(inside[(own >= low) & (own <= top)], scores, ids, k) for low, top in windows]
        if threshold is None or all(
                threshold < (max(low, int(scores[rows[-1]])) if len(rows) == k else low)
                for rows, (low, _) in zip(best, windows, strict=True)):
            return best, scores


def _searcher(k: int, same_label: bool):
    def search_block(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            vectors, each = (np.array(x["vector"].tolist(), np.int64).reshape(len(x), -1)
                             for x in (rows, anchors))
            greatest = vectors.shape[1] * float(abs(vectors).max(initial=0)) * float(abs(each).max(initial=0))
            if greatest >= 1 << 63:
                raise ValueError("inner products of these vectors leave the range of 64 bits")
            for kind, exact in ((np.float32, 1 << 24), (np.float64, 1 << 53)):
                if greatest < exact:  # whole numbers stay exact, and are faster to multiply
                    vectors, each = vectors.astype(kind), each.astype(kind)
                    break
            order = np.argsort(vectors.T, axis=1, kind="stable")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for anchor_id, label, windows, anchor in zip(
                    anchors["id"], anchors["label"], anchors["windows"], each, strict=True):
                wanted = (labels == label) & (ids != anchor_id) if same_label else labels != label
                limits = [(int(w["low"]), int(w["top"])) for w in windows]
                best, scores = search(vectors, order, ids, wanted, anchor, limits, k)
                found += [(anchor_id, top, ids[row], scores[row])
                          for (_, top), chosen in zip(limits, best, strict=True) for row in chosen]
        return pd.DataFrame(found, columns=["anchor_id", "top", "id", "score"]).astype("int64")
    return search_block


def _best_rows(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int,
               same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, with their ``rank``."""
    of_anchors, of_rows = blocks
    keys = ["size", "anchor_block", "row_block"]
    dealt = []
    for table, own, n, other, m in ((anchors, "anchor_block", of_anchors, "row_block", of_rows),
                                    (rows, "row_block", of_rows, "anchor_block", of_anchors)):
        # Renamed, if only to the same names, since both sides come from one table.
        dealt.append(table.toDF(*table.columns).withColumn("size", F.size("vector"))
                     .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
                     .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))
                     .groupBy(*keys))
    found = dealt[0].cogroup(dealt[1]).applyInPandas(_searcher(k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """(id, label, vector of whole numbers) of the rows that can take part.

    Rows without an id, label or vector and rows with a component that is NULL or not
    finite are left out. Rows that repeat an id count once, as the smallest of them.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.col(vector).cast("array<double>")
    rows = (table.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.forall(values, finite))
            .select(F.col(vec_id).cast("long").alias("id"), F.struct(
                F.col(label).cast("long").alias("label"),
                F.transform(values, lambda x: F.floor(SCALE * x)).alias("vector")).alias("row")))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_hard_negatives(table: DataFrame, is_anchor: Column, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive, up to ``NEGATIVES`` hard negatives by ``rank``.

    ``is_anchor`` is a condition on ``id``, ``label`` and ``vector`` of
    :func:`usable_vectors`. Vectors are compared with those of their own length only.
    Anchors without a row of their label, and positives without a negative in their
    window, give no rows.
    """
    rows = reliable_checkpoint(usable_vectors(table, vec_id, vector, label))
    anchors = reliable_checkpoint(rows.where(is_anchor))
    blocks = (max(1, -(-anchors.count() // ANCHORS_PER_BLOCK)), max(1, -(-rows.count() // ROWS_PER_BLOCK)))
    any_score = F.array(F.struct(F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("top")))
    positives = reliable_checkpoint(
        _best_rows(anchors.withColumn("windows", any_score), rows, blocks, POSITIVES, same_label=True)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Below 0, LOW percent of a score is more than the score itself: no window.
    least = F.expr(f"({LOW} * positive_score + 99) div 100").alias("low")
    windows = (positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_set(F.struct(least, F.col("positive_score").alias("top")))
                    .alias("windows")))
    negatives = _best_rows(anchors.join(windows, "id"), rows, blocks, NEGATIVES, same_label=False)
    return (positives.withColumn("top", F.col("positive_score")).join(negatives, ["anchor_id", "top"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
