"""Sorts and top-K reports.

Top-K over distinct scores keeps one label per score, chosen by a tie-break
column, so a hundred rows with the same score give one row. Plain top-K keeps
rows and breaks ties by a stated order. Per-group top-K uses a ranking window
whose limit Spark applies inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def collapse_scores(df: DataFrame, score: str, label: str, tiebreak: str | Column,
                    group: Sequence[str] = ()) -> DataFrame:
    """One row per (group, score): the label of the row greatest in ``tiebreak``."""
    tb = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    return (df.where(F.col(score).isNotNull())
            .groupBy(*group, score).agg(F.max_by(F.col(label), tb).alias(label)))


def top_k_distinct(df: DataFrame, score: str, label: str, tiebreak: str | Column,
                   k: int = 30) -> DataFrame:
    """The ``k`` greatest distinct scores, descending, one label each."""
    return (collapse_scores(df, score, label, tiebreak)
            .orderBy(F.col(score).desc()).limit(k).select(score, label))


def top_k_rows(df: DataFrame, order: Sequence[str | Column], k: int,
               rank_alias: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs as a per-task top-K followed by one merge of at most
    ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    ordered = _cols(order)
    top = df.orderBy(*ordered).limit(k)
    return top.withColumn(rank_alias, F.row_number().over(Window.orderBy(*ordered)))


def top_k_per_group(df: DataFrame, group: Sequence[str], score: str, label: str,
                    tiebreak: str | Column, k: int = 30,
                    rank_alias: str = "rank") -> DataFrame:
    """Per group, the ``k`` greatest distinct scores with one label each.

    Spark plans ``row_number() <= k`` as a group limit applied before the
    shuffle too, so each task passes at most ``k`` rows per group onward.
    """
    collapsed = collapse_scores(df, score, label, tiebreak, group)
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return (collapsed.withColumn(rank_alias, F.row_number().over(w))
            .where(F.col(rank_alias) <= k))


def sort_by_count(df: DataFrame, count: str = "count", word: str = "word",
                  extra: Sequence[str | Column] = ()) -> DataFrame:
    """Ascending numeric sort, count first, ties by word in byte order.

    A parallel range sort; no single task sees every row.
    """
    return df.orderBy(F.col(count).asc(), F.col(word).asc(), *_cols(extra))
