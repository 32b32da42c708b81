"""Grouped aggregates: sums, averages and "last row wins" collapses.

All of them have a partial (map-side) step, so a hot key is pre-aggregated
inside each task before the shuffle and never lands in one task as raw rows.
Sums and counts are hash aggregates; picking a row by text columns sorts each
task's rows by key first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def file_order(prefix: str = "") -> Column:
    """Sort key for "later in the file" order: file name, then byte offset."""
    return F.struct(F.col(prefix + "file_name").alias("file_name"),
                    F.col(prefix + "byte_offset").alias("byte_offset"))


def total_by_value(counts: DataFrame, key: str, value: str, n: str = "n",
                   alias: str = "total") -> DataFrame:
    """Number and sum of values per key, from a table of counts per (key, value).

    Each value is multiplied by its count and the products are added in the order
    of the values, so the sum is the same to the last bit however the rows were
    spread over tasks. That matters wherever sums or means are compared exactly.
    """
    products = F.aggregate(F.array_sort(F.collect_list(F.struct(value, n))), F.lit(0.0),
                           lambda total, x: total + x[value] * x[n])
    return counts.groupBy(key).agg(F.sum(n).alias("n"), products.alias(alias))


def last_by_key(df: DataFrame, keys: Sequence[str], order: Column | Sequence[str | Column],
                values: Sequence[str], count_alias: str | None = None) -> DataFrame:
    """One row per key: the values of its row that is greatest in ``order``.

    ``order`` is usually :func:`file_order`, giving "the later line wins".
    Implemented as ``max_by`` over a struct, which Spark aggregates partially
    before the shuffle, so repeated keys never fan out or pile up.
    """
    order_col = order if isinstance(order, Column) else F.struct(*_cols(order))
    aggs = [F.max_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_last")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_alias] if count_alias else []
    return out.select(*keys, *[F.col("_last")[v].alias(v) for v in values], *extra)
