"""Joins against lookup tables, with a checked broadcast and hot-key handling.

The lookup side of a join is broadcast only after a bounded count has shown
it is small. Beyond that bound the join shuffles as a sort-merge join, and a
key holding a large share of the big side is split at run time: adaptive
execution reads the shuffle's partition sizes and cuts an oversized partition
into several tasks, each joined with a copy of the matching lookup rows. No
extra pass over the big side is needed for that.

Where hot keys are known in advance, or adaptive execution is off, the
``salted`` strategy does the same split explicitly: the hot keys' rows are
spread over several tasks by a salt and their lookup rows are copied to each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table shipped whole to every task: rows and approximate bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Keys holding at least this share of the big side are salted.
DEFAULT_HOT_FRACTION = 0.02
# Number of tasks a hot key's rows are spread over.
DEFAULT_SALT_BUCKETS = 32


def _approx_row_bytes(df: DataFrame):
    sizes = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            sizes.append(F.lit(16))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``small`` has at most ``max_rows`` rows and about ``max_bytes``.

    One bounded job: at most ``max_rows + 1`` rows are read, counted and
    their field sizes summed.
    """
    row = (small.limit(max_rows + 1)
           .agg(F.count(F.lit(1)).alias("n"), F.sum(_approx_row_bytes(small)).alias("b"))
           .first())
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def hot_keys(big: DataFrame, key: str, fraction: float = DEFAULT_HOT_FRACTION,
             buckets: int = 64) -> list:
    """Keys whose share of ``big``'s rows is at least ``fraction``.

    A frequent-items sketch is kept per hash bucket of the key and merged per
    bucket, so no single task merges every task's sketch. At most
    ``1 / fraction`` keys qualify, and only those reach the driver.
    """
    most = math.ceil(1 / fraction)
    per_bucket = (big.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
                  .groupBy("_bucket")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.expr(f"approx_top_k(`{key}`, {most}, {max(10_000, 20 * most)})").alias("top")))
    items = (per_bucket.withColumn("total", F.sum("n").over(Window.partitionBy()))
             .select("total", F.explode("top").alias("item")))
    hot = items.where(F.col("item.item").isNotNull()
                      & (F.col("item.count") >= F.col("total") * fraction))
    return [row[0] for row in hot.select("item.item").collect()]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Shuffle join on ``key`` that spreads hot keys over ``salt_buckets`` tasks.

    Supported for inner, left, left semi and left anti joins, where each big
    row meets exactly one copy of its lookup rows. The salt is a hash of the
    whole row, so a retried task sends every row to the same place.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted join does not support how={how!r}")
    hot = hot_keys(big, key, hot_fraction)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
        .otherwise(F.lit(0)).cast("int"))
    salted_small = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def skew_split_enabled(big: DataFrame) -> bool:
    """True when adaptive execution will split skewed shuffle-join partitions."""
    conf = big.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true") == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true") == "true")


def lookup_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                strategy: str = "auto", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Join a large table to a lookup table on one key.

    ``strategy``:

    * ``auto`` / ``broadcast``: ship the lookup to every task when a bounded
      count shows it fits; otherwise fall back to ``shuffle``.
    * ``shuffle``: sort-merge join; oversized partitions of hot keys are split
      by adaptive execution. Without adaptive skew handling it salts instead.
    * ``salted``: always salt the hot keys explicitly.
    """
    if strategy in ("auto", "broadcast") and fits_broadcast(small, max_broadcast_rows,
                                                            max_broadcast_bytes):
        return big.join(F.broadcast(small), key, how)
    if strategy != "salted" and skew_split_enabled(big):
        return big.join(small.hint("merge"), key, how)
    return salted_join(big, small, key, how, salt_buckets, hot_fraction)
