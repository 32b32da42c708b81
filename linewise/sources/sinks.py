"""Text sinks and readers for tab-separated outputs.

Outputs are plain lines of tab-joined fields: no header, no quoting, no
escaping, and an empty field is written as nothing. Writers refuse to run
when the output folder exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linewise.functions.fields import join_tab
from linewise.operators.joins import lookup_join
from linewise.operators.windows import sequence_within_groups


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def as_tsv(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One ``value`` column of tab-joined fields."""
    return df.select(join_tab(*_cols(cols)).alias("value"))


def write_tsv(df: DataFrame, cols: Sequence[str | Column], path: str) -> None:
    """Write ``cols`` as tab-separated lines; fails if ``path`` exists.

    The row order of ``df`` is kept when it is sorted (part files follow the
    sort's range partitions).
    """
    as_tsv(df, cols).write.mode("errorifexists").text(path)


SLOT = "slot"


# Up to so many keys are dealt to files without sorting them on the cluster.
FEW_KEYS = 1000


def _dealt(keys: DataFrame, key: str, n: int) -> DataFrame:
    """Each distinct key with its slot: 0, 1, ..., n-1, 0, ... in the order of the keys."""
    keys = keys.select(key).distinct()
    few = keys.limit(FEW_KEYS + 1).collect()
    if len(few) <= FEW_KEYS:
        order = sorted((row[0] for row in few), key=lambda k: (k is not None, k))
        return keys.sparkSession.createDataFrame(
            [(k, i % n) for i, k in enumerate(order)],
            StructType([keys.schema[key], StructField(SLOT, IntegerType())]))
    numbered = sequence_within_groups(keys, [], [key])
    return numbered.select(key, F.pmod(F.col("seq") - 1, F.lit(n)).cast("int").alias(SLOT))


def write_clustered(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                    n: int, path: str, keys: DataFrame | None = None) -> None:
    """Write so that all rows of a key sit in one of ``n`` files, each sorted
    by ``key`` then ``order``; fails if ``path`` exists.

    The keys, in order, are dealt slots 0, 1, ..., n-1, 0, ... and the file for
    slot ``p`` is written under ``slot=p/``: rows are hash-clustered on the slot,
    so one task writes each slot as one file. ``keys`` is a cheaper table with the keys
    of ``df``, if one is at hand; without it, ``df`` is computed a second time to find
    them. There are ``n`` files when at least ``n`` keys have rows, unless ``keys`` also
    holds some that have none.
    """
    slots = _dealt(df if keys is None else keys, key, n)
    placed = (lookup_join(df, slots, key, "inner").repartition(n, SLOT)
              .sortWithinPartitions(SLOT, key, *order))
    (placed.select(SLOT, join_tab(*_cols(cols)).alias("value"))
     .write.mode("errorifexists").partitionBy(SLOT).text(path))


def read_clustered(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read output of :func:`write_clustered` with ``part``, the file's slot."""
    df = read_text_output(spark, path)
    parts = F.split(F.col("value"), "\t", -1)
    return df.select(F.col(SLOT).cast("int").alias("part"),
                     *[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def read_text_output(spark: SparkSession, path: str) -> DataFrame:
    """Lines (column ``value``) of text written by these sinks: LF ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def read_tsv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read tab-separated lines, field i into ``names[i]`` (cut at every tab)."""
    parts = F.split(F.col("value"), "\t", -1)
    return read_text_output(spark, path).select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(names)])
