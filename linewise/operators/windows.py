"""Ordered operations within groups that stay parallel on hot groups.

A plain ``Window.partitionBy(group)`` sends each group to one task, so a
group holding a third of the rows would run in one task. These operators
split such groups:

* :func:`sequence_within_groups` numbers rows with a range sort that cuts a
  large group across tasks, then adds each task's offset from a small table
  of per-task counts.
* :func:`previous_in_group` joins each row to its predecessor by sequence
  number, keyed on (group, number).
* :func:`first_in_group` finds each group's first row with an aggregate
  (partially computed in every task) and joins it back.
* :func:`prior_max_in_file` computes "greatest earlier value in the same
  file" per fixed-size byte chunk and carries chunk maxima forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint


def sequence_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                           seq_alias: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` (which must be unique).

    Rows are range-partitioned on (group, order) and sorted inside each task,
    where consecutive row ids give local positions. A table with one row per
    (group, task) holds the counts; a running sum over it gives each task's
    offset within the group. The numbered rows are checkpointed to the shared
    checkpoint folder so both uses read the same ids.
    """
    group, order = list(group), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *group, *order)
              .sortWithinPartitions(*group, *order)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    runs = ranged.groupBy(*group, "_task").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    runs = runs.select(*[F.col(g).alias("_g_" + g) for g in group],
                       F.col("_task").alias("_g_task"), "_first", "_offset")
    # Null-safe keys: rows whose group is NULL form a group of their own.
    on = [ranged[g].eqNullSafe(runs["_g_" + g]) for g in group]
    on.append(ranged["_task"] == runs["_g_task"])
    return (ranged.join(runs, on)
            .withColumn(seq_alias, (F.col("_row") - F.col("_first") + F.col("_offset") + 1)
                        .cast("bigint"))
            .drop("_task", "_row", "_first", "_offset", "_g_task", *["_g_" + g for g in group]))


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the values of the previous row of the same group (in ``order``,
    which must be unique); NULL for a group's first row.

    Rows are numbered with :func:`sequence_within_groups`, then each row is
    joined to the row numbered one lower in its group. The join is keyed on
    (group, number), so even a hot group is spread over all tasks.
    """
    numbered = sequence_within_groups(df, group, order, seq_alias="_seq")
    return neighbour_in_group(numbered, group, values, -1, prefix, "_seq").drop("_seq")


def neighbour_in_group(numbered: DataFrame, group: Sequence[str], values: Sequence[str],
                       distance: int, prefix: str, seq: str = "seq") -> DataFrame:
    """Attach the values of the row ``distance`` places on (negative: back) in the
    same group of rows numbered by :func:`sequence_within_groups`."""
    other = numbered.select(*[F.col(g).alias("_p_" + g) for g in group],
                            (F.col(seq) - distance).alias("_p_seq"),
                            *[F.col(v).alias(prefix + v) for v in values])
    on = [numbered[g].eqNullSafe(other["_p_" + g]) for g in group]
    on.append(numbered[seq] == other["_p_seq"])
    return numbered.join(other, on, "left").drop("_p_seq", *["_p_" + g for g in group])


def first_in_group(df: DataFrame, group: str, order: Sequence[str],
                   values: Sequence[str], prefix: str = "first_") -> DataFrame:
    """Attach the values of each group's first row (in ``order``) to every row.

    Adds ``prefix + v`` for each value and ``_is_first``. The first rows come
    from a ``min_by`` aggregate, one row per group, joined back through a
    lookup join that broadcasts it when small and splits hot groups otherwise.
    Rows whose group is NULL are left out.
    """
    key = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(group).agg(
        F.min_by(F.struct(*[F.col(c) for c in {*order, *values}]), key).alias("_f"))
    firsts = firsts.select(group, *[F.col("_f")[c].alias("_first_" + c) for c in order],
                           *[F.col("_f")[v].alias(prefix + v) for v in values])
    joined = lookup_join(df, firsts, group, how="inner")
    is_first = F.lit(True)
    for c in order:
        is_first = is_first & F.col(c).eqNullSafe(F.col("_first_" + c))
    return joined.withColumn("_is_first", is_first).drop(*["_first_" + c for c in order])


def prior_max_in_file(df: DataFrame, value: str, alias: str = "seen_max",
                      chunk_bytes: int = 1 << 26) -> DataFrame:
    """Greatest ``value`` on earlier lines of the same file (NULL if none).

    Lines are grouped into chunks of ``chunk_bytes`` by byte offset. One
    shuffle by (file, chunk) feeds a running window for the earlier maximum
    inside the chunk and the chunk's own maximum; a window over the small
    table of chunk maxima then gives the maximum of all earlier chunks, which
    is joined back on the same partitioning. Rows whose ``value`` is NULL
    take part only as readers. The input is checkpointed first, so whatever
    produced it (a parse of raw lines) runs once for both branches.
    """
    chunked = reliable_checkpoint(
        df.withColumn("_chunk", F.floor(F.col("byte_offset") / F.lit(chunk_bytes))))
    in_chunk = Window.partitionBy("file_name", "_chunk")
    local = (chunked
             .withColumn("_local", F.max(value).over(
                 in_chunk.orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_cmax", F.max(value).over(in_chunk)))
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_prior = (local.groupBy("file_name", "_chunk").agg(F.max("_cmax").alias("_cmax"))
                   .select("file_name", "_chunk",
                           F.max("_cmax").over(earlier).alias("_cprior")))
    return (local.join(chunk_prior, ["file_name", "_chunk"], "left")
            .withColumn(alias, F.greatest("_local", "_cprior"))
            .drop("_chunk", "_local", "_cmax", "_cprior"))
