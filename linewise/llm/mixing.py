"""Mixing sources to target weights with a multivariate-hypergeometric tree.

Every source gets a target number of words. Its documents are put in a random
order, which depends on their ids alone, and cut into blocks. A source takes its
blocks as often as the target asks for: whole passes over all of them, then the
beginning of one more pass, cut between two documents. The number of blocks so
taken is the source's quota.

The quotas are dealt out to output shards by a splitting tree. A node covers a
range of shards and holds a number of blocks of each source; its left half gets
as many of each source as a draw without replacement from the node's blocks
would give, which is a multivariate hypergeometric draw. The leaves add up to the
quotas exactly, no block is drawn twice, and each shard's blocks are shuffled
together by sorting its rows by a hash.

Nothing depends on the number of tasks or on arrival order, so reruns agree.
Tables used for planning have one row per source, per block or per histogram bin.
Documents meet them where they are while these tables are small enough to broadcast,
so a source that holds most of the documents is never gathered in one task.
A group of the tree's first level has one row per source; later levels have fewer.

A NULL source is a source of its own. Documents of size 0 (NULL or empty texts)
take no words. Rows that repeat an id share their place in the order, and with it
how often they are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint

MAX_PASSES = 3
BLOCK_DOCUMENTS = 64
SHARD_WORDS = 50_000_000
SEED = 7
BROADCAST_BYTES = 32 << 20
# Each level of the tree splits a range of shards into up to so many.
FANOUT = 64
# Bits of the random order resolved by each histogram pass.
BIN_BITS = 12
ORDER_BITS = 48


def _place(doc_id: str) -> Column:
    """Position in the source's random order: ``ORDER_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(SEED)), 64 - ORDER_BITS)


def _key(source: str) -> Column:
    """A text that stands for the source, also for a NULL one."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; ``sources`` has one row for each."""
    return lookup_join(rows, sources, "source", "inner", max_broadcast_bytes=BROADCAST_BYTES)


def share_targets(sources: DataFrame, most: int = MAX_PASSES) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target`` each.

    Targets share the sum of all sizes by weight. None exceeds ``most`` times its
    source's size; what a source cannot take is shared again among the others by
    weight, until no target is above its limit.
    """
    limit = F.col("source_size") * most
    level = 0.0
    while True:
        # At this level (words per unit of weight) some sources are at their limit.
        full = limit <= F.col("weight") * level
        row = sources.agg(F.sum("source_size").alias("all"),
                          F.sum(F.when(full, limit)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        above = (row["all"] - (row["full"] or 0)) / row["open"]
        if above <= level:
            break
        level = above
    return sources.withColumn(
        "target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))


def _last_pass(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last, partial pass ends.

    Returns ``source``, ``_cut`` (documents placed below it are in the pass) and
    ``_extra`` (the place of one more document whose size fills the rest best).
    The cut is narrowed down by sums over ever finer bins of the order, so no task
    sees more than ``2 ** BIN_BITS`` bins of a source.
    """
    state = sources.select("source", F.try_mod("target", F.col("source_size").cast("double"))
                           .alias("_rest"), F.lit(0).cast("long").alias("_bin"))
    state = reliable_checkpoint(state.where("_rest > 0"))
    for level in range(ORDER_BITS // BIN_BITS):
        fine = F.shiftright("_place", ORDER_BITS - BIN_BITS * (level + 1))
        bins = (_with_source(placed.withColumn("_fine", fine), state)
                .where(F.shiftright("_fine", BIN_BITS) == F.col("_bin"))
                .groupBy("source", "_rest", "_fine").agg(F.sum("size").alias("_words")))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_fine"))
        state = reliable_checkpoint(
            bins.withColumn("_upto", upto).where("_upto > _rest")
            .groupBy("source").agg(F.min(F.struct("_fine", "_upto", "_words", "_rest")).alias("_b"))
            .select("source", F.col("_b._fine").alias("_bin"),
                    (F.col("_b._rest") - F.col("_b._upto") + F.col("_b._words")).alias("_rest")))
    ends = state.withColumnRenamed("_bin", "_cut")
    # Of the documents left out, the one that brings the sum closest to the target.
    off = F.abs(F.col("_rest") - F.col("size"))
    extra = (_with_source(placed, ends).where((F.col("_place") >= F.col("_cut")) & (off < F.col("_rest")))
             .groupBy("source").agg(F.min(F.struct(off, "_place")).alias("_e"))
             .select("source", F.col("_e._place").alias("_extra")))
    return ends.join(extra, "source", "left").drop("_rest")


def _split(quotas: np.ndarray, low: int, high: int, parts: int, draw):
    """Deal ``quotas`` to the ranges that [low, high) is cut into, by halving."""
    if parts == 1 or high - low == 1:
        yield low, high, quotas
        return
    middle = low + (high - low) // 2
    total = int(quotas.sum())
    left = draw.multivariate_hypergeometric(
        quotas, total * (middle - low) // (high - low), method="marginals")
    yield from _split(left, low, middle, parts // 2, draw)
    yield from _split(quotas - left, middle, high, parts // 2, draw)


def _split_node(node: pd.DataFrame) -> pd.DataFrame:
    node = node.sort_values("_rank").reset_index(drop=True)
    low, high = int(node["_low"][0]), int(node["_high"][0])
    first = node["_first"].to_numpy(np.int64).copy()
    out = []
    for a, b, part in _split(node["_blocks"].to_numpy(np.int64), low, high, FANOUT,
                             np.random.default_rng([SEED, low, high])):
        rows = node.assign(_low=a, _high=b, _first=first, _blocks=part)
        out.append(rows[part > 0])
        first = first + part
    return pd.concat(out)


def deal_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """Split each source's quota among ``shards``.

    ``quotas`` has ``source``, ``_rank`` (a number of its own) and ``_blocks``. The
    result has, per source and shard, the ``_first`` of its ``_blocks`` draws.
    """
    nodes = quotas.select("source", "_rank", "_blocks", F.lit(0).cast("long").alias("_first"),
                          F.lit(0).cast("long").alias("_low"),
                          F.lit(shards).cast("long").alias("_high")).where("_blocks > 0")
    width = shards
    while width > 1:
        nodes = reliable_checkpoint(
            nodes.groupBy("_low", "_high").applyInPandas(_split_node, nodes.schema))
        width = -(-width // FANOUT)
    return nodes.select("source", F.col("_low").alias("shard"), "_first", "_blocks")


def plan_mix(documents: DataFrame, weights: DataFrame, size: str = "size",
             doc_id: str = "doc_id", source: str = "source",
             shard_words: int = SHARD_WORDS) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``shards``: the output
    shard of every time that the document is taken, at most ``MAX_PASSES``.

    ``weights`` has one row per source: ``source``, ``weight`` (above 0). Documents
    of sources without a weight are not taken.
    """
    placed = reliable_checkpoint(documents.select(
        _key(source).alias("source"), F.col(size).cast("long").alias("size"),
        _place(doc_id).alias("_place")))
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("_documents"))
    totals = reliable_checkpoint(
        totals.join(weights.select(_key("source").alias("source"), "weight"), "source"))
    sources = reliable_checkpoint(share_targets(totals).withColumns({
        "_per_pass": F.ceil(F.col("_documents") / BLOCK_DOCUMENTS),
        "_passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0)}))

    def block(place: str) -> Column:
        return F.floor(F.col(place) * F.col("_per_pass") / F.lit(float(1 << ORDER_BITS)))

    sources = reliable_checkpoint(
        sources.join(_last_pass(placed, sources), "source", "left")
        .withColumn("_blocks", (F.col("_passes") * F.col("_per_pass")
                                + F.coalesce(block("_cut") + 1, F.lit(0))).cast("long")))
    words = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(words / shard_words))
    dealt = deal_blocks(sources.select("source", F.xxhash64("source").alias("_rank"), "_blocks"),
                        shards)
    # One row per block and source, with the shard of each pass that takes it.
    draws = (dealt.withColumn("_draw", F.explode(F.expr("sequence(_first, _first + _blocks - 1)")))
             .transform(_with_source, sources.select("source", "_per_pass"))
             .groupBy(F.concat_ws("/", F.col("_draw") % F.col("_per_pass"), "source").alias("_block"))
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 F.floor(F.col("_draw") / F.col("_per_pass")), "shard"))).alias("_shard_of")))

    # Both tables are broadcast while they are small, so documents stay where they are.
    known = sources.select(F.col("source").alias("_key"), "source_size", "target", "_per_pass",
                           "_passes", "_cut", "_extra")
    found = documents.drop("source_size", "target", "shards").withColumns(
        {"_key": _key(source), "_place": _place(doc_id)})
    found = lookup_join(found, known, "_key", max_broadcast_bytes=BROADCAST_BYTES)
    found = lookup_join(found.withColumn("_block", F.concat_ws("/", block("_place"), "_key")),
                        reliable_checkpoint(draws), "_block", max_broadcast_bytes=BROADCAST_BYTES)
    in_last = F.coalesce((F.col("_place") < F.col("_cut")) | (F.col("_place") == F.col("_extra")),
                         F.lit(False))
    # The extra document's block may not be drawn; its source then picks the shard.
    taken = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES)), lambda p: F.when(
        (p < F.col("_passes")) | ((p == F.col("_passes")) & in_last),
        F.coalesce(F.col("_shard_of")[p.cast("long")],
                   F.pmod(F.xxhash64("_key"), F.lit(shards))))), lambda s: s.isNotNull())
    return found.withColumn("shards", taken).select(
        *[c for c in documents.columns if c not in ("source_size", "target", "shards")],
        "source_size", "target", "shards")


def mixture(plan: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mixture itself: a row per document and time it is taken, each shard in
    one partition and shuffled within it, with the ``shard`` it belongs to."""
    taken = plan.select("*", F.posexplode("shards").alias("_copy", "shard"))
    return (taken.repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(doc_id, "_copy", "shard"))
            .drop("shards", "_copy"))
