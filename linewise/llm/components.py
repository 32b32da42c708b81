"""Distributed union-find: connected components of a table of links.

Links are rewritten in alternating steps until every item points at the smallest
id of its component. A large step connects each item's larger neighbours to the
smallest item in its neighbourhood; a small step does so for its smaller
neighbours and the item itself. Long chains halve with every round, so the number
of rounds grows with the logarithm of the longest one. Each round is written to
the shared checkpoint folder. An item with very many links is no bottleneck: its
smallest neighbour comes from an aggregate combined in each task.

Tables of links are small beside the documents and pass through many shuffles. They
are kept in as few partitions as their rows need, since every task of a shuffle
writes files of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linewise.session import reliable_checkpoint

ROWS_PER_TASK = 1 << 20
# Items drawn under each key for comparison with the others, by round; the last takes all.
DRAWS = (4, 64, (1 << 63) - 1)


def written(rows: DataFrame, **facts: Column) -> tuple[DataFrame, dict]:
    """``rows``, checkpointed in as few partitions as they need, and facts about
    them (aggregates; ``rows`` is their number) gathered while they are written."""
    seen = Observation()
    out = reliable_checkpoint(rows.observe(
        seen, F.count(F.lit(1)).alias("rows"), *[f.alias(name) for name, f in facts.items()]))
    return out.coalesce(_tasks(seen.get["rows"])), seen.get


def _tasks(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_TASK))


def _to_smallest(links: DataFrame, tasks: int) -> DataFrame:
    smallest = links.groupBy("_a").agg(F.min("_b").alias("_m"))
    return links.join(smallest, "_a").withColumn("_m", F.least("_a", "_m")).coalesce(tasks)


def _large_step(links: DataFrame, tasks: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
    return (_to_smallest(both, tasks).where("_b > _a")
            .select(F.col("_b").alias("_a"), F.col("_m").alias("_b")).distinct().coalesce(tasks))


def _small_step(links: DataFrame, tasks: int) -> DataFrame:
    near = _to_smallest(links, tasks)
    moved = near.where("_b != _m").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
    return (moved.unionByName(near.select("_a", F.col("_m").alias("_b"))).distinct()
            .coalesce(tasks))


def connected_components(links: DataFrame) -> DataFrame:
    """(``_id``, ``_component``) for every linked item but each component's smallest.

    ``links`` has columns ``_a`` and ``_b``; direction and repeats do not matter.
    """
    links, now = written(
        links.select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b"))
        .where("_a != _b").distinct())
    before = None
    while now["rows"] and now != before:
        before, tasks = now, _tasks(now["rows"])
        links, now = written(_small_step(_large_step(links, tasks), tasks),
                             content=F.bit_xor(F.xxhash64("_a", "_b")))
    return links.select(F.col("_a").alias("_id"), F.col("_b").alias("_component"))


def _pairs(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("_a"), F.least(a, b).alias("_b")]


def _plausible(pairs: DataFrame, items: DataFrame,
               condition: Callable[[str, str], Column]) -> DataFrame:
    """The pairs whose two items meet ``condition``."""
    for side in ("_a", "_b"):
        own = items.select(F.col("_id").alias(side), F.struct("*").alias(f"{side}_item"))
        pairs = pairs.join(own, side)
    return pairs.where(condition("_a_item", "_b_item")).select("_a", "_b")


def _mixed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``shared`` under keys whose items are in several components."""
    grouped, _ = written(
        shared.select("_key", "_id").join(found, "_id", "left")
        .withColumn("_component", F.coalesce("_component", "_id")))
    return written(grouped.join(_keys_across(grouped), "_key"))[0]


def _keys_across(grouped: DataFrame) -> DataFrame:
    return (grouped.groupBy("_key")
            .agg(F.min("_component").alias("_low"), F.max("_component").alias("_high"))
            .where("_low < _high").select("_key"))


def _with_best_connected(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``keys`` that share their key, and the pairs of each item with the
    best-connected one under each of its keys: the one whose keys have the most members."""
    sizes = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    shared, _ = written(keys.join(sizes, "_key"))
    reach = shared.groupBy("_id").agg(F.sum("_members").alias("_reach"))
    best = (shared.join(reach, "_id").groupBy("_key")
            .agg(F.max_by("_id", F.struct("_reach", "_id")).alias("_best")))
    return shared, (
        shared.join(best, "_key").where("_id != _best").select(*_pairs("_id", "_best")).distinct())


def _shared_tokens(rest: DataFrame, tokens: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per item the size of its set (``_n``), and how many of its tokens some item of
    another component has too (``_s``)."""
    members, _ = written(rest.select("_id", "_component").distinct())
    owned, _ = written(tokens(members.select("_id")).join(members, "_id"))
    across = (owned.groupBy("_token")
              .agg(F.min("_component").alias("_low"), F.max("_component").alias("_high"))
              .where("_low < _high").select("_token", F.lit(1).alias("_across")))
    return (owned.join(across, "_token", "left").groupBy("_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.count("_across").alias("_s")))


def components_of_similar(keys: DataFrame, items: DataFrame, similarity: int,
                          plausible: Callable[[str, str], Column],
                          verify: Callable[[DataFrame], DataFrame],
                          tokens: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of sets that share a key and have a Jaccard similarity of at
    least ``similarity`` percent.

    ``keys`` has (``_key``, ``_id``), ``items`` has one row per ``_id``.
    ``plausible(a, b)`` is a cheap condition on two item structs that true links
    meet, ``verify(pairs)`` keeps the true links among rows of (``_a``, ``_b``), and
    ``tokens(ids)`` lists the distinct (``_id``, ``_token``) of some items.

    Comparing all items that share a key would take the square of their number, so
    pairs are left out whose result cannot change a component:

    1. Each item is compared with the best-connected one under each of its keys. In a
       group of copies that is the text they were made from or one close to it, which
       most of them have a link to even where they have none to each other.
    2. Under keys that still hold several components, items that cannot have a link
       to another one are left out: two sets have at most the tokens in common that
       occur in another component at all, and that bounds their similarity to sets of
       at least the least size under the key.
    3. The others are compared with a few items of other components drawn at random
       under each key, then with more, and last with all. Each round leaves fewer
       components, so groups of near copies in which not every pair is a link are
       gathered long before the last one.
    """
    shared, closest = _with_best_connected(keys)
    tested, _ = written(closest)
    links, _ = written(verify(_plausible(tested, items, plausible)))
    found = connected_components(links)
    rest = _mixed(shared.where("_members > 2"), found)  # of two items, the only pair is tested
    bounds, _ = written(
        _shared_tokens(rest, tokens).where(100 * F.col("_s") >= similarity * F.col("_n")))
    rest = rest.join(bounds, "_id")
    least = rest.groupBy("_key").agg(F.min("_n").alias("_least"))
    rest = rest.join(least, "_key").where(
        (100 + similarity) * F.col("_s") >= similarity * (F.col("_n") + F.col("_least")))
    items, _ = written(items.join(bounds, "_id"))

    common = F.least("_a_item._s", "_b_item._s")
    possible = (((100 + similarity) * common
                 >= similarity * (F.col("_a_item._n") + F.col("_b_item._n")))
                & plausible("_a_item", "_b_item"))
    for most in DRAWS:
        rest = _mixed(rest.select("_key", "_id"), found)
        full = rest.join(items, "_id").select("_key", "_component",
                                              F.struct(*items.columns).alias("_item"))
        sizes = rest.groupBy("_key").agg(F.count(F.lit(1)).alias("_members"))
        # On average ``most`` members of each key are drawn, or all of a smaller one.
        drawn = (full.join(sizes, "_key")
                 .where(F.pmod(F.xxhash64("_item._id", F.lit(most)), "_members") < most))
        left, right = [rows.select("_key", F.col("_component").alias(f"{side}_component"),
                                   F.col("_item").alias(f"{side}_item"))
                       for rows, side in ((full, "_a"), (drawn, "_b"))]
        pairs = (left.join(right, "_key")
                 .where((F.col("_a_component") != F.col("_b_component")) & possible)
                 .select(*_pairs("_a_item._id", "_b_item._id")).distinct()
                 .join(tested, ["_a", "_b"], "left_anti"))
        pairs, _ = written(pairs)
        more, joined = written(verify(pairs))
        tested = tested.unionByName(pairs)
        if joined["rows"]:
            links = links.unionByName(more)
            found = connected_components(links)
    return found
