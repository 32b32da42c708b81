"""Exact duplicates, with very frequent texts resolved without a shuffle.

Texts are compared by the SHA-256 of their normalised form, in which every run
of ASCII white space is one space. A text copied into a large share of all rows
would overload the task that its digest is shuffled to, so frequent digests are
split off first:

1. Every task keeps a Misra-Gries summary of its digests. Summed up, the
   summaries name every digest that holds at least ``HEAVY_SHARE`` of the rows.
2. An aggregate, combined in each task, gives those candidates' exact counts
   and the row that stays. At most about ``1 / HEAVY_SHARE`` candidates exist
   at any input size, so this table is broadcast and joined where the rows are.
3. All other digests are grouped and joined through ordinary shuffles, where
   no key can exceed that share.

A NULL text counts as empty. A row whose id is NULL stays only when no copy has
an id. Of repeated rows (same id, same text) exactly one stays.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A digest with at least this share of all rows is handled as frequent.
HEAVY_SHARE = 1 / 1000
# Counters in each task's summary; counts are low by at most 1/COUNTERS of the rows.
COUNTERS = 4000
# The table of duplicated texts joins by broadcast up to this size, else by shuffle.
BROADCAST_BYTES = 32 << 20


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(spaced, 256))


def _summarise(batches):
    """Misra-Gries summary of one task's digests."""
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch["_digest"].value_counts().to_dict())
        if len(counts) > COUNTERS:
            cut = sorted(counts.values(), reverse=True)[COUNTERS]
            counts = Counter({k: n - cut for k, n in counts.items() if n > cut})
    yield pd.DataFrame({"_digest": list(counts), "_n": list(counts.values())})


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may hold ``HEAVY_SHARE`` of the rows; none that does is missing."""
    rows = digests.count()
    least = rows * (HEAVY_SHARE - 1 / COUNTERS)
    return (digests.select("_digest").mapInPandas(_summarise, "_digest binary, _n long")
            .groupBy("_digest").agg(F.sum("_n").alias("_n"))
            .where(F.col("_n") >= F.lit(max(least, 2.0))).select("_digest"))


def _winners(digests: DataFrame) -> DataFrame:
    # Structs compare field by field: rows with an id first, then by id and row.
    order = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_row")
    return (digests.groupBy("_digest")
            .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("group_size"))
            .select("_digest", F.col("_first._id").alias("keep_id"),
                    F.col("_first._row").alias("_keep_row"), "group_size"))


def _digests(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, digest, row number) of every document, written once."""
    return reliable_checkpoint(documents.select(
        F.col(doc_id).alias("_id"), text_digest(text).alias("_digest"),
        F.monotonically_increasing_id().alias("_row")))


def _groups(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The row that stays for frequent digests, and for all others."""
    candidates = frequent_digests(digests)
    heavy = reliable_checkpoint(
        _winners(digests.join(F.broadcast(candidates), "_digest", "left_semi")))
    rest = digests.join(F.broadcast(heavy.select("_digest")), "_digest", "left_anti")
    return heavy, rest


def mark_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the id of the copy that stays, the number
    of equal texts, whether this row stays, and the normalised text's SHA-256."""
    digests = _digests(documents, doc_id, text)
    heavy, rest = _groups(digests)
    marked = (digests.join(F.broadcast(heavy), "_digest")
              .unionByName(rest.join(_winners(rest), "_digest")))
    return marked.select(F.col("_id").alias(doc_id), "keep_id", "group_size",
                         (F.col("_row") == F.col("_keep_row")).alias("kept"),
                         F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with their columns unchanged.

    Only digests that occur more than once are looked up. Repeated rows agree in
    id and text, so they are told apart by a final aggregate over those alone, which keeps
    the smallest row.
    """
    digests = _digests(documents, doc_id, text)
    heavy, rest = _groups(digests)
    copied = reliable_checkpoint(
        heavy.unionByName(_winners(rest)).where("group_size > 1")
        .select("_digest", F.col("keep_id").alias("_keep_id")))
    rows_at_winner = (digests.join(copied, "_digest")
                      .where(F.col("_id").eqNullSafe(F.col("_keep_id")))
                      .groupBy("_digest").agg((F.count(F.lit(1)) > 1).alias("_repeated")))
    copied = reliable_checkpoint(copied.join(rows_at_winner, "_digest"))
    # The documents' own columns travel in one struct, whatever their names are.
    rows = documents.select(F.struct("*").alias("_document"), text_digest(text).alias("_digest"))
    found = lookup_join(rows, copied, "_digest", max_broadcast_bytes=BROADCAST_BYTES)
    stays = F.col("_repeated").isNull() | F.col("_document")[doc_id].eqNullSafe(F.col("_keep_id"))
    once = found.where(stays & ~F.coalesce("_repeated", F.lit(False))).select("_document.*")
    repeated = (found.where(stays & F.col("_repeated")).groupBy("_digest")
                .agg(F.min_by("_document", F.to_json("_document")).alias("_document"))
                .select("_document.*"))
    return once.unionByName(repeated)
