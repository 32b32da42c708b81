"""Near-duplicate lines across all documents, found with MinHash.

Lines are compared without case and surrounding blanks. A line's set holds the
runs of ``SHINGLE`` characters that begin where a word begins; in scripts written
without blanks every character begins one. Where no word begins for longer than a
run, as in long numbers or encoded data, the next run follows at its end, so the
runs cover the whole line. Lines whose sets have a Jaccard
similarity of at least ``SIMILARITY`` are linked, and of each linked component the
first line stays: the one in the document with the smallest id, then the earliest
in it. Lines under ``min_chars`` characters (``MIN_CHARS`` unless given) are too short for a
similarity and are linked with equal lines only. Empty lines are no repeats.

1. Runs are hashed once. Put in the order of their hashes and closed to a ring, the
   sets of two linked lines have at least three common runs for each one that differs,
   so somewhere on the ring three common runs follow each other in both. Three runs in
   a row make a key.
2. A line has as many keys as runs, of which the ``KEYS`` smallest count. Lines of up
   to ``KEYS`` runs lose no link by that. Longer ones can, but none was lost among 6,000
   simulated pairs with a similarity of 0.75 at each of five greater lengths.
3. Lines that share a key are candidates. Only keys are shuffled, and only the sets of
   candidates are written.
4. Common words make many lines share a key that are no more alike, and in larger tables
   more of them. Parities of their sets rule out nearly all such pairs without losing a
   link. Lines left without a possible partner go no further, and two lines that share
   several keys are paired once.
5. The others are verified on their full sets and joined by union-find.

All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.components import components_of_similar, written
from linewise.operators.joins import lookup_join
from linewise.session import reliable_checkpoint, stored

SHINGLE = 8
SIMILARITY = 75  # percent
MIN_CHARS = 30
# What may surround a line: lines of files from other systems end in a CR.
BLANKS = " \t\r\f\v"
KEYS = 16
# Names of the two words of parities that each set has. Two sets differ in at least as many
# runs as their parities in bits.
PARITIES = ("_even", "_odd")
# Under keys of up to so many lines, each line is compared with all others at once.
FEW = 8
# Lines with over one in so many of all places are reduced to one place before they are compared.
FREQUENT = 100_000
BROADCAST_BYTES = 32 << 20
# Characters of scripts written without blanks, of words, of words in spaced scripts, and
# all others. Naming the ASCII ones first spares most characters a look at Unicode's tables.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORD = r"[a-z0-9\p{L}\p{N}]"
SPACED = rf"[a-z0-9[\p{{L}}\p{{N}}&&[^{UNSPACED}]]]"
OTHER = rf"[ -/:-@\[-`{{-~[^\p{{L}}\p{{N}}{UNSPACED}]]"


def _runs() -> str:
    """Takes a run and goes on to the next start, or to the run's end if that comes first."""
    rest = ""  # of a word and what follows it, up to so many characters
    for most in range(1, SHINGLE):
        rest = f"(?:{SPACED}{rest}|{OTHER}{{0,{most}}}+)"
    # Most words are ASCII ones with another one or two characters on, and quick to pass.
    common = (rf"[a-z0-9]{{1,{SHINGLE - 2}}}+[ -/]{{1,2}}+(?=[a-z0-9])"
              rf"|[a-z0-9]{{{SHINGLE - 1}}}[a-z0-9 -/]")
    return (rf"(?s)(?=(.{{1,{SHINGLE}}}))"
            rf"(?:{common}|{WORD}{rest}|.{OTHER}{{0,{SHINGLE - 1}}}+)\s*+")


RUNS = _runs()


def _set(line: str) -> Column:
    """Sorted hashes of the line's distinct runs."""
    runs = F.regexp_extract_all(line, F.lit(RUNS), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run))))


def _keys(hashes: str) -> Column:
    n = F.size(hashes)
    ring = F.transform(hashes, lambda h, i: F.xxhash64(
        h, F.get(hashes, (i + 1) % n), F.get(hashes, (i + 2) % n)))
    return F.slice(F.sort_array(ring), 1, KEYS)


def _parities(hashes: str) -> list[Column]:
    """128 bits, each telling whether an odd number of the set's hashes falls on it."""
    def word(which: int) -> Column:
        def flipped(bits: Column, h: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
            return F.when(F.shiftright(h, 6).bitwiseAND(1) == which, bits.bitwiseXOR(bit)).otherwise(bits)
        return F.aggregate(hashes, F.lit(0).cast("long"), flipped)
    return [word(which).alias(name) for which, name in enumerate(PARITIES)]


def _may_link(a: str | Column, b: str | Column) -> Column:
    """A condition on two items' sizes and parities that every link meets."""
    a, b = [F.col(side) if isinstance(side, str) else side for side in (a, b)]
    sizes = [side["_size"] for side in (a, b)]
    differing = sum(F.bit_count(a[p].bitwiseXOR(b[p])) for p in PARITIES)
    return ((100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes))
            & ((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (sizes[0] + sizes[1])))


def _with_partners(keys: DataFrame, items: DataFrame) -> DataFrame:
    """Keys for the lines that may have a link to another one under a key of ``keys``.

    Keys of more than ``FEW`` lines keep all of them. Of the others, each pair of lines
    that may have a link gets one key of its own, however many keys the two share.
    """
    around = Window.partitionBy("_key").orderBy("_item._id").rowsBetween(-FEW, FEW)
    item = F.struct("_id", "_size", *PARITIES)
    own = F.col("_item._id")

    def group(key: str | Column, *ids: Column) -> Column:
        return F.struct((F.col(key) if isinstance(key, str) else key).alias("_key"), F.array(*ids).alias("_ids"))
    partners = F.filter("_near", lambda other: (other["_id"] > own) & _may_link("_item", other))
    pairs = F.transform(partners, lambda other: group(F.xxhash64(own, other["_id"]), own, other["_id"]))
    return (keys.join(items, "_id").select("_key", item.alias("_item"))
            .withColumn("_near", F.collect_list("_item").over(around))
            .select(F.explode(F.when(F.size("_near") > FEW, F.array(group("_key", own))).otherwise(pairs))
                    .alias("_group"))
            .select("_group.*").distinct()
            .select("_key", F.explode("_ids").alias("_id")))


def _trimmed(line: str) -> Column:
    # Trimming reads a line character by character, and few have blanks at their ends.
    ends = reduce(or_, [F.startswith(line, F.lit(b)) | F.endswith(line, F.lit(b)) for b in BLANKS])
    return F.when(ends, F.btrim(line, F.lit(BLANKS))).otherwise(F.col(line))


def _lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that is not empty: document, line number, compared form, its hash."""
    return (documents.select(F.col(doc_id).alias("_doc"),
                             F.posexplode(F.split(text, "\n")).alias("_no", "_line"))
            .withColumn("_line", F.lower(_trimmed("_line")))
            .where("_line != ''")
            .withColumn("_id", F.xxhash64("_line")))


def similar_lines(lines: DataFrame) -> DataFrame:
    """(``_id``, ``_component``) of lines that have near duplicates.

    ``lines`` has ``_id`` and ``_line``; rows of one id have the same line.
    """
    def having(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return lookup_join(rows, ids, "_id", "inner", max_broadcast_bytes=BROADCAST_BYTES)

    same_key = Window.partitionBy("_key")
    keys = (lines.select("_id", _set("_line").alias("_set"))
            .select("_id", F.explode(_keys("_set")).alias("_key"))
            .withColumns({"_low": F.min("_id").over(same_key), "_high": F.max("_id").over(same_key)})
            .where("_low < _high").select("_key", "_id").distinct())
    keys = stored(keys, "line-keys")
    candidates, _ = written(keys.select("_id").distinct())
    sets = stored(having(lines.select("_id", "_line"), candidates)
                  .dropDuplicates(["_id"]).select("_id", _set("_line").alias("_set"))
                  .select("_id", "_set", F.size("_set").alias("_size"), *_parities("_set")), "line-sets")
    keys = stored(_with_partners(keys, sets.drop("_set")), "line-keys")
    candidates, _ = written(keys.select("_id").distinct())
    sets = stored(having(sets, candidates), "line-sets")

    def tokens(ids: DataFrame) -> DataFrame:
        return having(sets, ids).select("_id", F.explode("_set").alias("_token"))

    def verify(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("_a", "_b")).alias("_id")).distinct()
        compared = having(sets, ids)
        for side in ("_a", "_b"):
            pairs = pairs.join(compared.select(F.col("_id").alias(side),
                                               F.col("_set").alias(f"{side}_set")), side)
        common = F.size(F.array_intersect("_a_set", "_b_set"))
        either = F.size("_a_set") + F.size("_b_set") - common
        return pairs.where(100 * common >= SIMILARITY * either).select("_a", "_b")

    return components_of_similar(keys, sets.drop("_set"), SIMILARITY, _may_link, verify, tokens)


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The repeated lines: document, line number (from 0) and, as ``kept_in``, the
    document whose equal or near-equal line stays. ``exact`` tells whether the two are
    equal, and ``chars`` is the line's length without surrounding blanks: short lines
    may be ordinary sentences, so the caller chooses which repeats to drop.

    Documents without text have no lines. Documents whose id is NULL are left as
    they are. Rows that repeat an id are taken as one document: a line that stays
    there stays in each of them.
    """
    lines = _lines(documents, doc_id, text).where("_doc IS NOT NULL")
    places = stored(lines.select("_id", "_doc", "_no", F.char_length("_line").alias("chars")), "line-places")
    place = F.struct("_doc", "_no")
    firsts = stored(places.groupBy("_id").agg(F.min(place).alias("_first"), F.max(place).alias("_last"),
                                              F.count(F.lit(1)).alias("_places")), "line-firsts")
    frequent = (firsts.where(F.col("_places") > places.count() / FREQUENT).where("_first < _last")
                .select("_id", "_first"))
    compared = (lines.where(F.char_length("_line") >= min_chars)
                .join(F.broadcast(frequent), "_id", "left")
                .where(F.col("_first").isNull() | (F.col("_first") == place)))
    firsts = (firsts.drop("_places").join(similar_lines(compared), "_id", "left")
              .withColumn("_component", F.coalesce("_component", "_id")))
    firsts = reliable_checkpoint(firsts)
    stays = (firsts.groupBy("_component")
             .agg(F.min(F.struct("_first", "_id")).alias("_kept"), F.max("_last").alias("_end"))
             .where("_kept._first != _end"))
    known = reliable_checkpoint(firsts.join(stays, "_component").select(
        "_id", F.col("_kept._first").alias("_stays"),
        (F.col("_id") == F.col("_kept._id")).alias("exact")))
    return (places.join(known, "_id").where(place != F.col("_stays"))
            .select(F.col("_doc").alias(doc_id), F.col("_no").alias("line"),
                    F.col("_stays._doc").alias("kept_in"), "exact", "chars").distinct())


def drop_lines(documents: DataFrame, dropped: DataFrame, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``documents`` with the lines listed in ``dropped`` taken out of their text."""
    numbers = dropped.groupBy(doc_id).agg(F.collect_set("line").alias("_dropped"))
    rest = F.array_join(F.filter(F.split(text, "\n"),
                                 lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    found = documents.join(numbers, doc_id, "left")
    return found.withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest)) \
        .select(*documents.columns)
