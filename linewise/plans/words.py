"""Word counting over corpus lines.

Tokens are exploded once per line and counted with a hash aggregate whose
partial step runs in every task, so the few very frequent words are reduced
to one row per task before the shuffle. Counters that need no grouping
(token classes, totals) are summed per line without exploding at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.text import (count_plain_tokens, count_tokens, has_special_char,
                                     lower_tokens)
from linewise.operators.ranking import sort_by_count, top_k_per_group, top_k_rows

TOP_WORDS = 100
TOP_COUNTS_PER_FILE = 30
# Heavy hitters: tokens making up at least this share of all tokens are kept.
HEAVY_HITTER_SHARE = 0.005


def explode_tokens(corpus_lines: DataFrame) -> DataFrame:
    """One row per token: file_name, byte_offset, 0-based pos, lower-cased word."""
    return corpus_lines.select(
        "file_name", "byte_offset",
        F.posexplode(lower_tokens(F.col("line"))).alias("pos", "word"))


def words(corpus_lines: DataFrame) -> DataFrame:
    """One row per token occurrence, only the word."""
    return corpus_lines.select(F.explode(lower_tokens(F.col("line"))).alias("word"))


def word_counts(corpus_lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token."""
    return words(corpus_lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _class_counts(corpus_lines: DataFrame, *keep: str) -> DataFrame:
    """Per line: special (``s``) and plain (``p``) token counts, no arrays built."""
    total = count_tokens(F.col("line"))
    plain = count_plain_tokens(F.col("line"))
    return corpus_lines.select(*keep, (total - plain).alias("s"), plain.alias("p"))


def token_class_counts(corpus_lines: DataFrame) -> DataFrame:
    """One row: token occurrences with and without a special character."""
    per_line = _class_counts(corpus_lines)
    return per_line.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint")
                        .alias("with_special_character"),
                        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint")
                        .alias("without_special_character"))


def token_class_counts_by_file(corpus_lines: DataFrame) -> DataFrame:
    """Per file with tokens: occurrences with and without a special character."""
    per_line = _class_counts(corpus_lines, "file_name")
    return (per_line.groupBy("file_name")
            .agg(F.sum("s").cast("bigint").alias("with_special_character"),
                 F.sum("p").cast("bigint").alias("without_special_character"))
            .where((F.col("with_special_character") + F.col("without_special_character")) > 0))


def word_count_by_file(corpus_lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token per file."""
    return (corpus_lines.select("file_name",
                                F.explode(lower_tokens(F.col("line"))).alias("word"))
            .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(corpus_lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in byte order."""
    return (top_k_rows(word_counts(corpus_lines),
                       [F.col("count").desc(), F.col("word").asc()], k)
            .select("rank", "word", "count"))


def top_counts_per_file(corpus_lines: DataFrame, k: int = TOP_COUNTS_PER_FILE) -> DataFrame:
    """Per file, the ``k`` greatest distinct word counts, each with its greatest word."""
    return (top_k_per_group(word_count_by_file(corpus_lines), ["file_name"], "count",
                            "word", "word", k)
            .select("file_name", "rank", "count", "word"))


def word_document_frequency(corpus_lines: DataFrame) -> DataFrame:
    """Per token: number of files containing it and its total count.

    Counted per (file, word) first, so the file count needs no distinct step.
    """
    return (word_count_by_file(corpus_lines).groupBy("word")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("count").alias("count")))


def vocabulary_size(corpus_lines: DataFrame) -> DataFrame:
    """One row: lines, blank lines, token occurrences and distinct tokens.

    Line totals come from one row per line and the distinct count from one
    row per distinct word; both feed a single aggregate through a union.
    """
    n = count_tokens(F.col("line"))
    per_line = corpus_lines.select(
        F.lit(1).alias("lines"), F.when(n == 0, 1).otherwise(0).alias("blank_lines"),
        n.cast("bigint").alias("tokens"), F.lit(0).alias("distinct_words"))
    per_word = words(corpus_lines).select("word").distinct().select(
        F.lit(0).alias("lines"), F.lit(0).alias("blank_lines"),
        F.lit(0).cast("bigint").alias("tokens"), F.lit(1).alias("distinct_words"))
    both = per_line.unionByName(per_word)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("lines", "blank_lines", "tokens", "distinct_words")])


# Sketches are built per hash bucket of the word. Buckets hold disjoint sets
# of words, so per-bucket results combine exactly (distinct counts add up,
# heavy items are unioned), and the merge of partial sketches is spread over
# as many tasks as there are buckets instead of landing in one.
SKETCH_BUCKETS = 256


def _bucketed(word_rows: DataFrame, buckets: int) -> DataFrame:
    return word_rows.withColumn("_bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))


def approx_vocabulary_size(corpus_lines: DataFrame, rsd: float = 0.01,
                           buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """One row: exact token occurrences and a HyperLogLog++ distinct estimate.

    The estimate is the sum of per-bucket estimates; each has relative error
    about ``rsd``, so the sum does too.
    """
    per_bucket = (_bucketed(words(corpus_lines), buckets).groupBy("_bucket")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.approx_count_distinct("word", rsd).alias("d")))
    return per_bucket.agg(F.sum("n").cast("bigint").alias("tokens"),
                          F.sum("d").cast("double").alias("distinct_estimate"))


def approx_heavy_hitter_words(corpus_lines: DataFrame, share: float = HEAVY_HITTER_SHARE,
                              tracked: int = 4096, buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with estimated counts.

    A frequent-items sketch of fixed size (``tracked``) is kept per word bucket
    in every task and merged per bucket. A token's estimate is off by at most
    a small fraction of its bucket's tokens, well under a quarter of
    ``share`` of all tokens, so keeping estimates of at least three quarters
    of the share admits every true heavy hitter and no token below half of it.
    """
    k = int(2 / share)
    per_bucket = (_bucketed(words(corpus_lines), buckets).groupBy("_bucket")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")))
    total = F.sum("n").over(Window.partitionBy())
    items = (per_bucket.withColumn("total", total)
             .select("total", F.explode("top").alias("item")))
    return (items.where(F.col("item.count") >= F.col("total") * (0.75 * share))
            .select(F.col("item.item").alias("word"),
                    F.col("item.count").cast("double").alias("count_estimate")))


def word_pair_counts(corpus_lines: DataFrame) -> DataFrame:
    """Occurrences of each pair of adjacent lower-cased tokens within a line.

    Pairs never cross lines. Counted with a partial aggregate like single
    words, so frequent pairs are reduced inside each task.
    """
    toks = lower_tokens(F.col("line"))
    pairs = F.arrays_zip(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                         F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))))
    return (corpus_lines.select(F.explode(pairs).alias("p"))
            .select(F.col("p.0").alias("first_word"), F.col("p.1").alias("second_word"))
            .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))


def sorted_word_counts(corpus_lines: DataFrame) -> DataFrame:
    """Word counts as (count, word), ascending by count then word."""
    return sort_by_count(word_counts(corpus_lines)).select("count", "word")


__all__ = [
    "explode_tokens", "words", "word_counts", "token_class_counts",
    "token_class_counts_by_file", "word_count_by_file", "top_words", "top_counts_per_file",
    "word_document_frequency", "vocabulary_size", "approx_vocabulary_size",
    "approx_heavy_hitter_words", "sorted_word_counts", "word_pair_counts", "has_special_char",
]
