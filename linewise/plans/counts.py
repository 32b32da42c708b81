"""Word-count lines written by earlier counting jobs: parse, check, merge, sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.ranking import sort_by_count
from linewise.plans.words import word_counts
from linewise.sources import records as rec


def parse_count_lines(count_lines: DataFrame) -> DataFrame:
    """Every line cut at its first tab into word and value text."""
    return rec.count_records(count_lines).select("file_name", "byte_offset", "word", "value")


def quarantine_count_lines(count_lines: DataFrame) -> DataFrame:
    """Lines whose count is not a whole number: ``no_tab`` or ``bad_count``."""
    return rec.count_rejects(count_lines)


def merge_partial_counts(count_lines: DataFrame) -> DataFrame:
    """One total per exact word over all accepted lines, with the line count."""
    return (rec.count_records(count_lines).where("valid").groupBy("word")
            .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("lines")))


def merged_counts_sorted(count_lines: DataFrame) -> DataFrame:
    """Merged totals as (count, word), ascending by count then word."""
    merged = merge_partial_counts(count_lines).select(
        F.col("total").alias("count"), "word")
    return sort_by_count(merged).select("count", "word")


def sorted_count_lines(count_lines: DataFrame) -> DataFrame:
    """Every accepted line as (count, word), not merged, ascending by count,
    then word, then file order."""
    accepted = rec.count_records(count_lines).where("valid")
    return (sort_by_count(accepted, extra=["file_name", "byte_offset"])
            .select("count", "word"))


def merge_word_counts(totals: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new (word, count) rows into existing (word, count) totals.

    A full outer join on the exact word; a word missing on one side adds 0.
    Both sides hold one row per word, so the join is balanced.
    """
    return (totals.select("word", F.col("count").alias("_old"))
            .join(new_counts.select("word", F.col("count").alias("_new")), "word", "full")
            .select("word", (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0)))
                    .cast("bigint").alias("count")))


def incremental_word_count_merge(count_lines: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Running totals from word-count files plus the corpus's new counts."""
    totals = merge_partial_counts(count_lines).select("word", F.col("total").alias("count"))
    return merge_word_counts(totals, word_counts(corpus_lines))
