"""The corpus operators applied to whole data sets.

Each function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import (
    decontamination,
    exact_dedup,
    fuzzy_lines,
    mixing,
    shingle_join,
    similarity_sketch,
    surrogates,
    url_rules,
    warc,
)
from linewise.operators.windows import sequence_within_groups
from linewise.session import fresh_dir, reliable_checkpoint

# Host, beginning of the path, action.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Ties surrogates to this library's sample runs. Callers of the operator pass a secret.
SURROGATE_KEY = b"sample runs"
# Remainder of crc32(id) by 4 that marks the held-out documents.
HELD_OUT = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mark_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    return exact_dedup.mark_copies(_table(spark, sf_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """True for documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT, F.lit(False))


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path and the verdict of the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return (url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of words that benchmark items cover."""
    found = decontamination.find_passages(_table(spark, sf_dir, "documents"),
                                          _table(spark, sf_dir, "benchmark"))
    items = F.col("leaked.items")
    return found.select(
        "doc_id", "leaked.n_words", "leaked.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("leaked.n_hit") > 0).alias("contaminated"))


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, ... for the sources by code point, NULL last.

    A source's position is the number of sources before it. Sources are numbered
    by a range sort, so their number is not limited.
    """
    sources = (documents.select(F.coalesce("source", F.lit("")).alias("name"),
                                F.col("source").isNull().cast("int").alias("missing")).distinct()
               .withColumn("all", F.lit(0)))
    numbered = sequence_within_groups(sources, ["all"], ["missing", "name"])
    return numbered.select(F.when(F.col("missing") == 0, F.col("name")).alias("source"),
                           ((F.col("seq") - 1) % 3 + 1).alias("weight"))


def word_count(text: str = "text"):
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mixture takes of it."""
    sizes = reliable_checkpoint(_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")))
    plan = mixing.plan_mix(sizes, source_weights(sizes))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return shingle_join.group_similar(_table(spark, sf_dir, "documents"))


def mark_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its close copies' smallest id, and whether it is that one."""
    return similarity_sketch.mark_near_copies(_table(spark, sf_dir, "documents"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and read them back."""
    folder = fresh_dir(spark, "archive")
    warc.write_archive(_table(spark, sf_dir, "pages"), folder)
    return warc.read_archive(spark, folder)


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines that near-equal lines elsewhere make redundant."""
    return fuzzy_lines.repeated_lines(_table(spark, sf_dir, "documents"))


def replace_document_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    replaced = surrogates.replace_personal_data(
        _table(spark, sf_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)
    return replaced.select("doc_id", "entities", "text")
