"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables. All but the last return documents with their columns
unchanged; the last returns the mixture, where a document has a row for every time
it is taken and the ``shard`` that it goes to. Stages are written and read again in
between, so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import decontamination, exact_dedup, mixing, preference_quality, shingle_join
from linewise.llm.queries import source_weights, word_count
from linewise.session import fresh_dir


def _carried(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` for an operator to work on, and all columns in the struct ``document``,
    where no name can clash with the operator's."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, does not reject."""
    model = preference_quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(preference_quality.quality_score(model) >= preference_quality.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_passages(_carried(docs, "text"),
                                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("leaked.n_hit = 0").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of the sources, by weight, as shuffled shards.

    ``shard`` gets underscores in front where the documents have that column already.
    """
    shard = "shard"
    while shard in docs.columns:
        shard = "_" + shard
    sized = _carried(docs, "doc_id", "source", word_count().alias("size"))
    plan = mixing.plan_mix(sized, source_weights(docs))
    return mixing.mixture(plan).select("document.*", F.col("shard").alias(shard))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the mixture."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
