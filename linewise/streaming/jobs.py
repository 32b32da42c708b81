"""Streaming variants of the word-count and rating jobs.

Each job reads new files from a landing folder, keeps its progress and
aggregation state in ``state_dir`` (Spark's checkpoint), and runs until every
file present has been consumed (``availableNow``). Calling it again after more
files have landed, or after a stop, resumes from the checkpoint: each file is
counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import lower_tokens
from linewise.operators.aggregates import total_by_value
from linewise.operators.ranking import top_k_distinct
from linewise.plans.jobs import split_rating_lines
from linewise.plans.movies import TOP_K
from linewise.session import reliable_checkpoint
from linewise.sources import records as rec
from linewise.streaming.landing import (BATCH_BYTES, change_writer, fold_changes, read_landing,
                                        read_latest_snapshot, read_latest_values,
                                        run_until_caught_up, snapshot_writer)


def _start(df: DataFrame, state_dir: str, name: str, mode: str, batch_fn=None,
           path: str | None = None, fmt: str = "parquet"):
    writer = (df.writeStream.outputMode(mode)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/{name}")
              .trigger(availableNow=True))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format(fmt).option("path", path).start()


# ------------------------------------------------------------- word count

def word_count_stream(spark: SparkSession, landing_dir: str, state_dir: str, output_dir: str,
                      batch_bytes: int = BATCH_BYTES) -> None:
    """Running word counts, updated after each batch.

    Counts live in Spark's state store keyed by word. Each batch publishes
    only the words whose totals it changed, with their new totals, so the
    work per batch follows the batch, not the vocabulary.
    """
    lines = read_landing(spark, landing_dir, batch_bytes)
    counts = (lines.select(F.explode(lower_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_until_caught_up(_start(counts, state_dir, "word_count", "update",
                               change_writer(output_dir)))
    fold_changes(spark, output_dir, ["word"])


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current running word counts published by :func:`word_count_stream`."""
    return read_latest_values(spark, output_dir, ["word"]).select("word", "count")


# ---------------------------------------------------------------- ratings

def _value_counts(spark: SparkSession, landing_dir: str, batch_bytes: int) -> DataFrame:
    """Ratings per movie and rating value: unlike running sums, counts do not
    depend on the order of arrival."""
    ratings = rec.scored_ratings(read_landing(spark, landing_dir, batch_bytes))
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def _quarantine(spark: SparkSession, landing_dir: str, state_dir: str, quarantine_dir: str,
                batch_bytes: int) -> None:
    """Lines that are neither headers nor usable ratings, appended as they arrive."""
    rejected = rec.scored_rejects(read_landing(spark, landing_dir, batch_bytes))
    run_until_caught_up(_start(rejected, state_dir, "quarantine", "append",
                               path=quarantine_dir))


def movie_averages_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                          output_dir: str, quarantine_dir: str,
                          batch_bytes: int = BATCH_BYTES) -> None:
    """Per-movie ratings, updated per batch.

    Counts per movie and rating value are kept as streaming state; each batch
    publishes those that it changed. :func:`read_movie_averages` turns them into
    averages. Rejected lines are appended to ``quarantine_dir`` by a second query.
    """
    counts = _value_counts(spark, landing_dir, batch_bytes)
    run_until_caught_up(_start(counts, state_dir, "movie_counts", "update",
                               change_writer(output_dir)))
    fold_changes(spark, output_dir, ["movie_id", "rating"])
    _quarantine(spark, landing_dir, state_dir, quarantine_dir, batch_bytes)


def read_movie_averages(spark: SparkSession, output_dir: str,
                        movie_lines: DataFrame) -> DataFrame:
    """Current count and average per movie of :func:`movie_averages_stream`, with
    the catalogue title ('' when absent)."""
    counts = read_latest_values(spark, output_dir, ["movie_id", "rating"])
    titles = rec.current_movies(movie_lines).select("movie_id", "title")
    return (total_by_value(counts, "movie_id", "rating").join(titles, "movie_id", "left")
            .select("movie_id", F.coalesce("title", F.lit("")).alias("title"),
                    F.col("n").alias("ratings"), (F.col("total") / F.col("n")).alias("avg_rating")))


def top_rated_stream(spark: SparkSession, movie_lines: DataFrame, landing_dir: str,
                     state_dir: str, output_dir: str, k: int = TOP_K,
                     batch_bytes: int = BATCH_BYTES) -> None:
    """The top-``k`` distinct-average list, rewritten whole after every batch.

    Movies in the catalogue without ratings count as 0.0 and ratings without
    a movie have title '', exactly as in the batch job.
    """
    # Parsed once and written to the shared folder; every batch reads that.
    movies = reliable_checkpoint(rec.current_movies(movie_lines).select("movie_id", "title"))

    def build(counts: DataFrame) -> DataFrame:
        averages = (movies.join(total_by_value(counts, "movie_id", "rating"), "movie_id", "full")
                    .select("movie_id", F.coalesce("title", F.lit("")).alias("title"),
                            F.coalesce(F.col("total") / F.col("n"), F.lit(0.0))
                            .alias("avg_rating")))
        return top_k_distinct(averages, "avg_rating", "title", "movie_id", k)

    counts = _value_counts(spark, landing_dir, batch_bytes)
    run_until_caught_up(_start(counts, state_dir, "top_rated", "complete",
                               snapshot_writer(output_dir, build)))


def read_top_rated(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest top list published by :func:`top_rated_stream`, best first."""
    return (read_latest_snapshot(spark, output_dir).select("avg_rating", "title")
            .coalesce(1).sortWithinPartitions(F.col("avg_rating").desc()))


def rating_quarantine_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                             output_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Split arriving rating lines into typed valid rows and rejected lines.

    One query writes both sides into a file sink partitioned by ``kind``
    (``kind=valid`` and ``kind=rejected``); the sink's commit log makes every
    line land exactly once, across restarts. Header lines are dropped.
    """
    records = rec.rating_records(read_landing(spark, landing_dir, batch_bytes))
    split = split_rating_lines(records)
    query = (split.writeStream.outputMode("append").format("parquet")
             .option("path", output_dir).partitionBy("kind")
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/rating_split")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def read_rating_split(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line written by :func:`rating_quarantine_stream` with ``status``:
    ``valid`` or the rejection reason."""
    return spark.read.parquet(output_dir).select(
        "file_name", "byte_offset", F.coalesce("reason", F.lit("valid")).alias("status"),
        "user_id", "movie_id", "rating", "rated_at")


def hourly_ratings_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                          output_dir: str, lateness: str = "2 hours",
                          batch_bytes: int = BATCH_BYTES) -> None:
    """Valid ratings per event-time hour, each hour written once it closes.

    The watermark trails the greatest rating time seen by ``lateness``; an
    hour is final once the watermark passes its end, and lines arriving for
    a closed hour are dropped.
    """
    valid = rec.valid_ratings(read_landing(spark, landing_dir, batch_bytes))
    hourly = (valid.withWatermark("rated_at", lateness)
              .groupBy(F.window("rated_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
              .select(F.col("window.start").alias("hour_start"),
                      F.col("window.end").alias("hour_end"), "ratings", "avg_rating"))
    run_until_caught_up(_start(hourly, state_dir, "hourly", "append", path=output_dir))
