"""Rating lines: parsing, quality reports, current ratings and statistics.

Per-movie and per-user statistics are hash aggregates with partial
aggregation; distinct counts are planned by Spark as a two-level aggregate
keyed first by (group, value), so the hot movie's users are spread over
tasks before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.fields import epoch_seconds_to_timestamp, first_field
from linewise.operators.windows import (neighbour_in_group, prior_max_in_file,
                                        sequence_within_groups)
from linewise.sources import records as rec


def utc_date(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parse_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Typed rows of the valid rating lines, with their file position."""
    return rec.valid_ratings(rating_lines).drop("rated_seconds")


def quarantine_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Rating lines that are neither headers nor valid, with the first failing check."""
    return rec.rating_rejects(rating_lines)


def rating_lines_without_headers(rating_lines: DataFrame) -> DataFrame:
    """Every line except headers (text before the first comma is ``userId``)."""
    return rating_lines.where(first_field(F.col("line")) != rec.RATING_HEADER)


def rating_file_timeline(rating_lines: DataFrame) -> DataFrame:
    """Per file: valid, header and rejected line counts and the valid time range."""
    r = rec.rating_records(rating_lines)
    valid = F.col("kind") == "valid"
    return (r.groupBy("file_name")
            .agg(F.count_if(valid).alias("valid"),
                 F.count_if(F.col("kind") == "header").alias("headers"),
                 F.count_if(F.col("kind") == "rejected").alias("rejected"),
                 F.min(F.when(valid, F.col("rated_at"))).alias("first_at"),
                 F.max(F.when(valid, F.col("rated_at"))).alias("last_at")))


def late_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Valid lines whose time is before the greatest time of an earlier valid
    line in the same file."""
    valid = (rec.valid_ratings(rating_lines)
             .select("file_name", "byte_offset", "rated_at", F.col("rated_seconds").alias("ts")))
    seen = prior_max_in_file(valid, "ts", alias="seen_ts")
    return (seen.where(F.col("ts") < F.col("seen_ts"))
            .select("file_name", "byte_offset", "rated_at",
                    epoch_seconds_to_timestamp(F.col("seen_ts").cast("string")).alias("seen_max"),
                    (F.col("seen_ts") - F.col("ts")).alias("lag_seconds")))


def latest_rating_per_user_movie(rating_lines: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: greatest time, then last line."""
    order = F.struct("rated_seconds", "file_name", "byte_offset")
    return (rec.valid_ratings(rating_lines).groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "rated_at"), order).alias("_cur"),
                 F.count(F.lit(1)).alias("versions"))
            .select("user_id", "movie_id", F.col("_cur.rating").alias("rating"),
                    F.col("_cur.rated_at").alias("rated_at"), "versions"))


def movie_average_current_ratings(rating_lines: DataFrame) -> DataFrame:
    """Average per movie over each user's current rating only."""
    return (latest_rating_per_user_movie(rating_lines).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("avg_rating")))


def movie_rating_stats(rating_lines: DataFrame) -> DataFrame:
    """Per rated movie: count, distinct users, mean, range and time span."""
    return (rec.valid_ratings(rating_lines).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.min("rated_at").alias("first_at"),
                 F.max("rated_at").alias("last_at")))


def user_activity_summary(rating_lines: DataFrame) -> DataFrame:
    """Per user: count, distinct movies, mean rating and time span."""
    return (rec.valid_ratings(rating_lines).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_distinct("movie_id").alias("movies"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rated_at").alias("first_at"),
                 F.max("rated_at").alias("last_at")))


def ratings_per_month(rating_lines: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating per UTC calendar month of the rating time."""
    return (rec.valid_ratings(rating_lines)
            .withColumn("month", F.trunc(utc_date(F.col("rated_at")), "month"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg("rating").alias("avg_rating")))


def movie_rating_trend(rating_lines: DataFrame) -> DataFrame:
    """Per movie and UTC calendar year of the rating time: count and mean rating."""
    return (rec.valid_ratings(rating_lines)
            .groupBy("movie_id", F.year(utc_date(F.col("rated_at"))).alias("year"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))


def rating_distribution_per_movie(rating_lines: DataFrame) -> DataFrame:
    """Per movie and rating value: count and share of the movie's ratings."""
    counts = (rec.scored_ratings(rating_lines).groupBy("movie_id", "rating")
              .agg(F.count(F.lit(1)).alias("ratings")))
    per_movie = Window.partitionBy("movie_id")
    return counts.withColumn("share", F.col("ratings") / F.sum("ratings").over(per_movie))


# A gap longer than this between a user's consecutive ratings starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def user_rating_sessions(rating_lines: DataFrame,
                         gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: rating sessions, the longest session and ratings per session.

    A user's valid ratings are taken in time order (ties in file order); a
    rating more than ``gap_seconds`` after the previous one starts a new
    session. No step runs a whole user in one task: each rating is numbered
    and joined to its predecessor, and each session start is joined to the
    next start by the same means, which gives session lengths.
    """
    order = ["rated_seconds", "file_name", "byte_offset"]
    valid = rec.valid_ratings(rating_lines).select("user_id", *order)
    numbered = sequence_within_groups(valid, ["user_id"], order)
    with_prev = neighbour_in_group(numbered, ["user_id"], ["rated_seconds"], -1, "prev_")
    starts = with_prev.where(
        F.col("prev_rated_seconds").isNull()
        | ((F.col("rated_seconds") - F.col("prev_rated_seconds")) > gap_seconds))
    starts = sequence_within_groups(starts.select("user_id", "seq"), ["user_id"], ["seq"],
                                    seq_alias="session")
    with_next = neighbour_in_group(starts, ["user_id"], ["seq"], 1, "next_", "session")
    totals = numbered.groupBy("user_id").agg(F.max("seq").alias("ratings"))
    sessions = (with_next.join(totals, "user_id")
                .select("user_id", "ratings",
                        (F.coalesce("next_seq", F.col("ratings") + 1) - F.col("seq"))
                        .alias("length")))
    return (sessions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.max("length").alias("longest_session"),
                 (F.first("ratings") / F.count(F.lit(1))).alias("ratings_per_session"),
                 F.first("ratings").alias("ratings")))


# Per-movie sketches are built in two levels: per (movie, user bucket), then
# merged per movie. A hot movie's partial sketches are thus merged by several
# tasks (one per bucket) before one task merges at most this many.
SKETCH_BUCKETS = 16


def _user_bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("_bucket")


def approx_distinct_users_per_movie(rating_lines: DataFrame, lg_k: int = 12,
                                    buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """Per movie: estimated distinct users and exact rating count.

    HyperLogLog sketches with ``2**lg_k`` registers (about 1.6% standard
    error at the default) are built per user bucket and unioned per movie.
    """
    per_bucket = (rec.valid_ratings(rating_lines).groupBy("movie_id", _user_bucket(buckets))
                  .agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"),
                       F.count(F.lit(1)).alias("_n")))
    return (per_bucket.groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double")
                 .alias("users_estimate"),
                 F.sum("_n").alias("ratings")))


def approx_median_rating_per_movie(rating_lines: DataFrame, k: int = 1000,
                                   buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """Per movie: approximate median rating and exact rating count.

    KLL quantile sketches of size ``k`` (exact up to about ``k`` values,
    rank error near 0.3% beyond) are built per user bucket and merged per
    movie; the median is the sketch's 0.5 quantile, one of the ratings.
    """
    per_bucket = (rec.scored_ratings(rating_lines).groupBy("movie_id", _user_bucket(buckets))
                  .agg(F.kll_sketch_agg_double("rating", k).alias("_s"),
                       F.count(F.lit(1)).alias("_n")))
    merged = per_bucket.groupBy("movie_id").agg(F.kll_merge_agg_double("_s", k).alias("_s"),
                                                F.sum("_n").alias("ratings"))
    return merged.select("movie_id",
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("median_rating"),
                         "ratings")
