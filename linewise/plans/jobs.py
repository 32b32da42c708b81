"""Path-to-path batch programs with an exit status.

Each job reads its inputs (a Parquet line table or a folder of text files),
writes tab-separated text outputs, sets rejected lines aside, and returns a
:class:`JobResult` whose ``status`` is 0 on success and 1 on failure. Jobs
refuse to run when an output folder already exists. ``python -m linewise``
runs them from the command line.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linewise.functions.fields import cut_first, cut_last, to_double
from linewise.functions.text import SPECIAL_CHAR_PATTERN
from linewise.operators.joins import lookup_join
from linewise.operators.ranking import sort_by_count, top_k_distinct
from linewise.plans import counts as counts_plans
from linewise.plans import employees as emp_plans
from linewise.plans import movies as movie_plans
from linewise.plans import words as word_plans
from linewise.session import path_exists, publish_folder, reliable_checkpoint, staging_dir
from linewise.sources import records as rec
from linewise.sources.lines import read_lines
from linewise.sources.sinks import read_text_output, write_clustered, write_tsv

log = logging.getLogger(__name__)

REJECT_COLUMNS = ("file_name", "byte_offset", "reason", "line")


@dataclass
class JobResult:
    """Outcome of a job: exit status, named counters and the error if any."""
    status: int
    counters: dict[str, int] = field(default_factory=dict)
    error: str | None = None


def _run(spark: SparkSession, outputs: list[str | None],
         body: Callable[[], dict[str, int] | None]) -> JobResult:
    try:
        for out in outputs:
            if out and path_exists(spark, out):
                raise FileExistsError(f"output folder already exists: {out}")
        return JobResult(0, dict(body() or {}))
    except Exception as exc:  # a job reports failure through its status
        log.error("job failed: %s", exc)
        return JobResult(1, {}, f"{type(exc).__name__}: {exc}")


def _write_rejects(rejects: DataFrame, path: str | None) -> None:
    if path:
        write_tsv(rejects, REJECT_COLUMNS, path)


# ------------------------------------------------------------------ words

def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Count lower-cased tokens; write ``word<TAB>count`` lines.

    The two token-class counters are computed from the written counts (one
    row per word), so they are exact even when failed tasks or stages ran
    again.
    """
    def body():
        counts = word_plans.word_counts(read_lines(spark, input_path))
        write_tsv(counts, ["word", "count"], output_path)
        written = read_count_output(spark, output_path)
        special = F.col("word").rlike(SPECIAL_CHAR_PATTERN)
        row = written.agg(
            F.coalesce(F.sum(F.when(special, F.col("count"))), F.lit(0))
            .alias("with_special_character"),
            F.coalesce(F.sum(F.when(~special, F.col("count"))), F.lit(0))
            .alias("without_special_character")).first()
        return {k: int(v) for k, v in row.asDict().items()}
    return _run(spark, [output_path], body)


def sort_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                        rejected_path: str | None = None) -> JobResult:
    """Write every accepted ``word<TAB>count`` line as ``count<TAB>word``,
    ascending by count; lines without a whole-number count are set aside."""
    def body():
        lines = read_lines(spark, input_path)
        write_tsv(counts_plans.sorted_count_lines(lines), ["count", "word"], output_path)
        _write_rejects(rec.count_rejects(lines), rejected_path)
    return _run(spark, [output_path, rejected_path], body)


def word_count_sorted_job(spark: SparkSession, input_path: str, counts_path: str,
                          output_path: str) -> JobResult:
    """Count words into ``counts_path``, then, only if that succeeded, sort
    those counts ascending into ``output_path``. Both folders must be new."""
    def body():
        first = word_count_job(spark, input_path, counts_path)
        if first.status != 0:
            raise RuntimeError(f"counting failed: {first.error}")
        counts = read_count_output(spark, counts_path)
        write_tsv(sort_by_count(counts), ["count", "word"], output_path)
        return first.counters
    return _run(spark, [counts_path, output_path], body)


def read_count_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines written by a counting job."""
    word, count = cut_last(F.col("value"), "\t")
    return read_text_output(spark, path).select(word.alias("word"),
                                        count.cast("bigint").alias("count"))


def read_sorted_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``count<TAB>word`` lines written by a sorting job."""
    count, word = cut_first(F.col("value"), "\t")
    return read_text_output(spark, path).select(count.cast("bigint").alias("count"),
                                        word.alias("word"))


def incremental_word_count_job(spark: SparkSession, totals_path: str, corpus_path: str,
                               output_path: str) -> JobResult:
    """Add the corpus's word counts to the totals in ``totals_path`` and write
    the new totals as ``word<TAB>count`` files into ``output_path``.

    The previous totals are only read, never changed, so they stay readable
    while the new ones are written. The new totals are written into a fresh
    staging folder and published as ``output_path`` with one rename, so
    ``output_path`` is either absent or complete. A rerun after a stop
    publishes the same totals; a rerun after success finds them published
    and reports ``published`` 0. The paths of the inputs are kept in the hidden
    folder ``_inputs`` of the output: a folder made from other inputs, or by
    another job, makes the job fail.
    """
    inputs = [totals_path, corpus_path]

    def body():
        if path_exists(spark, output_path):
            record = f"{output_path}/_inputs"
            made_from = (sorted(r.value for r in read_text_output(spark, record).collect())
                         if path_exists(spark, record) else None)
            if made_from != sorted(inputs):
                raise FileExistsError(f"{output_path} was made from other inputs: {made_from}")
            return {"published": 0}
        merged = counts_plans.incremental_word_count_merge(
            read_lines(spark, totals_path), read_lines(spark, corpus_path))
        staging = staging_dir(output_path)
        write_tsv(merged, ["word", "count"], staging)
        spark.createDataFrame([(p,) for p in inputs], "value string").write.text(staging + "/_inputs")
        return {"published": int(publish_folder(spark, staging, output_path))}
    return _run(spark, [], body)


# -------------------------------------------------------------- employees

_EMP_OUT = ("emp_no", "first_name", "gender", "dept_name")


def map_side_join_job(spark: SparkSession, employees_path: str, departments_path: str,
                      output_path: str, rejected_path: str | None = None) -> JobResult:
    """Employees with their department name (``Not Found`` when unknown).

    The department lookup is shipped to every task after a bounded count
    shows it is small; a larger lookup falls back to a salted shuffle join.
    """
    def body():
        emp = read_lines(spark, employees_path)
        joined = emp_plans.map_side_join(emp, read_lines(spark, departments_path))
        write_tsv(joined, _EMP_OUT, output_path)
        _write_rejects(rec.employee_rejects(emp), rejected_path)
    return _run(spark, [output_path, rejected_path], body)


def reduce_side_join_job(spark: SparkSession, employees_path: str, departments_path: str,
                         output_path: str, rejected_path: str | None = None) -> JobResult:
    """One row per (department, employee), joined through a shuffle; '' when
    the department is unknown."""
    def body():
        emp = read_lines(spark, employees_path)
        joined = emp_plans.reduce_side_join(emp, read_lines(spark, departments_path))
        write_tsv(joined, _EMP_OUT, output_path)
        _write_rejects(rec.employee_rejects(emp), rejected_path)
    return _run(spark, [output_path, rejected_path], body)


def secondary_sort_join_job(spark: SparkSession, employees_path: str,
                            departments_path: str, output_path: str,
                            rejected_path: str | None = None, files: int = 8) -> JobResult:
    """Employees joined to their department; each department's rows in one
    of ``files`` part files, sorted by dept_no then emp_no."""
    def body():
        emp = read_lines(spark, employees_path)
        departments = read_lines(spark, departments_path)
        write_clustered(emp_plans.secondary_sort_join(emp, departments), "dept_no",
                        ["emp_no", "file_name", "byte_offset"], _EMP_OUT, files, output_path,
                        keys=emp_plans.departments_with_employees(emp, departments))
        _write_rejects(rec.employee_rejects(emp), rejected_path)
    return _run(spark, [output_path, rejected_path], body)


def department_clustered_export(spark: SparkSession, employees_path: str,
                                departments_path: str, output_path: str,
                                files: int = 8) -> JobResult:
    """Joined employee rows, each department's rows together in one part file
    and sorted by emp_no; writes emp_no, first_name, gender, dept_name, dept_no."""
    def body():
        departments = read_lines(spark, departments_path)
        emp = read_lines(spark, employees_path)
        joined = emp_plans.secondary_sort_join(emp, departments)
        write_clustered(joined, "dept_no", ["emp_no", "file_name", "byte_offset"],
                        [*_EMP_OUT, "dept_no"], files, output_path,
                        keys=emp_plans.departments_with_employees(emp, departments))
    return _run(spark, [output_path], body)


# ----------------------------------------------------------------- movies

def top_rated_movies_job(spark: SparkSession, movies_path: str, ratings_path: str,
                         averages_path: str, top_path: str, rejected_path: str | None = None,
                         k: int = movie_plans.TOP_K) -> JobResult:
    """Write per-movie averages (``title<TAB>avg``), then, only if that
    succeeded, the ``k`` greatest distinct averages (``avg<TAB>title``)
    descending. Rejected movie and rating lines are set aside."""
    def body():
        movies = read_lines(spark, movies_path)
        ratings = read_lines(spark, ratings_path)
        # Checkpointed to the shared folder: both steps read the averages
        # once computed, and the top step keeps the ids its tie-break needs.
        averages = reliable_checkpoint(movie_plans.movie_average_ratings(movies, ratings))
        write_tsv(averages, ["title", "avg_rating"], averages_path)
        top = movie_plans.top_rated(averages, k)
        write_tsv(top.coalesce(1).sortWithinPartitions(F.col("avg_rating").desc()),
                  ["avg_rating", "title"], top_path)
        if rejected_path:
            rejects = (rec.movie_rejects(movies).withColumn("input", F.lit("movies"))
                       .unionByName(rec.scored_rejects(ratings)
                                    .withColumn("input", F.lit("ratings"))))
            write_tsv(rejects, ["input", *REJECT_COLUMNS], rejected_path)
    return _run(spark, [averages_path, top_path, rejected_path], body)


def read_saved_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``title<TAB>avg`` lines: cut at the last tab, parse the average."""
    title, avg = cut_last(F.col("value"), "\t")
    return read_text_output(spark, path).select(title.alias("title"),
                                        to_double(avg).alias("avg_rating"))


def top_rated_from_saved_averages(spark: SparkSession, averages_path: str, top_path: str,
                                  k: int = movie_plans.TOP_K) -> JobResult:
    """Second step alone: read saved averages and write the top ``k`` distinct
    averages, each with its greatest title; fails if ``top_path`` exists."""
    def body():
        saved = read_saved_averages(spark, averages_path)
        top = top_k_distinct(saved, "avg_rating", "title", "title", k)
        write_tsv(top.coalesce(1).sortWithinPartitions(F.col("avg_rating").desc()),
                  ["avg_rating", "title"], top_path)
    return _run(spark, [top_path], body)


def read_top_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``avg<TAB>title`` lines written by a top-K step."""
    avg, title = cut_first(F.col("value"), "\t")
    return read_text_output(spark, path).select(to_double(avg).alias("avg_rating"),
                                        title.alias("title"))


# ------------------------------------------------------- parse and set aside

def _observed_kinds(df: DataFrame, name: str, kinds: dict[str, str]) -> tuple:
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(F.col("kind") == k).alias(alias)
                                 for alias, k in kinds.items()])
    return observed, obs


RATING_TABLE_COLUMNS = ("file_name", "byte_offset", "user_id", "movie_id", "rating",
                        "rated_at", "line", "reason")


def split_rating_lines(records: DataFrame) -> DataFrame:
    """Valid and rejected rating lines in one table, with ``kind`` to split on.

    Valid rows carry the typed fields, rejected rows the line and reason;
    header lines are dropped.
    """
    valid = F.col("kind") == "valid"
    return (records.where(F.col("kind") != "header")
            .select("file_name", "byte_offset",
                    *[F.when(valid, F.col(c)).alias(c)
                      for c in ("user_id", "movie_id", "rating", "rated_at")],
                    F.when(~valid, F.col("line")).alias("line"), "reason", "kind"))


def parse_ratings_job(spark: SparkSession, ratings_path: str, output_path: str) -> JobResult:
    """Write typed valid ratings and quarantined lines in one pass.

    ``output_path/kind=valid`` holds the typed rows and
    ``output_path/kind=rejected`` the quarantined lines with their reason.
    Accepted, header and rejected counts are observed during the write and
    returned as counters.
    """
    def body():
        records = rec.rating_records(read_lines(spark, ratings_path))
        observed, obs = _observed_kinds(records, "rating_kinds", {
            "accepted": "valid", "headers": "header", "rejected": "rejected"})
        (split_rating_lines(observed).write.mode("errorifexists").partitionBy("kind")
         .parquet(output_path))
        return {k: int(v or 0) for k, v in obs.get.items()}
    return _run(spark, [output_path], body)


def read_rating_split(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One side of a table written by :func:`parse_ratings_job`."""
    table = spark.read.parquet(path).where(F.col("kind") == kind)
    if kind == "valid":
        return table.select("file_name", "byte_offset", "user_id", "movie_id", "rating",
                            "rated_at")
    return table.select("file_name", "byte_offset", "line", "reason")


def parse_employees_job(spark: SparkSession, employees_path: str, parsed_path: str,
                        rejected_path: str) -> JobResult:
    """Write employee lines by position as a Parquet table; lines with fewer
    than 7 fields go, with their position, to ``rejected_path``."""
    def body():
        lines = read_lines(spark, employees_path)
        emp_plans.parse_employee_lines(lines).write.mode("errorifexists").parquet(parsed_path)
        rejects = rec.employee_rejects(lines)
        rejects.write.mode("errorifexists").parquet(rejected_path)
    return _run(spark, [parsed_path, rejected_path], body)


def parse_movies_job(spark: SparkSession, movies_path: str, catalogue_path: str,
                     rejected_path: str) -> JobResult:
    """Write the current catalogue as a Parquet table keyed by movie_id; lines
    that give no movie go, with their position and reason, to ``rejected_path``."""
    def body():
        lines = read_lines(spark, movies_path)
        (movie_plans.parse_movie_lines(lines).repartition("movie_id")
         .sortWithinPartitions("movie_id").write.mode("errorifexists").parquet(catalogue_path))
        rec.movie_rejects(lines).write.mode("errorifexists").parquet(rejected_path)
    return _run(spark, [catalogue_path, rejected_path], body)


def merge_counts_job(spark: SparkSession, counts_path: str, output_path: str,
                     rejected_path: str | None = None) -> JobResult:
    """Merge partial word counts into ``word<TAB>total<TAB>lines`` lines.

    Lines without a whole-number count are skipped and go to
    ``rejected_path``. Counters (``merged`` and ``skipped`` lines) are
    computed from what was written, so task retries cannot inflate them.
    """
    def body():
        lines = read_lines(spark, counts_path)
        merged = (rec.count_records(lines).where("valid").groupBy("word")
                  .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("lines")))
        write_tsv(merged, ["word", "total", "lines"], output_path)
        merged_lines = read_merged_counts(spark, output_path).agg(F.sum("lines")).first()[0]
        if rejected_path:
            _write_rejects(rec.count_rejects(lines), rejected_path)
            skipped = read_text_output(spark, rejected_path).count()
        else:
            skipped = rec.count_rejects(lines).count()
        return {"merged": int(merged_lines or 0), "skipped": int(skipped)}
    return _run(spark, [output_path, rejected_path], body)


def read_merged_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>total<TAB>lines`` lines written by :func:`merge_counts_job`."""
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    return read_text_output(spark, path).select(
        F.array_join(F.slice(parts, F.lit(1), n - 2), "\t").alias("word"),
        F.element_at(parts, -2).cast("bigint").alias("total"),
        F.element_at(parts, -1).cast("bigint").alias("lines"))


# ------------------------------------------------------- current ratings

_RATING_ORDER = ("rated_seconds", "file_name", "byte_offset")


def apply_ratings_job(spark: SparkSession, lines_path: str, table_path: str | None,
                      new_table_path: str) -> JobResult:
    """Apply rating lines to a current-ratings table, writing the new version.

    A table folder holds ``current/`` (one row per user and movie: the rating
    with the greatest time, ties by the later line, and ``versions``, the
    number of lines applied for the pair) and ``applied/`` (per source file,
    the greatest byte offset applied). Lines at or below their file's mark
    were applied before and are skipped, so applying the same lines again
    changes nothing. ``table_path`` None starts from an empty table. The
    previous version is only read, and the new one appears with one rename when
    both of its parts are written.
    """
    def body():
        valid = rec.valid_ratings(read_lines(spark, lines_path))
        if table_path:
            marks = spark.read.parquet(table_path + "/applied")
            fresh = (lookup_join(valid, marks, "file_name", how="left")
                     .where(F.col("max_offset").isNull()
                            | (F.col("byte_offset") > F.col("max_offset")))
                     .drop("max_offset"))
            current = spark.read.parquet(table_path + "/current")
        else:
            marks, fresh, current = None, valid, None
        order = F.struct(*[F.col(c) for c in _RATING_ORDER])
        candidates = (fresh.groupBy("user_id", "movie_id")
                      .agg(F.max_by(F.struct("rating", "rated_at", *_RATING_ORDER), order).alias("_c"),
                           F.count(F.lit(1)).alias("versions"))
                      .select("user_id", "movie_id", "_c.*", "versions"))
        if current is not None:
            candidates = candidates.unionByName(current)
        merged = (candidates.groupBy("user_id", "movie_id")
                  .agg(F.max_by(F.struct("rating", "rated_at", *_RATING_ORDER), order).alias("_c"),
                       F.sum("versions").alias("versions"))
                  .select("user_id", "movie_id", "_c.*", "versions"))
        new_marks = fresh.groupBy("file_name").agg(F.max("byte_offset").alias("max_offset"))
        if marks is not None:
            new_marks = (new_marks.unionByName(marks).groupBy("file_name")
                         .agg(F.max("max_offset").alias("max_offset")))
        staging = staging_dir(new_table_path)
        (merged.repartition("user_id", "movie_id").sortWithinPartitions("user_id", "movie_id")
         .write.parquet(staging + "/current"))
        new_marks.write.parquet(staging + "/applied")
        publish_folder(spark, staging, new_table_path)
    return _run(spark, [new_table_path], body)


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The current ratings of a table written by :func:`apply_ratings_job`."""
    return spark.read.parquet(table_path + "/current").select(
        "user_id", "movie_id", "rating", "rated_at", "versions")
