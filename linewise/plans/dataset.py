"""Every report and job run against a data set folder.

A data set folder holds the six line tables as Parquet (``corpus_lines``,
``count_lines``, ``employee_lines``, ``department_lines``, ``movie_lines``,
``rating_lines``). Each ``run_*`` function takes a session and that folder
and returns the result as a DataFrame. Jobs that write outputs write them to
a fresh folder under the shared checkpoint folder and return what they wrote,
read back from disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.plans import counts, employees, files, history, jobs, movies, ratings, words
from linewise.session import fresh_dir
from linewise.sources.lines import LINE_TABLES, load_table, table_path
from linewise.sources.sinks import read_clustered, read_tsv, write_tsv


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def _over(plan: Callable[..., DataFrame], *tables: str) -> Callable[[SparkSession, str], DataFrame]:
    """``plan`` applied to the named tables of a data set folder."""
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(*[load_table(spark, tables_dir, name) for name in tables])
    run.__doc__ = plan.__doc__
    return run


def _check(result: jobs.JobResult) -> jobs.JobResult:
    if result.status != 0:
        raise RuntimeError(f"job failed: {result.error}")
    return result


# ------------------------------------------------------------------ words

def run_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Count lower-cased
    tokens; write ``word<TAB>count`` lines."""
    out = fresh_dir(spark, "word-count") + "/counts"
    _check(jobs.word_count_job(spark, table_path(tables_dir, "corpus_lines"), out))
    return jobs.read_count_output(spark, out)


def run_word_count_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Count words into
    ``counts_path``, then, only if that succeeded, sort those counts ascending into
    ``output_path``. Both folders must be new."""
    base = fresh_dir(spark, "word-count-sorted")
    _check(jobs.word_count_sorted_job(spark, table_path(tables_dir, "corpus_lines"),
                                      base + "/counts", base + "/sorted"))
    return jobs.read_sorted_output(spark, base + "/sorted").orderBy("count", "word")


run_token_class_counts = _over(words.token_class_counts, "corpus_lines")
run_token_class_counts_by_file = _over(words.token_class_counts_by_file, "corpus_lines")
run_explode_tokens = _over(words.explode_tokens, "corpus_lines")
run_word_count_by_file = _over(words.word_count_by_file, "corpus_lines")
run_top_words = _over(words.top_words, "corpus_lines")
run_top_counts_per_file = _over(words.top_counts_per_file, "corpus_lines")
run_word_document_frequency = _over(words.word_document_frequency, "corpus_lines")
run_vocabulary_size = _over(words.vocabulary_size, "corpus_lines")
run_approx_vocabulary_size = _over(words.approx_vocabulary_size, "corpus_lines")
run_approx_heavy_hitter_words = _over(words.approx_heavy_hitter_words, "corpus_lines")
run_word_pair_counts = _over(words.word_pair_counts, "corpus_lines")


# ------------------------------------------------------------ count lines

run_parse_count_lines = _over(counts.parse_count_lines, "count_lines")
run_quarantine_count_lines = _over(counts.quarantine_count_lines, "count_lines")


def run_merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the word-count files, skipping and counting bad lines, and read back."""
    base = fresh_dir(spark, "merged-counts")
    _check(jobs.merge_counts_job(spark, table_path(tables_dir, "count_lines"),
                                 base + "/totals", base + "/rejected"))
    return jobs.read_merged_counts(spark, base + "/totals")


run_merged_counts_sorted = _over(counts.merged_counts_sorted, "count_lines")


def run_sort_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Write every accepted
    ``word<TAB>count`` line as ``count<TAB>word``, ascending by count; lines without a
    whole-number count are set aside."""
    base = fresh_dir(spark, "sort-word-count")
    _check(jobs.sort_word_count_job(spark, table_path(tables_dir, "count_lines"),
                                    base + "/sorted", base + "/rejected"))
    return jobs.read_sorted_output(spark, base + "/sorted").orderBy("count", "word")


def run_incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Add the corpus's word
    counts to the totals in ``totals_path`` and write the new totals as
    ``word<TAB>count`` files into ``output_path``."""
    out = fresh_dir(spark, "word-totals") + "/v1"
    _check(jobs.incremental_word_count_job(spark, table_path(tables_dir, "count_lines"),
                                           table_path(tables_dir, "corpus_lines"), out))
    return jobs.read_count_output(spark, out)


# -------------------------------------------------------------- employees

def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "employee_lines")


def _dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "department_lines")


def run_parse_employee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed employees and the set-aside short lines; return the parsed table."""
    base = fresh_dir(spark, "employees-parsed")
    _check(jobs.parse_employees_job(spark, table_path(tables_dir, "employee_lines"),
                                    base + "/parsed", base + "/rejected"))
    return spark.read.parquet(base + "/parsed")


run_parse_department_lines = _over(employees.parse_department_lines, "department_lines")


def run_latest_employee_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current records as a Parquet table keyed by emp_no and return it."""
    out = fresh_dir(spark, "employees-current")
    current = employees.latest_employee_record(_emp(spark, tables_dir))
    current.repartition("emp_no").sortWithinPartitions("emp_no").write.parquet(out)
    return spark.read.parquet(out)


run_duplicate_employee_numbers = _over(employees.duplicate_employee_numbers, "employee_lines")
run_employees_without_department = _over(employees.employees_without_department, "employee_lines", "department_lines")
run_departments_without_employees = _over(employees.departments_without_employees, "employee_lines", "department_lines")
run_department_headcount = _over(employees.department_headcount, "employee_lines", "department_lines")
run_hires_per_year_by_department = _over(employees.hires_per_year_by_department, "employee_lines")
run_employee_tenure_by_department = _over(employees.employee_tenure_by_department, "employee_lines", "department_lines")
run_hiring_report = _over(employees.hiring_report, "employee_lines", "department_lines")
run_join_comparison = _over(employees.join_comparison, "employee_lines", "department_lines")
run_employee_sequence_by_department = _over(employees.employee_sequence_by_department, "employee_lines")
run_first_in_department_carried = _over(employees.first_in_department_carried, "employee_lines")
run_employees_by_department_order = _over(employees.employees_by_department_order, "employee_lines")
run_tagged_employee_department_union = _over(
    employees.tagged_employee_department_union, "employee_lines", "department_lines")
run_employee_department_history = _over(employees.employee_department_history, "employee_lines")


_JOIN_OUT = ["emp_no", "first_name", "gender", "dept_name"]


def run_map_side_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Employees with their
    department name (``Not Found`` when unknown)."""
    base = fresh_dir(spark, "map-side-join")
    _check(jobs.map_side_join_job(spark, table_path(tables_dir, "employee_lines"),
                                  table_path(tables_dir, "department_lines"),
                                  base + "/out", base + "/rejected"))
    return read_tsv(spark, base + "/out", _JOIN_OUT)


def run_reduce_side_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. One row per
    (department, employee), joined through a shuffle; '' when the department is unknown."""
    base = fresh_dir(spark, "reduce-side-join")
    _check(jobs.reduce_side_join_job(spark, table_path(tables_dir, "employee_lines"),
                                     table_path(tables_dir, "department_lines"),
                                     base + "/out", base + "/rejected"))
    return read_tsv(spark, base + "/out", _JOIN_OUT)


def run_secondary_sort_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Employees joined to
    their department; each department's rows in one of ``files`` part files, sorted by
    dept_no then emp_no."""
    base = fresh_dir(spark, "secondary-sort-join")
    _check(jobs.secondary_sort_join_job(spark, table_path(tables_dir, "employee_lines"),
                                        table_path(tables_dir, "department_lines"),
                                        base + "/out", base + "/rejected"))
    return read_tsv(spark, base + "/out", _JOIN_OUT)


def run_department_clustered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Joined employee rows,
    each department's rows together in one part file and sorted by emp_no; writes
    emp_no, first_name, gender, dept_name, dept_no."""
    out = fresh_dir(spark, "department-export") + "/out"
    _check(jobs.department_clustered_export(spark, table_path(tables_dir, "employee_lines"),
                                            table_path(tables_dir, "department_lines"), out))
    return read_clustered(spark, out, [*_JOIN_OUT, "dept_no"])


def run_delimited_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed employees as headerless tab-separated text and read them back."""
    out = fresh_dir(spark, "employees-tsv")
    parsed = employees.parse_employee_lines(_emp(spark, tables_dir))
    cols = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date",
            "dept_no"]
    write_tsv(parsed, cols, out)
    return read_tsv(spark, out, cols)


# ----------------------------------------------------------------- movies

def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "movie_lines")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "rating_lines")


def run_top_rated_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job into a fresh folder and returns what it wrote. Write per-movie
    averages (``title<TAB>avg``), then, only if that succeeded, the ``k`` greatest
    distinct averages (``avg<TAB>title``) descending. Rejected movie and rating lines
    are set aside."""
    base = fresh_dir(spark, "top-rated")
    _check(jobs.top_rated_movies_job(spark, table_path(tables_dir, "movie_lines"),
                                     table_path(tables_dir, "rating_lines"),
                                     base + "/averages", base + "/top", base + "/rejected"))
    return jobs.read_top_output(spark, base + "/top").coalesce(1).sortWithinPartitions(F.col("avg_rating").desc())


run_movie_average_ratings = _over(movies.movie_average_ratings, "movie_lines", "rating_lines")


def run_top_rated_from_saved_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the averages as the first step would, then run the second step alone."""
    base = fresh_dir(spark, "top-rated-restart")
    averages = movies.movie_average_ratings(_movies(spark, tables_dir),
                                            _ratings(spark, tables_dir))
    write_tsv(averages, ["title", "avg_rating"], base + "/averages")
    _check(jobs.top_rated_from_saved_averages(spark, base + "/averages", base + "/top"))
    return jobs.read_top_output(spark, base + "/top").coalesce(1).sortWithinPartitions(F.col("avg_rating").desc())


def run_top_rated_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` rows with the greatest average; ties ordered by movie id."""
    averages = movies.movie_average_ratings(_movies(spark, tables_dir),
                                            _ratings(spark, tables_dir))
    return movies.top_rated_keep_ties(averages)


run_top_rated_per_genre = _over(movies.top_rated_per_genre, "movie_lines", "rating_lines")
run_genre_average_ratings = _over(movies.genre_average_ratings, "movie_lines", "rating_lines")
run_unrated_movies = _over(movies.unrated_movies, "movie_lines", "rating_lines")
run_orphan_ratings = _over(movies.orphan_ratings, "movie_lines", "rating_lines")
run_ratings_with_titles = _over(movies.ratings_with_titles, "movie_lines", "rating_lines")
run_ratings_by_release_year = _over(movies.ratings_by_release_year, "movie_lines", "rating_lines")


def run_parse_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current catalogue and the set-aside lines; return the catalogue."""
    base = fresh_dir(spark, "movies-current")
    _check(jobs.parse_movies_job(spark, table_path(tables_dir, "movie_lines"),
                                 base + "/catalogue", base + "/rejected"))
    return spark.read.parquet(base + "/catalogue")


run_quarantine_movie_lines = _over(movies.quarantine_movie_lines, "movie_lines")
run_duplicate_movie_ids = _over(movies.duplicate_movie_ids, "movie_lines")
run_shared_titles = _over(movies.shared_titles, "movie_lines")


# ---------------------------------------------------------------- ratings

def _parsed_ratings(spark: SparkSession, tables_dir: str) -> str:
    out = fresh_dir(spark, "ratings-parsed")
    _check(jobs.parse_ratings_job(spark, table_path(tables_dir, "rating_lines"), out))
    return out


def run_parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed ratings and the quarantine in one pass; return the typed rows."""
    return jobs.read_rating_split(spark, _parsed_ratings(spark, tables_dir), "valid")


def run_quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed ratings and the quarantine in one pass; return the quarantine."""
    return jobs.read_rating_split(spark, _parsed_ratings(spark, tables_dir), "rejected")


run_rating_lines_without_headers = _over(ratings.rating_lines_without_headers, "rating_lines")
run_rating_file_timeline = _over(ratings.rating_file_timeline, "rating_lines")
run_late_rating_lines = _over(ratings.late_rating_lines, "rating_lines")


def run_latest_rating_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all rating lines to an empty current-ratings table and return it."""
    base = fresh_dir(spark, "ratings-current")
    _check(jobs.apply_ratings_job(spark, table_path(tables_dir, "rating_lines"), None,
                                  base + "/v1"))
    return jobs.read_current_ratings(spark, base + "/v1")


run_movie_average_current_ratings = _over(ratings.movie_average_current_ratings, "rating_lines")
run_movie_rating_stats = _over(ratings.movie_rating_stats, "rating_lines")
run_user_activity_summary = _over(ratings.user_activity_summary, "rating_lines")
run_ratings_per_month = _over(ratings.ratings_per_month, "rating_lines")
run_user_rating_sessions = _over(ratings.user_rating_sessions, "rating_lines")
run_movie_rating_trend = _over(ratings.movie_rating_trend, "rating_lines")
run_rating_history = _over(history.rating_history, "rating_lines")
run_user_retention = _over(history.user_retention, "rating_lines")
run_weighted_rating_sample = _over(history.weighted_rating_sample, "rating_lines")
run_rating_distribution_per_movie = _over(ratings.rating_distribution_per_movie, "rating_lines")
run_approx_distinct_users_per_movie = _over(ratings.approx_distinct_users_per_movie, "rating_lines")
run_approx_median_rating_per_movie = _over(ratings.approx_median_rating_per_movie, "rating_lines")


# ------------------------------------------------------------------ files

def run_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source file of the given line tables: lines and bytes."""
    return files.file_inventory({n: _t(spark, tables_dir, n) for n in LINE_TABLES})


def run_whole_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file: its lines in offset order, each ending in LF."""
    return files.whole_file_contents({n: _t(spark, tables_dir, n)
                                      for n in ("movie_lines", "department_lines")})
