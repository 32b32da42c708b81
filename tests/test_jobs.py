"""Path-to-path jobs: outputs, exit status, refusal to overwrite, file layout."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linewise.plans import dataset, jobs, words
from linewise.sources.lines import table_path
from locations import data_root


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="linewise-job-")


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_word_count_job_reports_counters(spark, small, out_dir):
    result = jobs.word_count_job(spark, table_path(small, "corpus_lines"), out_dir + "/out")
    assert result.status == 0
    written = jobs.read_count_output(spark, out_dir + "/out")
    total = written.agg(F.sum("count")).first()[0]
    assert result.counters["with_special_character"] + \
        result.counters["without_special_character"] == total
    row = words.token_class_counts(spark.read.parquet(table_path(small, "corpus_lines"))).first()
    assert result.counters["with_special_character"] == row.with_special_character


def test_jobs_refuse_an_existing_output(spark, small, out_dir):
    first = jobs.word_count_job(spark, table_path(small, "corpus_lines"), out_dir + "/out")
    again = jobs.word_count_job(spark, table_path(small, "corpus_lines"), out_dir + "/out")
    assert (first.status, again.status) == (0, 1)
    assert "exists" in again.error


def test_missing_input_fails_with_status_one(spark, out_dir):
    result = jobs.sort_word_count_job(spark, out_dir + "/nothing-here", out_dir + "/out")
    assert result.status == 1


def test_top_rated_job_writes_both_outputs(spark, small, out_dir):
    result = jobs.top_rated_movies_job(spark, table_path(small, "movie_lines"),
                                       table_path(small, "rating_lines"), out_dir + "/avg",
                                       out_dir + "/top", out_dir + "/rejected")
    assert result.status == 0
    top = [r.value for r in spark.read.text(out_dir + "/top").collect()]
    scores = [float(v.split("\t", 1)[0]) for v in top]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == len(scores) <= 30
    assert spark.read.text(out_dir + "/avg").count() > 0
    rejected = spark.read.text(out_dir + "/rejected").count()
    assert rejected > 0


def test_clustered_export_keeps_each_department_in_one_sorted_file(spark, small):
    rows = dataset.run_department_clustered_export(spark, small).collect()
    parts = defaultdict(set)
    for r in rows:
        parts[r.dept_no].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert all(0 <= r.part < 8 for r in rows)


def test_secondary_sort_output_is_sorted_inside_each_file(spark, small, out_dir):
    result = jobs.department_clustered_export(spark, table_path(small, "employee_lines"),
                                              table_path(small, "department_lines"),
                                              out_dir + "/out")
    assert result.status == 0
    files = [os.path.join(d, f) for d, _, names in os.walk(out_dir + "/out")
             for f in names if f.startswith("part-")]
    assert len(files) == 8
    for path in files:
        with open(path, "rb") as fh:
            keys = [tuple(line.split(b"\t")[i] for i in (4, 0)) for line in fh.read().splitlines()]
        assert keys == sorted(keys)


def test_delimited_round_trip_keeps_rows(spark, small):
    back = dataset.run_delimited_round_trip(spark, small)
    parsed = dataset.run_parse_employee_lines(spark, small).drop("file_name", "byte_offset")
    assert back.exceptAll(parsed).count() == 0 and parsed.exceptAll(back).count() == 0


def test_rating_parse_job_counts_every_line(spark, small, out_dir):
    result = jobs.parse_ratings_job(spark, table_path(small, "rating_lines"), out_dir + "/out")
    assert result.status == 0
    total = spark.read.parquet(table_path(small, "rating_lines")).count()
    c = result.counters
    assert c["accepted"] + c["headers"] + c["rejected"] == total
    assert jobs.read_rating_split(spark, out_dir + "/out", "valid").count() == c["accepted"]
    assert jobs.read_rating_split(spark, out_dir + "/out", "rejected").count() == c["rejected"]


def test_merge_counts_job_counts_skipped_lines(spark, small, out_dir):
    result = jobs.merge_counts_job(spark, table_path(small, "count_lines"), out_dir + "/totals",
                                   out_dir + "/rejected")
    assert result.status == 0
    total = spark.read.parquet(table_path(small, "count_lines")).count()
    assert result.counters["merged"] + result.counters["skipped"] == total
    assert spark.read.text(out_dir + "/rejected").count() == result.counters["skipped"]


def test_incremental_merge_publishes_once(spark, small, out_dir):
    args = (table_path(small, "count_lines"), table_path(small, "corpus_lines"), out_dir + "/v2")
    first = jobs.incremental_word_count_job(spark, *args)
    again = jobs.incremental_word_count_job(spark, *args)
    assert (first.status, first.counters["published"]) == (0, 1)
    assert (again.status, again.counters["published"]) == (0, 0)
    totals = jobs.read_count_output(spark, out_dir + "/v2")
    assert totals.count() == totals.select("word").distinct().count() > 0


def test_command_line_exit_status(spark, small, out_dir, capsys):
    from linewise.__main__ import main
    args = ["--conf", "spark.sql.shuffle.partitions=5", "word-count",
            table_path(small, "corpus_lines"), out_dir + "/cli"]
    assert main(args) == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "with_special_character" in capsys.readouterr().out
    assert main(args) == 1


def test_text_inputs_give_the_same_counts(spark, small, out_dir):
    from linewise.sources.lines import read_lines
    from linewise.sources.sinks import write_tsv
    lines = spark.read.parquet(table_path(small, "count_lines"))
    write_tsv(lines, ["line"], out_dir + "/text")
    assert jobs.merge_counts_job(spark, out_dir + "/text", out_dir + "/a").status == 0
    assert jobs.merge_counts_job(spark, table_path(small, "count_lines"), out_dir + "/b").status == 0
    a = jobs.read_merged_counts(spark, out_dir + "/a")
    b = jobs.read_merged_counts(spark, out_dir + "/b")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert read_lines(spark, out_dir + "/text", "text").count() == lines.count()


def test_applying_ratings_in_batches_equals_applying_them_once(spark, out_dir):
    from lines import line_table
    from linewise.plans import ratings as rating_plans
    # Invented rating files: a re-rating, a repeated line and a late line.
    a = line_table(spark, {"r/a.csv": ["userId,movieId,rating,timestamp", "1,5,3.0,100",
                                       "1,5,4.0,300", "2,5,2.0,50"]})
    b = line_table(spark, {"r/b.csv": ["1,5,5.0,200", "2,5,2.0,50", "3,6,1.0,10"]})
    for name, df in (("a", a), ("b", b), ("all", a.unionByName(b))):
        df.write.parquet(f"{out_dir}/{name}.parquet")
    j = jobs.apply_ratings_job
    assert j(spark, out_dir + "/a.parquet", None, out_dir + "/t1").status == 0
    assert j(spark, out_dir + "/b.parquet", out_dir + "/t1", out_dir + "/t2").status == 0
    assert j(spark, out_dir + "/all.parquet", out_dir + "/t2", out_dir + "/t3").status == 0
    assert j(spark, out_dir + "/all.parquet", None, out_dir + "/once").status == 0
    rows = lambda p: sorted(tuple(r) for r in jobs.read_current_ratings(spark, p).collect())
    assert rows(out_dir + "/t2") == rows(out_dir + "/t3") == rows(out_dir + "/once")
    want = sorted(tuple(r) for r in rating_plans.latest_rating_per_user_movie(
        a.unionByName(b)).collect())
    assert rows(out_dir + "/once") == want


def test_command_line_applies_ratings_from_nothing(spark, small, out_dir):
    from linewise.__main__ import main
    lines = table_path(small, "rating_lines")
    assert main(["apply-ratings", lines, "-", out_dir + "/t1"]) == 0
    assert main(["apply-ratings", lines, out_dir + "/t1", out_dir + "/t2"]) == 0
    first = jobs.read_current_ratings(spark, out_dir + "/t1")
    second = jobs.read_current_ratings(spark, out_dir + "/t2")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
