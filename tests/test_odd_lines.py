"""Lines that are rare but allowed: all of them are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from linewise.plans import jobs, ratings, words
from linewise.sources import records as rec
from linewise.sources.sinks import read_clustered, write_clustered
from lines import line_table

# CR, next line, line separator and paragraph separator do not end a line.
SEPARATORS = ["\r", "\u0085", " ", " "]
TITLE = "t" * 60_000


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="linewise-odd-")


@pytest.mark.parametrize("line, expected", [
    (",Title (1999),Drama", ("", "Title (1999)", "Drama", "valid", None)),
    (",,", ("", "", "", "valid", None)),
    (f'1,"{TITLE}, The",War', ("1", f"{TITLE}, The", "War", "valid", None)),
    ('1,"' + '""' * 5000 + '",War', ("1", '"' * 5000, "War", "valid", None)),
    ('1,"' + '""' * 5000 + ",War", (None, None, None, "rejected", "unclosed_quote")),
    ('2,"A" B,Drama', ("2", '"A" B', "Drama", "valid", None)),
    ('3,"A\r",Drama\r', ("3", "A\r", "Drama\r", "valid", None)),
    ("4", (None, None, None, "rejected", "too_few_fields")),
])
def test_movie_lines(spark, line, expected):
    row = rec.movie_records(line_table(spark, {"m.csv": [line]})).first()
    assert (row.kind, row.reason) == expected[3:]
    if row.kind == "valid":
        assert (row.movie_id, row.title, row.genres_text) == expected[:3]


def test_words_with_line_separators_survive_the_job(spark, folder):
    tokens = [f"a{s}b" for s in SEPARATORS[1:]] + [SEPARATORS[1], "plain"]
    lines = line_table(spark, {"a.txt": [" ".join(tokens), tokens[0]]})
    lines.write.parquet(folder + "/lines.parquet")
    result = jobs.word_count_job(spark, folder + "/lines.parquet", folder + "/out")
    got = {r.word: r["count"] for r in jobs.read_count_output(spark, folder + "/out").collect()}
    assert got == {r.word: r["count"] for r in words.word_counts(lines).collect()}
    assert got[tokens[0]] == 2 and len(got) == 5
    assert result.counters == {"with_special_character": 5, "without_special_character": 1}


def test_saved_titles_with_line_separators(spark, folder):
    saved = [(f"One{s}Two\tThree", i + 0.5) for i, s in enumerate(SEPARATORS[1:])] + [("", 9.0)]
    text = spark.createDataFrame([(f"{t}\t{a}",) for t, a in saved], "value string")
    text.write.text(folder + "/averages")
    jobs.top_rated_from_saved_averages(spark, folder + "/averages", folder + "/top", k=3)
    top = jobs.read_top_output(spark, folder + "/top").orderBy(F.desc("avg_rating")).collect()
    assert [(r.title, r.avg_rating) for r in top] == [saved[3], saved[2], saved[1]]


def test_counts_and_ratings_end_where_the_line_ends(spark):
    counts = rec.count_records(line_table(spark, {"c": ["w\t12\r", "w\t12", "w\t12\u0085"]}))
    assert [r.valid for r in counts.orderBy("byte_offset").collect()] == [False, True, False]
    lines = [f"1,2,3.5,100,x{s}y" for s in SEPARATORS] + ["1,2,3.5,100\r"]
    kinds = rec.rating_records(line_table(spark, {"r": lines})).orderBy("byte_offset").collect()
    assert [r.kind for r in kinds] == ["valid"] * 4 + ["rejected"]


def test_a_time_that_is_no_timestamp_keeps_its_line(spark):
    far = 1_600_000_000_000_000
    lines = line_table(spark, {"r.csv": ["1,2,3.0,50", f"1,2,4.0,{far}", "1,2,5.0,100", "1,3,1.0,60"]})
    parsed = {r.rating: r.rated_at for r in ratings.parse_rating_lines(lines).collect()}
    assert parsed[4.0] is None and parsed[3.0] is not None and len(parsed) == 4
    latest = {r.movie_id: (r.rating, r.versions)
              for r in ratings.latest_rating_per_user_movie(lines).collect()}
    assert latest == {"2": (4.0, 3), "3": (1.0, 1)}
    late = ratings.late_rating_lines(lines).orderBy("byte_offset").collect()
    assert [r.lag_seconds for r in late] == [far - 100, far - 60]
    assert [r.kind for r in jobs.split_rating_lines(rec.rating_records(lines)).collect()] == ["valid"] * 4


def test_sorted_counts_come_back_in_order_from_many_files(spark, folder, monkeypatch):
    from linewise.plans import dataset
    lines = line_table(spark, {"c": [f"w{i % 97}\t{i * 7919 % 1000}" for i in range(2000)]})
    lines.write.parquet(folder + "/count_lines.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(r["count"], r.word) for r in dataset.run_sort_word_count_job(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 2000 and rows == sorted(rows)


@pytest.mark.parametrize("keys", [9, 150_000])
def test_clustered_files_have_one_layout(spark, folder, keys):
    rows = spark.range(keys).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("n"))
    write_clustered(rows.unionByName(rows), "key", ["n"], ["key", "n"], 8, folder + "/out")
    back = read_clustered(spark, folder + "/out", ["key", "n"])
    parts = back.groupBy("part").agg(F.count_distinct("key").alias("keys"), F.count("*").alias("rows")).collect()
    assert sorted(r.part for r in parts) == list(range(8))
    assert sum(r.rows for r in parts) == 2 * keys and sum(r["keys"] for r in parts) == keys
    assert max(r["keys"] for r in parts) - min(r["keys"] for r in parts) <= 1


def test_a_stopped_ratings_update_leaves_no_table(spark, folder, monkeypatch):
    lines = folder + "/r.parquet"
    line_table(spark, {"r.csv": ["1,2,3.0,50", "1,2,4.0,60"]}).write.parquet(lines)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publish_folder", stop)
        assert jobs.apply_ratings_job(spark, lines, None, folder + "/v1").status == 1
    assert not jobs.path_exists(spark, folder + "/v1")
    assert jobs.apply_ratings_job(spark, lines, None, folder + "/v1").status == 0
    first = jobs.read_current_ratings(spark, folder + "/v1").collect()
    assert [(r.rating, r.versions) for r in first] == [(4.0, 2)]
    assert jobs.apply_ratings_job(spark, lines, folder + "/v1", folder + "/v2").status == 0
    assert jobs.read_current_ratings(spark, folder + "/v2").collect() == first


def test_totals_of_other_inputs_are_refused(spark, folder):
    line_table(spark, {"c": ["a\t1"]}).write.parquet(folder + "/c.parquet")
    line_table(spark, {"t": ["a b"]}).write.parquet(folder + "/t.parquet")
    line_table(spark, {"t": ["b"]}).write.parquet(folder + "/u.parquet")
    run = lambda corpus: jobs.incremental_word_count_job(spark, folder + "/c.parquet", folder + corpus,
                                                         folder + "/out")
    assert run("/t.parquet").counters == {"published": 1}
    assert run("/t.parquet").counters == {"published": 0}
    assert "other inputs" in run("/u.parquet").error
    got = {r.word: r["count"] for r in jobs.read_count_output(spark, folder + "/out").collect()}
    assert got == {"a": 2, "b": 1}


def test_timeline_and_activity_by_hand(spark):
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    lines = line_table(spark, {"a.csv": ["userId,movieId,rating,timestamp", "1,2,3.0,50", "1,3,4.0,20", "bad"],
                               "b.csv": ["2,2,5.0,70", "1,2,2.0,90"], "c.csv": ["userId"]})
    found = {r.file_name: (r.valid, r.headers, r.rejected, r.first_at, r.last_at)
             for r in ratings.rating_file_timeline(lines).collect()}
    epoch = {s: ratings.parse_rating_lines(lines).where(F.unix_seconds("rated_at") == s).first().rated_at
             for s in (20, 50, 70, 90)}
    assert found == {"a.csv": (2, 1, 1, epoch[20], epoch[50]), "b.csv": (2, 0, 0, epoch[70], epoch[90]),
                     "c.csv": (0, 1, 0, None, None)}
    users = {r.user_id: (r.ratings, r.movies, r.avg_rating, r.first_at, r.last_at)
             for r in ratings.user_activity_summary(lines).collect()}
    assert users == {"1": (3, 2, 3.0, epoch[20], epoch[90]), "2": (1, 1, 5.0, epoch[70], epoch[70])}
    assert at(20).year == 1970


def test_tenure_counts_completed_years(spark):
    from linewise.plans.employees import employee_tenure_by_department
    hired = ["2015-01-01", "2015-01-02", "2024-02-29", "2025-01-02", "2015-02-30", "2015-1-1"]
    staff = line_table(spark, {"e": [f"{i},1990-01-01,A,B,F,{h},d1" for i, h in enumerate(hired)]
                                    + ["9,1990-01-01,A,B,F,2000-06-01,"]})
    found = employee_tenure_by_department(staff, line_table(spark, {"d": ["d1,One"]}))
    assert {tuple(r) for r in found.collect()} == {("d1", "One", 3, 19 / 3, 0, 10), ("", "Not Found", 1, 24.0, 24, 24)}


def test_every_file_gets_a_department_that_has_employees(spark, tmp_path):
    departments = [(f"d{i}", f"Name {i}") for i in range(9)]
    employees = [(i, f"{i},1970-01-01,A,B,F,2000-01-01,d{i % 9}") for i in range(90) if i % 9 != 3]
    for name, rows in (("departments", [(i, ",".join(d)) for i, d in enumerate(departments)]),
                       ("employees", employees)):
        (spark.createDataFrame([("f", *r) for r in rows], "file_name string, byte_offset long, line string")
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    result = jobs.department_clustered_export(spark, f"{tmp_path}/employees.parquet",
                                              f"{tmp_path}/departments.parquet", f"{tmp_path}/out")
    assert result.status == 0 and len(list(tmp_path.glob("out/slot=*/part-*"))) == 8
