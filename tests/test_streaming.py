"""Streaming jobs resume from their checkpoint and count every file once."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from linewise.plans import words
from linewise.sources import records as rec
from linewise.streaming import jobs
from lines import line_table


def _land(df, landing):
    (df.withColumn("landing_file", F.regexp_replace("file_name", "[^A-Za-z0-9._-]", "_"))
     .write.mode("append").partitionBy("landing_file").parquet(landing))


def test_word_count_stream_resumes_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="linewise-stream-")
    first = line_table(spark, {"a.txt": ["dog cat", "Dog"], "b.txt": ["owl"]})
    second = line_table(spark, {"c.txt": ["cat cat", ""]})
    _land(first, base + "/landing")
    jobs.word_count_stream(spark, base + "/landing", base + "/state", base + "/out")
    _land(second, base + "/landing")
    jobs.word_count_stream(spark, base + "/landing", base + "/state", base + "/out")
    jobs.word_count_stream(spark, base + "/landing", base + "/state", base + "/out")
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, base + "/out").collect()}
    want = {r.word: r["count"]
            for r in words.word_counts(first.unionByName(second)).collect()}
    assert got == want == {"dog": 2, "cat": 3, "owl": 1}
    changes = spark.read.parquet(base + "/out")
    last = changes.agg(F.max("batch")).first()[0]
    assert [(r.word, r["count"]) for r in changes.where(F.col("batch") == last).collect()] == \
        [("cat", 3)]


def test_rating_split_stream_puts_each_line_in_one_side(spark):
    base = tempfile.mkdtemp(prefix="linewise-stream-")
    # Invented rating lines: a header, valid lines and rejected ones.
    lines = line_table(spark, {"r1.csv": ["userId,movieId,rating,timestamp", "1,2,3.5,10",
                                          "1,2,NA,11", "3,4"],
                               "r2.csv": ["5,6,4.0,12", ""]})
    _land(lines, base + "/landing")
    jobs.rating_quarantine_stream(spark, base + "/landing", base + "/state", base + "/out")
    jobs.rating_quarantine_stream(spark, base + "/landing", base + "/state", base + "/out")
    written = spark.read.parquet(base + "/out")
    got = Counter((r.file_name, r.byte_offset, r.kind) for r in written.collect())
    want = Counter((r.file_name, r.byte_offset, r.kind)
                   for r in rec.rating_records(lines).where("kind != 'header'").collect())
    assert got == want and sum(got.values()) == 5


def test_hours_close_two_hours_after_their_end(spark):
    base = tempfile.mkdtemp(prefix="linewise-stream-")
    # Invented ratings. The first file moves the clock to 5:00 and so closes the
    # hours that end by 3:00; the second file brings one line for hour 0 too late.
    waves = [{"a.csv": ["1,1,4.0,100", "1,2,2.0,18000"]},
             {"b.csv": ["2,1,5.0,200", "2,2,3.0,15000", "2,3,1.0,18100", "2,3,1.0,30000"]}]
    for wave in waves:
        _land(line_table(spark, wave), base + "/landing")
        jobs.hourly_ratings_stream(spark, base + "/landing", base + "/state", base + "/out")
    found = spark.read.parquet(base + "/out").select(
        (F.unix_seconds("hour_start") / 3600).cast("int").alias("hour"), "ratings", "avg_rating")
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 4.0), (4, 1, 3.0), (5, 2, 1.5)]


def test_movie_averages_do_not_depend_on_arrival(spark):
    base = tempfile.mkdtemp(prefix="linewise-stream-")
    # Invented: three movies with the same ratings, arriving in different orders.
    values = ["3.7", "0.1", "2.3", "4.9", "1.1", "0.7"]
    waves = [{f"{w}.csv": [f"1,{m},{values[(i * (m + 1) + w * 3) % 6]},0" for m in (0, 4, 6)
                           for i in range(6)] + ["broken"]} for w in range(2)]
    for wave in waves:
        _land(line_table(spark, wave), base + "/landing")
        jobs.movie_averages_stream(spark, base + "/landing", base + "/state", base + "/out",
                                   base + "/quarantine", batch_bytes=1)
    catalogue = line_table(spark, {"m.csv": ["movieId,title,genres", "4,Four,War"]})
    rows = jobs.read_movie_averages(spark, base + "/out", catalogue).collect()
    assert {(r.movie_id, r.title, r.ratings) for r in rows} == {("0", "", 12), ("4", "Four", 12), ("6", "", 12)}
    assert len({r.avg_rating for r in rows}) == 1
    assert spark.read.parquet(base + "/quarantine").count() == 2
