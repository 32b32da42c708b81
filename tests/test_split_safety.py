"""Operators that cut files and groups into pieces give the undivided answer."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from linewise.operators.windows import prior_max_in_file, sequence_within_groups
from linewise.sources.lines import read_text_lines
from linewise.sources.sinks import write_tsv
from lines import line_table

SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_text_offsets_are_exact_across_many_splits(spark):
    # Invented lines of varied length, with multi-byte characters.
    rows = [("x" * (i % 37)) + ("é" * (i % 5)) + str(i) for i in range(3000)]
    table = line_table(spark, {"a.txt": rows[:2000], "b.txt": rows[2000:]})
    folder = tempfile.mkdtemp(prefix="linewise-text-") + "/files"
    for name in ("a.txt", "b.txt"):
        write_tsv(table.where(F.col("file_name") == name).coalesce(1)
                  .sortWithinPartitions("byte_offset"), ["line"], f"{folder}/file={name}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_text_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        got = {(r.file_name.split("/")[-2][len("file="):], r.byte_offset, r.line)
               for r in back.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(r.file_name, r.byte_offset, r.line) for r in table.collect()}
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]),
                          st.integers(0, 50)), min_size=1, max_size=300),
       st.integers(1, 9))
def test_sequence_equals_row_number(spark, rows, partitions):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)],
                               "g string, v int, id int")
    got = sequence_within_groups(df, ["g"], ["v", "id"], partitions=partitions)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(tuple(r) for r in got.select("id", "seq").collect()) == \
        sorted(tuple(r) for r in want.select("id", "seq").collect())


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(0, 1000)), min_size=1, max_size=200),
       st.integers(1, 400))
def test_prior_max_equals_running_window(spark, values, chunk):
    rows = [("f" if i % 7 else "g", i * 3, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, ts bigint")
    got = {(r.file_name, r.byte_offset): r.seen_max
           for r in prior_max_in_file(df, "ts", chunk_bytes=chunk).collect()}
    w = Window.partitionBy("file_name").orderBy("byte_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    want = {(r.file_name, r.byte_offset): r.m
            for r in df.withColumn("m", F.max("ts").over(w)).collect()}
    assert got == want


def test_recursive_reads_plain_subfolders(spark):
    from linewise.sources.lines import scan_text_lines
    table = line_table(spark, {"a.txt": ["one", "two"]})
    folder = tempfile.mkdtemp(prefix="linewise-text-") + "/files"
    write_tsv(table, ["line"], folder + "/nested/a")
    assert scan_text_lines(spark, folder).count() == 0
    assert scan_text_lines(spark, folder, recursive=True).count() == 2
    assert read_text_lines(spark, folder, recursive=True).count() == 2


def test_file_views_over_several_folders(spark):
    from linewise.plans.files import lines_per_file, scan_file_inventory, scan_whole_files
    base = tempfile.mkdtemp(prefix="linewise-text-")
    a = line_table(spark, {"a": ["one", "two", ""]})
    b = line_table(spark, {"b": ["héllo"]})
    write_tsv(a.coalesce(1), ["line"], base + "/a")
    write_tsv(b.coalesce(1), ["line"], base + "/b")
    counts = sorted(r.lines for r in lines_per_file(spark, base + "/a", base + "/b").collect())
    assert counts == [1, 3]
    lengths = sorted(r.length for r in scan_file_inventory(spark, base + "/a", base + "/b")
                     .collect())
    assert lengths == [7, 9]
    contents = sorted(r.content for r in scan_whole_files(spark, base + "/a", base + "/b")
                      .collect())
    assert contents == ["héllo\n", "one\ntwo\n\n"]
