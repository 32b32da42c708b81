"""Small operators and readers on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from linewise.functions.fields import render_pair
from linewise.operators.aggregates import file_order, last_by_key
from linewise.operators.ranking import sort_by_count
from linewise.operators.sets import union_tagged
from linewise.sources import records as rec
from linewise.sources.delimited import key_value, split_by_position
from lines import line_table


def test_last_by_key_follows_file_order(spark):
    lines = line_table(spark, {"b.csv": ["d2,Newer"], "a.csv": ["d2,Old", "d2,Research"]})
    depts = rec.department_records(lines)
    got = last_by_key(depts, ["dept_no"], file_order(), ["dept_name"]).collect()
    assert [(r.dept_no, r.dept_name) for r in got] == [("d2", "Newer")]


def test_movie_and_rating_lines_drop_headers(spark):
    movies = line_table(spark, {"m.csv": ["movieId,title,genres",
                                          "5,Harbour Lights,War", "movieId,again,"]})
    cur = rec.current_movies(movies).first()
    assert (cur.movie_id, cur.title) == ("5", "Harbour Lights")
    ratings = line_table(spark, {"r.csv": ["userId,movieId,rating,timestamp",
                                           "8,5,2.5,77", "userId"]})
    assert [(r.movie_id, r.rating) for r in rec.scored_ratings(ratings).collect()] == [("5", 2.5)]


def test_split_by_position_with_and_without_quotes(spark):
    lines = line_table(spark, {"m.csv": ['3,"Long Road, The (2001)",Drama',
                                         '4,"A ""B"", C",X', "5"]})
    plain = {r.id: r.title for r in split_by_position(lines, ["id", "title"]).collect()}
    quoted = {r.id: r.title
              for r in split_by_position(lines, ["id", "title"], quoted=True).collect()}
    assert plain == {"3": '"Long Road', "4": '"A ""B""'}
    assert quoted == {"3": "Long Road, The (2001)", "4": 'A "B", C'}
    short = split_by_position(lines, ["id", "title"], keep_short=True).where("n_fields = 1")
    assert [(r.id, r.title) for r in short.collect()] == [("5", None)]


def test_key_value_cuts_at_first_tab(spark):
    lines = line_table(spark, {"part-r-00000": ["k\tv\tw", "solo"]})
    got = {r.key: r.value for r in key_value(lines).collect()}
    assert got == {"k": "v\tw", "solo": ""}


def test_sort_by_count_is_numeric(spark):
    df = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9)], "word string, count long")
    assert [(r["count"], r.word) for r in sort_by_count(df).collect()] == \
        [(9, "b"), (9, "c"), (10, "a")]


def test_union_tagged_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, n int")
    b = spark.createDataFrame([("y", "name")], "k string, label string")
    rows = union_tagged({"a": a, "b": b}).orderBy("source", "k").collect()
    assert [(r.source, r.k, r.n, r.label) for r in rows] == \
        [("a", "x", 1, None), ("a", "x", 1, None), ("b", "y", None, "name")]


def test_pairs_are_written_with_a_comma(spark):
    df = spark.createDataFrame([("d5", "10")], "a string, b string")
    assert df.select(render_pair(F.col("a"), F.col("b"))).first()[0] == "d5, 10"


def test_cluster_settings_scale_with_cores():
    from linewise.session import cluster_conf
    conf = cluster_conf(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.files.maxPartitionBytes"] == conf[
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
