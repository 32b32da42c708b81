"""Skew-aware operators give the same rows as their plain forms."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from linewise.operators.joins import fits_broadcast, hot_keys, lookup_join, salted_join
from linewise.operators.ranking import top_k_distinct
from linewise.operators.windows import first_in_group, sequence_within_groups


def _skewed(spark, n=3000):
    # Invented rows: key "hot" holds a third of them, the rest spread out.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}", f"v{i}") for i in range(n)]
    return spark.createDataFrame(rows, "id long, key string, val string")


def test_hot_keys_finds_the_heavy_key(spark):
    assert hot_keys(_skewed(spark), "key", 0.1) == ["hot"]


def test_salted_join_equals_plain_join(spark):
    big = _skewed(spark)
    small = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two")],
                                  "key string, name string")
    for how in ("inner", "left", "left_anti"):
        plain = Counter(tuple(r) for r in big.join(small, "key", how).collect())
        salted = Counter(tuple(r) for r in salted_join(big, small, "key", how, 8, 0.1).collect())
        assert salted == plain, how


def test_lookup_join_broadcasts_only_small_sides(spark):
    big = _skewed(spark)
    small = spark.createDataFrame([("hot", "H")], "key string, name string")
    assert fits_broadcast(small, 10) and not fits_broadcast(big, 10)
    plan = lookup_join(big, small, "key", max_broadcast_rows=10)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    plan = lookup_join(big, small, "key", strategy="salted")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_sequence_matches_row_number(spark):
    df = _skewed(spark)
    got = sequence_within_groups(df, ["key"], ["val", "id"], partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy("val", "id")))
    assert Counter(tuple(r) for r in got.select("id", "key", "val", "seq").collect()) == \
        Counter(tuple(r) for r in want.select("id", "key", "val", "seq").collect())


def test_first_in_group_matches_window(spark):
    df = _skewed(spark, 600)
    got = {r.id: r.first_val for r in first_in_group(df, "key", ["val", "id"], ["val"]).collect()}
    w = Window.partitionBy("key").orderBy("val", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.f for r in df.withColumn("f", F.first("val").over(w)).collect()}
    assert got == want


def test_top_k_distinct_keeps_one_label_per_score(spark):
    df = spark.createDataFrame([("a", 1.0, "1"), ("b", 2.0, "2"), ("c", 2.0, "10"), ("d", None, "3")],
                               "label string, score double, id string")
    rows = [tuple(r) for r in top_k_distinct(df, "score", "label", "id", 5).collect()]
    assert rows == [(2.0, "b"), (1.0, "a")]


def test_shuffle_strategy_is_a_sort_merge_join(spark):
    big = _skewed(spark)
    small = spark.createDataFrame([("hot", "H"), ("k1", "one")], "key string, name string")
    joined = lookup_join(big, small, "key", how="left", strategy="shuffle")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    plain = Counter(tuple(r) for r in big.join(small, "key", "left").collect())
    assert Counter(tuple(r) for r in joined.collect()) == plain


def test_broadcast_check_bounds_bytes_too(spark):
    wide = spark.createDataFrame([("k", "x" * 5000)] * 10, "key string, name string")
    assert fits_broadcast(wide, 100, 1_000_000)
    assert not fits_broadcast(wide, 100, 10_000)


def test_previous_in_group_matches_lag(spark):
    from linewise.operators.windows import previous_in_group
    df = _skewed(spark, 900)
    got = {r.id: r.prev_val for r in previous_in_group(df, ["key"], ["val", "id"], ["val"]).collect()}
    w = Window.partitionBy("key").orderBy("val", "id")
    want = {r.id: r.p for r in df.withColumn("p", F.lag("val").over(w)).collect()}
    assert got == want


def test_sequence_keeps_rows_whose_group_is_null(spark):
    from linewise.operators.windows import previous_in_group
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", 3)], "g string, v int")
    got = sorted((r.g or "", r.v, r.seq) for r in
                 sequence_within_groups(df, ["g"], ["v"], partitions=3).collect())
    assert got == [("", 1, 1), ("", 2, 2), ("a", 3, 1), ("a", 5, 2)]
    prev = sorted((r.g or "", r.v, r.prev_v) for r in
                  previous_in_group(df, ["g"], ["v"], ["v"]).collect())
    assert prev == [("", 1, None), ("", 2, 1), ("a", 3, None), ("a", 5, 3)]
