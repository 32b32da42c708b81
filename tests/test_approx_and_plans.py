"""Approximate queries stay within their stated error; plans stay in the JVM."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from linewise.plans import dataset, ratings, words
from linewise.sources.lines import load_table
from locations import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_users_within_ten_percent(spark, tables):
    est = ratings.approx_distinct_users_per_movie(load_table(spark, tables, "rating_lines"))
    exact = ratings.movie_rating_stats(load_table(spark, tables, "rating_lines"))
    rows = est.join(exact.select("movie_id", "users", F.col("ratings").alias("n")), "movie_id") \
        .collect()
    assert rows and all(abs(r.users_estimate - r.users) <= 0.1 * r.users for r in rows)
    assert all(r.ratings == r.n for r in rows)


def test_vocabulary_estimate_within_five_percent(spark, tables):
    corpus = load_table(spark, tables, "corpus_lines")
    est = words.approx_vocabulary_size(corpus).first()
    exact = words.vocabulary_size(corpus).first()
    assert est.tokens == exact.tokens
    assert abs(est.distinct_estimate - exact.distinct_words) <= 0.05 * exact.distinct_words


def test_heavy_hitters_bounds(spark, tables):
    corpus = load_table(spark, tables, "corpus_lines")
    exact = {r.word: r["count"] for r in words.word_counts(corpus).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in words.approx_heavy_hitter_words(corpus).collect()}
    assert {w for w, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert all(exact[w] >= 0.0025 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.2 * exact[w] for w in got)


def test_median_rank_within_one_percent(spark, tables):
    lines = load_table(spark, tables, "rating_lines")
    from linewise.sources import records as rec
    values = rec.scored_ratings(lines).groupBy("movie_id").agg(
        F.sort_array(F.collect_list("rating")).alias("v"))
    med = ratings.approx_median_rating_per_movie(lines)
    for r in med.join(values, "movie_id").collect():
        n = len(r.v)
        target = math.ceil(n / 2)
        slack = max(1, math.floor(0.01 * n))
        ranks = [i + 1 for i, x in enumerate(r.v) if x == r.median_rating]
        assert r.ratings == n and any(abs(k - target) <= slack for k in ranks)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("run", [dataset.run_word_count_by_file, dataset.run_top_words,
                                 dataset.run_ratings_with_titles, dataset.run_movie_rating_stats,
                                 dataset.run_late_rating_lines, dataset.run_top_rated_per_genre,
                                 dataset.run_employee_department_history,
                                 dataset.run_parse_movie_lines])
def test_no_python_in_plans(spark, tables, run):
    plan = _plan(run(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)
