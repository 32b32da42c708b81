"""Results do not depend on how many partitions a shuffle uses.

A per-task top list that is never merged, or a tie broken by arrival order,
would change its answer with the partition count; these queries must not.
"""

from __future__ import annotations

import os

import pytest

from linewise.plans import dataset as ds
from compare import rows_of_spark
from locations import data_root

QUERIES = [ds.run_top_rated_movies_job, ds.run_top_counts_per_file, ds.run_top_words,
           ds.run_employee_sequence_by_department, ds.run_first_in_department_carried,
           ds.run_late_rating_lines, ds.run_latest_rating_per_user_movie,
           ds.run_reduce_side_join_job, ds.run_top_rated_per_genre,
           ds.run_user_rating_sessions, ds.run_employee_department_history]


@pytest.mark.parametrize("run", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_for_any_partition_count(spark, run):
    tables = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of_spark(run(spark, tables)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
