"""Lapsed users against cutting all ratings at once, with late files and restarts."""

from __future__ import annotations

import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from linewise.streaming import visits
from lines import line_table

DAY = 86_400


def slow_visits(times):
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= 1800:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


def test_visits_do_not_depend_on_the_order_of_arrival():
    draw = random.Random(1)
    for _ in range(200):
        times = [draw.randrange(30_000) for _ in range(draw.randint(1, 40))]
        kept, rest = ([], [], []), list(times)
        while rest:
            n = draw.randint(1, 8)
            kept, rest = visits.merge_visits(kept, np.array(rest[:n]), 1800), rest[n:]
        assert list(zip(*kept, strict=True)) == slow_visits(times)


def test_reports_come_early_and_late_ratings_withdraw_them(spark):
    base = tempfile.mkdtemp(prefix="linewise-stream-")

    def arrive(name, ratings):
        """Land a file of made-up ratings (user, second) and take it in."""
        lines = line_table(spark, {name: ["userId,movieId,rating,timestamp", "9,1,NA,5"]
                                   + [f"{user},1,3.0,{at}" for user, at in ratings]})
        lines.withColumn("landing_file", F.lit(name)).write.mode("append").partitionBy("landing_file") \
            .parquet(base + "/landing")
        for _ in range(2):  # the second run finds nothing new
            visits.lapsed_users_stream(spark, base + "/landing", base + "/state", base + "/out")
        found = visits.read_lapsed_users(spark, base + "/out").selectExpr(
            "user_id", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "ratings", "unix_seconds(returned_at)")
        return sorted(map(tuple, found.collect()))

    assert arrive("a", [("1", 0), ("1", 1800), ("1", 1800), ("1", 5000), ("2", 100 * DAY)]) == [("1", 5000, 5000, 1, None)]
    # A later rating ends the silence, and another user's silence goes on to the latest time.
    assert arrive("b", [("1", 200 * DAY)]) == [("1", 5000, 5000, 1, 200 * DAY), ("2", 100 * DAY, 100 * DAY, 1, None)]
    # Late ratings join the first two visits and fill user 1's silence, and shorten that of user 2.
    assert arrive("c", [("1", 3400), ("1", 89 * DAY), ("1", 150 * DAY), ("2", 111 * DAY)]) == []
