"""Users who fall silent, reported while their ratings still arrive.

A visit is a stretch of a user's ratings without a long gap. The stream keeps each user's
visits as state and merges arriving ratings into them, however late they come: a late
rating may lengthen a visit, join two of them or open one of its own. Each batch
publishes the visits of the users that it changed. A user lapses after a visit if nothing
follows it for long enough, so reading the visits gives the current reports, and one that
a late rating disproves is gone with the next read.

A user's state grows with the number of visits, not of ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linewise.functions.fields import epoch_seconds_to_timestamp
from linewise.plans.ratings import SESSION_GAP_SECONDS
from linewise.sources import records as rec
from linewise.streaming.landing import (BATCH_BYTES, change_writer, fold_changes, read_landing,
                                        read_latest_values, run_until_caught_up)

SILENCE_SECONDS = 90 * 86_400

VISITS = "starts array<long>, ends array<long>, ratings array<long>"


def merge_visits(visits: tuple, seconds: np.ndarray, gap: int) -> tuple[list, list, list]:
    """(starts, ends, ratings) of the visits after ratings at ``seconds`` have come in."""
    times, n = np.unique(seconds, return_counts=True)
    starts, ends, ratings = (np.append(np.array(old, np.int64), new)
                             for old, new in zip(visits, (times, times, n), strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends, ratings = starts[order], np.maximum.accumulate(ends[order]), ratings[order]
    first = np.append(0, np.flatnonzero(starts[1:] - ends[:-1] > gap) + 1)
    return (starts[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist(),
            np.add.reduceat(ratings, first).tolist())


def _keep_visits(user: tuple, ratings: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    visits = state.get if state.exists else ([], [], [])
    for part in ratings:
        visits = merge_visits(visits, part["rated_seconds"].to_numpy(), SESSION_GAP_SECONDS)
    state.update(visits)
    yield pd.DataFrame([(user[0], *visits)], columns=["user_id", "starts", "ends", "ratings"])


def lapsed_users_stream(spark: SparkSession, landing_dir: str, state_dir: str, output_dir: str,
                        batch_bytes: int = BATCH_BYTES) -> None:
    """Take in all rating files that have arrived and publish the users' visits.

    Called again, also after a stop, it resumes from the checkpoint in ``state_dir``.
    """
    ratings = rec.valid_ratings(read_landing(spark, landing_dir, batch_bytes))
    visits = (ratings.select("user_id", "rated_seconds").groupBy("user_id")
              .applyInPandasWithState(_keep_visits, f"user_id string, {VISITS}", VISITS, "update",
                                      GroupStateTimeout.NoTimeout))
    run_until_caught_up(
        visits.writeStream.outputMode("update").trigger(availableNow=True)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/visits")
        .foreachBatch(change_writer(output_dir)).start())
    fold_changes(spark, output_dir, ["user_id"])


def read_lapsed_users(spark: SparkSession, output_dir: str,
                      silence: int = SILENCE_SECONDS) -> DataFrame:
    """One row for each time a user was silent for over ``silence`` seconds after a visit.

    ``returned_at`` is the user's next rating. Without one, the silence lasts until the
    latest rating of any user so far.
    """
    users = read_latest_values(spark, output_dir, ["user_id"])
    now = users.agg(F.max(F.array_max("ends"))).first()[0]
    visits = users.select("user_id", F.posexplode(F.arrays_zip("starts", "ends", "ratings")).alias("i", "visit"),
                          "starts").withColumn("next", F.get("starts", F.col("i") + 1))
    lapses = visits.where(F.coalesce("next", F.lit(now)) - F.col("visit.ends") > silence)

    def at(seconds: str):
        return epoch_seconds_to_timestamp(F.col(seconds).cast("string"))
    return lapses.select("user_id", at("visit.starts").alias("visit_start"), at("visit.ends").alias("visit_end"),
                         F.col("visit.ratings").alias("ratings"), at("next").alias("returned_at"))
