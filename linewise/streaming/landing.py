"""Landing folders and published snapshots for streaming jobs.

Source files arrive in a landing folder as Parquet files of lines
(``file_name``, ``byte_offset``, ``line``), possibly in subfolders. A stream
reads up to a number of bytes of new files per micro-batch, so many small files
share a batch; Spark's checkpoint records which files were consumed, so a
restarted stream resumes where it stopped and never reads a file twice.

Results are published per batch: batch ``n`` writes into a fresh staging
folder and renames it to its final name. A batch that runs again after a
restart finds its folder already published (with the same rows) and leaves
it. Keyed results are published as changes (``<output>/batch=n`` holds the
keys updated by batch ``n``; readers take each key's latest value), so a batch
writes only what it changed. After each run the changes are folded into one table
under ``<output>_folded/upto=n``, so readers read that and the batches since. Small
results such as a top list are published whole (``<output>/version=n``; readers
take the greatest version).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.operators.aggregates import last_by_key
from linewise.session import path_exists, publish_folder, staging_dir

LINE_SCHEMA = "file_name string, byte_offset bigint, line string"


# Input that one micro-batch takes at most, but for a single larger file.
BATCH_BYTES = 1 << 30


def read_landing(spark: SparkSession, landing_dir: str,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of line rows from the Parquet files arriving in ``landing_dir``."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing_dir)
            .select("file_name", "byte_offset", "line"))


def _publisher(output_dir: str, part: str,
               build: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        final = f"{output_dir.rstrip('/')}/{part}={batch_id}"
        spark = batch.sparkSession
        if path_exists(spark, final):
            return
        staging = staging_dir(final)
        build(batch).write.parquet(staging)
        publish_folder(spark, staging, final)
    return write


def snapshot_writer(output_dir: str,
                    build: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing ``build(batch)`` whole as version ``batch_id``."""
    return _publisher(output_dir, "version", build)


def change_writer(output_dir: str, build: Callable[[DataFrame], DataFrame] = lambda b: b
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing the rows a batch changed as ``batch=n``."""
    return _publisher(output_dir, "batch", build)


def read_latest_values(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The current value of every key published by :func:`change_writer`: its
    row from the latest batch that changed it."""
    changes = spark.read.parquet(output_dir)
    folded_dir = _folded_dir(output_dir)
    if path_exists(spark, folded_dir):
        folded = spark.read.parquet(folded_dir)
        upto = folded.agg(F.max("upto")).first()[0]
        changes = (changes.where(F.col("batch") > upto)
                   .unionByName(folded.where(F.col("upto") == upto)
                                .withColumnRenamed("upto", "batch")))
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    return last_by_key(changes, keys, F.col("batch"), values)


def _folded_dir(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}_folded"


def fold_changes(spark: SparkSession, output_dir: str, keys: list[str]) -> None:
    """Write the current value of every key as one table, which
    :func:`read_latest_values` then reads in place of the batches it covers."""
    if not path_exists(spark, output_dir):
        return
    last = spark.read.parquet(output_dir).agg(F.max("batch")).first()[0]
    final = f"{_folded_dir(output_dir)}/upto={last}"
    if last is not None and not path_exists(spark, final):
        staging = staging_dir(final)
        read_latest_values(spark, output_dir, keys).write.parquet(staging)
        publish_folder(spark, staging, final)


def read_latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recent complete snapshot published under ``output_dir``.

    Staging folders live under ``_attempts``, which Spark's file listing skips.
    """
    versions = spark.read.parquet(output_dir)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to consume every file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
