"""Session settings and the shared working folder.

Jobs that write intermediate folders (saved averages, round trips, snapshots)
place them under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at runtime, skewed shuffle joins are split, times are read
# and printed in UTC, and Spark removes checkpoint files once the checkpointed
# data is no longer referenced.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for large inputs on ``total_cores`` executor cores.

    Splits and shuffle partitions aim at ``partition_bytes`` each; the
    initial shuffle partition count is a few waves of the cores, and adaptive
    execution merges small partitions and splits skewed ones at run time.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
    }


def build_session(app_name: str = "linewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate outputs.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    checkpoint folder already set on the context, and makes it the context's
    checkpoint folder. A local-mode session without one gets a temporary
    folder; a cluster session without one raises, since a machine-local
    folder would break there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a local
        # temporary folder serves it.
        path = tempfile.mkdtemp(prefix="linewise-")
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Checkpoint ``df`` into the shared folder, cutting its lineage.

    The rows are written once and read back, so every later use sees the
    same rows even if executors are lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, label: str):
    """``df`` written once as a Parquet table in the shared folder and read back.

    Columns are compressed there, so large tables take far less room than checkpointed.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish_folder(spark: SparkSession, staging: str, final: str) -> bool:
    """Move a completely written ``staging`` folder to ``final`` in one rename.

    Readers of ``final`` see nothing or the whole folder. Returns False, and
    leaves both folders as they are, when ``final`` already exists (an earlier
    run published it).
    """
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")
    return True


def staging_dir(final: str) -> str:
    """A new sibling folder of ``final`` for this run's attempt at writing it."""
    base = final.rstrip("/")
    head, _, name = base.rpartition("/")
    return f"{head}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
