"""Where jobs put intermediate and built tables.

All scratch output goes below the session's checkpoint directory, which on a
cluster must be a shared folder (``spark.checkpoint.dir``). A local session
without one gets a fresh temporary folder, so tests and single-machine runs
work unchanged; a cluster session without one is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint directory."""
    return f"{checkpoint_root(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """The folder of that name, which a later application with the same settings finds again.

    It lies below ``spark.checkpoint.dir``; without that setting it lasts as
    long as the session's own checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{configured.rstrip('/')}/starmart/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later plans start from the files, so a lost executor costs no earlier
    work, and Spark knows the table's true size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Session settings these jobs are designed for on a cluster. The library
# reads, and does not change, the session's settings (streams excepted,
# see ``streaming.survey``); apply these when building the session.
RECOMMENDED_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions, and turn joins to broadcast when a side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits and shuffle width sized so a task's share fits in memory;
    # raise the shuffle partitions with the data (about one per 256 MB shuffled).
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    # Large streaming de-duplication state lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended(builder, overrides: dict[str, str] | None = None):
    """Return ``builder`` with the recommended settings (and ``overrides``) applied."""
    for key, value in {**RECOMMENDED_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
