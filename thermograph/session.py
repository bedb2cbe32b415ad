"""Session helpers: a local session for development and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CONF = "spark.sql.shuffle.partitions"
COALESCE_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Shuffle partitions that hold about ``rows_per_task`` rows each, but no fewer than configured."""
    return max(int(spark.conf.get(SHUFFLE_CONF)), -(-rows // rows_per_task))


@contextmanager
def shuffle_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> Iterator[None]:
    """Let every shuffle that runs inside the block have ``tasks_for`` partitions, so that tasks don't grow with the data.

    Spark would merge them again by their compressed size, which says little about sorted rows that repeat
    their keys. Results must be written or checkpointed inside the block; afterwards the session is as before.
    """
    before = {name: spark.conf.get(name) for name in (SHUFFLE_CONF, COALESCE_CONF)}
    spark.conf.set(SHUFFLE_CONF, str(tasks_for(spark, rows, rows_per_task)))
    spark.conf.set(COALESCE_CONF, "false")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def local_session(cores: int = 8, app_name: str = "thermograph", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs assume: UTC session time, AQE on, UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh local folder is created and
    registered, so development runs work; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="thermograph-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
