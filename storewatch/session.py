"""Session helpers: a shared folder for checkpoints and job state."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Settings the jobs are tuned for. Pages are up to ~60 KB, so Arrow batches
# into the page reader are capped at 1000 rows (~60 MB) per batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply `RECOMMENDED_CONF` to a SparkSession builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`).

    On a cluster this must name shared storage, and it is read, never
    invented. Only a local-mode session without the setting gets a folder of
    its own, since there driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="storewatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables and state."""
    root = checkpoint_root(spark)
    return _join(root, f"storewatch-{name}-{uuid.uuid4().hex[:12]}")


def standing_state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder that keeps the state of one source, the same in every application.

    It lies in `spark.checkpoint.dir`. A local session without that setting has
    a folder of its own, so its state ends with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return _join(root, f"storewatch-{name}-{key}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


@contextmanager
def measured_joins(spark: SparkSession):
    """Inside, joins that run broadcast a side only after its size was measured.

    Spark's estimates start from file sizes. They miss the rows that `explode`
    adds or a checkpoint holds, and a side taken for small by mistake would go
    through the driver's memory.
    """
    estimated, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit, own = spark.conf.get(estimated), spark.conf.get(measured, None)
    spark.conf.set(measured, own or limit)
    spark.conf.set(estimated, "-1")
    try:
        yield
    finally:
        spark.conf.set(estimated, limit)
        if own is None:
            spark.conf.unset(measured)
        else:
            spark.conf.set(measured, own)


def materialize(df):
    """Write a small intermediate result once to the checkpoint folder and read it back.

    Used where one small result (such as the latest page per key) feeds two
    branches of a plan: the pages behind it are read once, and the result
    survives the loss of an executor. Never a machine-local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
