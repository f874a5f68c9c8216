"""Intermediate tables kept in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storewatch.session import new_state_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written once as a table and read back.

    Later steps neither repeat its work nor depend on an executor that may be
    lost, and the shuffle files that made it are removed as soon as it is written.
    """
    return _written(frame, new_state_dir(frame.sparkSession, name))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """`stored` for tables that only the steps inside the block need; they go when it ends."""
    root = new_state_dir(spark, "short-lived")
    try:
        yield lambda frame, name: _written(frame, f"{root}/{name}")
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
