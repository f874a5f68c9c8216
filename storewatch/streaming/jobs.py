"""Streaming jobs over a folder of tables: run the ingest, read a final table.

Each job streams `captures.parquet` of the folder through the ingest into the
folder's tables under the session's checkpoint folder, starting from the stored
tables of the same folder, and returns one of the resulting tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewatch.plans.inputs import Inputs
from storewatch.session import new_state_dir, standing_state_dir
from storewatch.sources.tables import table_path
from storewatch.streaming.ingest import capture_stream, start_ingest
from storewatch.streaming.notices import LagNotices, start_notices
from storewatch.streaming.tables import MONITORED, MonitoringTables

def open_tables(inputs: Inputs, state_dir: str) -> MonitoringTables:
    """The tables kept in `state_dir`, starting from those of the folder."""
    return MonitoringTables(inputs.spark, state_dir + "/tables",
                           {name: inputs.table(name) for name in MONITORED})


def standing_ingest(spark: SparkSession, base_dir: str) -> MonitoringTables:
    """Bring the folder's standing ingest up to date and return its tables.

    The state stays in the session's checkpoint folder, so a later application
    resumes it and reads only files that have arrived since.
    """
    return ingest_folder(spark, base_dir,
                         state_dir=standing_state_dir(spark, "monitoring", base_dir))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _captures_source(spark: SparkSession, base_dir: str, glob: str = "*.parquet") -> tuple[str, str]:
    """Folder and file pattern of the folder's `captures.parquet`, a file or a folder of files."""
    source = table_path(base_dir, "captures")
    return (source, glob) if _is_dir(spark, source) else (base_dir, "captures.parquet")


def ingest_folder(spark: SparkSession, base_dir: str, source_dir: str | None = None,
                  glob: str = "*.parquet", max_files_per_trigger: int | None = 1000,
                  state_dir: str | None = None) -> MonitoringTables:
    """Stream captures through the ingest until none are left; return the tables.

    Captures come from `source_dir` (a landing folder, sub-folders included)
    or else from the folder's `captures.parquet`, a file or a folder of files.
    The stored tables of `base_dir` are the starting state.
    """
    inputs = Inputs(spark, base_dir)
    recursive = source_dir is not None
    if source_dir is None:
        source_dir, glob = _captures_source(spark, base_dir, glob)
    root = state_dir or new_state_dir(spark, "ingest")
    tables = open_tables(inputs, root)
    stream = capture_stream(spark, source_dir, glob, max_files_per_trigger, recursive)
    query = start_ingest(spark, stream, tables, inputs.specs, root + "/checkpoint")
    query.awaitTermination()
    return tables


def stream_outcome_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome ledger maintained from the capture stream, one row per capture."""
    return standing_ingest(spark, base_dir).ledger().select(
        "capture_id", "report", "region", "cut_off", "captured_at", "outcome")


def stream_alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat alerts queued from the capture stream, each exactly once."""
    return standing_ingest(spark, base_dir).alert_outbox().select(
        "capture_id", "report", "region", "logged_at", "kind")


def stream_daily_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily POS exceptions kept current from the stream; late pages never win."""
    return standing_ingest(spark, base_dir).pos_versions()


def stream_lag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag history appended from the stream, failed cut-offs voided even when late."""
    return standing_ingest(spark, base_dir).lag_history()


def stream_hourly_feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid captures and valid lag rows per report and snapshot hour, from the stream."""
    return standing_ingest(spark, base_dir).hourly_feed_counts()


def capture_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final lag staging after ingesting the capture stream."""
    return standing_ingest(spark, base_dir).lag_staging()


def stream_lag_notices(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = 1000) -> DataFrame:
    """One notice when a store falls behind and one when it recovers, from the capture stream.

    The state stays in the session's checkpoint folder unless `state_dir` names
    another, so later runs read only what has arrived since.
    """
    root = state_dir or standing_state_dir(spark, "notices", base_dir)
    notices = LagNotices(spark, root)
    stream = capture_stream(spark, *_captures_source(spark, base_dir), max_files_per_trigger)
    start_notices(stream, notices, Inputs(spark, base_dir).specs, root + "/checkpoint").awaitTermination()
    return notices.current()
