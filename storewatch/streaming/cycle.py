"""The report jobs as they run in production: each keeps all of its tables.

A job reads the captures of its reports, parses each page once and brings the
tables in its state folder up to date: staging, history, daily tables, markers,
what was set aside, error events, alerts and the outcome ledger. Captures in the
ledger are skipped: running a job again on the same `state_dir` changes nothing,
and jobs may share one folder, one after the other. Without a `state_dir` a job
starts a new one in the session's checkpoint folder.

`storewatch.plans.jobs` has the same results as plain queries that write nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.plans import jobs
from storewatch.plans.inputs import Inputs
from storewatch.session import new_state_dir
from storewatch.streaming.ingest import apply_captures
from storewatch.streaming.jobs import open_tables
from storewatch.streaming.tables import MonitoringTables


def run_monitoring_cycle(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         window: tuple[str, str] | None = None, reports=None,
                         where: Column | None = None) -> MonitoringTables:
    """Apply a folder's captures as one batch and return all tables.

    `reports` limits the cycle to some reports, `where` to some captures, and
    `window` = ("07:00", "17:00") to those taken inside the daily collection
    window. `expire(as_of)` of the result deletes old history.
    """
    inputs = Inputs(spark, base_dir)
    captures = inputs.captures(reports)
    if where is not None:
        captures = captures.where(where)
    tables = open_tables(inputs, state_dir or new_state_dir(spark, "cycle"))
    return apply_captures(tables, captures, inputs.specs, window)


def transaction_lag_job(spark: SparkSession, base_dir: str, state_dir: str | None = None
                        ) -> DataFrame:
    """Lag history after the MTRAN and MSTRAN pages, failed cut-offs voided."""
    return run_monitoring_cycle(spark, base_dir, state_dir,
                                reports=schemas.TRANSACTION_REPORTS).lag_history()


def inventory_lag_job(spark: SparkSession, base_dir: str, state_dir: str | None = None
                      ) -> DataFrame:
    """Lag history after the STOCKOL pages (failures void nothing)."""
    return run_monitoring_cycle(spark, base_dir, state_dir, reports=["STOCKOL"]).lag_history()


def pos_audit_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily till exceptions after the POS pages."""
    return run_monitoring_cycle(spark, base_dir, state_dir, reports=["POS"]).pos_versions()


def kiosk_audit_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily kiosk exceptions after the KIOSK pages."""
    return run_monitoring_cycle(spark, base_dir, state_dir, reports=["KIOSK"]).kiosk_versions()


def monitoring_cycle_job(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         window: tuple[str, str] | None = None) -> DataFrame:
    """Outcome ledger after a full cycle over all five reports."""
    return run_monitoring_cycle(spark, base_dir, state_dir, window).ledger().select(
        "capture_id", "report", "region", "captured_at", "outcome", "data_rows", "valid_rows",
        "rejected_rows")


def error_events(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The error log after a full cycle; each event is recorded once."""
    return run_monitoring_cycle(spark, base_dir, state_dir).error_events()


def alert_outbox(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The alerts queued by a full cycle, each once."""
    return run_monitoring_cycle(spark, base_dir, state_dir).alert_outbox()


def all_clear_markers(spark: SparkSession, base_dir: str, state_dir: str | None = None
                      ) -> DataFrame:
    """Markers after the dialogs of the version reports, each also logged as an event."""
    dialogs = F.col("error").isNull() & F.col("dialog_text").isNotNull()
    return run_monitoring_cycle(spark, base_dir, state_dir, reports=schemas.VERSION_REPORTS,
                                where=dialogs).check_markers()


def legacy_two_feed_job(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                        as_of: str = "2026-02-15 00:00:00", days: int = 30) -> DataFrame:
    """Older variant: history stamped with the load time, then expired after `days`.

    Its staging keeps only a region's last page, whatever the feed. Both tables
    are computed anew from the folder's tables and replaced under `state_dir`.
    """
    root = state_dir or new_state_dir(spark, "two-feeds")
    jobs.legacy_staging(spark, base_dir).write.mode("overwrite").parquet(root + "/two_feed_staging")
    jobs.legacy_two_feed_job(spark, base_dir, as_of, days).write.mode("overwrite").parquet(root + "/two_feed_history")
    return spark.read.schema(schemas.LAG_HISTORY).parquet(root + "/two_feed_history")
