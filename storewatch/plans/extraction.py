"""Jobs that read captured pages: grids, outcomes, bound rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import bind, capture_stats, events, filters, grid, pages
from storewatch.plans.inputs import Inputs


def grid_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every <tr> of every page's report grid, as cleaned cell texts."""
    return grid.grid_rows(Inputs(spark, base_dir).parsed())


def capture_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per poll attempt: failed, all_clear, missing/empty grid, grid."""
    return grid.capture_outcomes(Inputs(spark, base_dir).parsed())


def header_row_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows that hold at least one <td> (header rows dropped)."""
    return grid.drop_header_rows(grid.grid_rows(Inputs(spark, base_dir).parsed()))


def lag_row_bind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag grid data rows bound by position to the staging columns, typed."""
    parsed = Inputs(spark, base_dir).parsed(schemas.LAG_REPORTS)
    bound = bind.bind_lag_rows(parsed)
    return bound.select("capture_id", "row_no", "cell_count",
                        *[n for n, _ in schemas.LAG_CELLS])


def _version_bind(spark, base_dir, report):
    parsed = Inputs(spark, base_dir).parsed([report])
    layout = schemas.POS_CELLS if report == "POS" else schemas.KIOSK_CELLS
    return bind.bind_version_rows(parsed, report).select(
        "capture_id", "row_no", "cell_count", *[n for n, _ in layout], "loaded_at", "region")


def pos_row_bind(spark: SparkSession, base_dir: str) -> DataFrame:
    """POS grid data rows bound to the till version columns, with load time."""
    return _version_bind(spark, base_dir, "POS")


def kiosk_row_bind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kiosk grid data rows bound in the kiosk page's cell order, with load time."""
    return _version_bind(spark, base_dir, "KIOSK")


def lag_row_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag rows that cannot be stored, with the first failing reason."""
    parsed = Inputs(spark, base_dir).parsed(schemas.LAG_REPORTS)
    _, bad = bind.split_rejected_rows(bind.bind_lag_rows(parsed))
    return bad.select("capture_id", "row_no", "report", "region",
                      F.col("reject_reason").alias("reason"), "cells")


def version_batch_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """POS and kiosk pages rejected whole because a row cannot be stored."""
    parsed = Inputs(spark, base_dir).parsed(schemas.VERSION_REPORTS)
    verdicts = bind.version_batch_verdicts(parsed)
    return verdicts.where(~F.col("accepted")).drop("accepted")


def cell_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cells whose text changes when edge white space is stripped."""
    inputs = Inputs(spark, base_dir)
    return grid.changed_cells(grid.parse_captures(inputs.captures(), inputs.specs, raw_text=True))


def capture_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures with replayed copies folded into one row and counted."""
    return capture_stats.capture_dedup(Inputs(spark, base_dir).captures())


def error_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures, missing grids, rejected rows/pages and dialogs as event rows."""
    inputs = Inputs(spark, base_dir)
    return events.error_events(inputs.parsed(), inputs.specs).drop("reason")


def alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat alerts for the events routed to a message, with title and text."""
    inputs = Inputs(spark, base_dir)
    return events.alert_outbox(events.error_events(inputs.parsed(), inputs.specs))


def capture_outcome_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poll outcomes counted per region, report and day."""
    return capture_stats.outcome_daily(Inputs(spark, base_dir).parsed())


def reject_reason_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lag rows per reason and rejected version pages, per report and day."""
    inputs = Inputs(spark, base_dir)
    evts = events.error_events(inputs.parsed(), inputs.specs)
    rejects = evts.where(F.col("kind").isin("rejected_row", "rejected_batch")).select(
        "report", F.to_date("logged_at").alias("day"),
        F.coalesce("reason", "kind").alias("reason"))
    return rejects.groupBy("report", "day", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def late_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures that arrived after a newer capture of the same region and report."""
    return capture_stats.late_captures(Inputs(spark, base_dir).captures())


def poll_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly polls (07-20) each region and report missed per day."""
    return capture_stats.poll_gaps(Inputs(spark, base_dir).captures())


def collection_window_filter(spark: SparkSession, base_dir: str, start: str = "07:00",
                             end: str = "17:00") -> DataFrame:
    """Captures taken inside the daily collection window [start, end)."""
    caps = capture_stats.distinct_captures(
        Inputs(spark, base_dir).captures(),
        ["capture_id", "report", "region", "cut_off", "captured_at"])
    return filters.in_collection_window(caps, "captured_at", start, end)


def poll_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from snapshot cut-off to page capture per region, lag report and day."""
    return capture_stats.poll_latency(Inputs(spark, base_dir).captures())


def snapshot_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag snapshot stamps per region with text forms and the reports under each."""
    return capture_stats.snapshot_stamps(Inputs(spark, base_dir).captures())


def voided_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots voided by failed transaction-lag polls and their retries."""
    inputs = Inputs(spark, base_dir)
    return capture_stats.voided_cutoffs(inputs.captures(), inputs.table("lag_history"))


def failed_poll_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls that brought no data, by cause: the connection, the login or a changed page."""
    inputs = Inputs(spark, base_dir)
    return pages.poll_causes(grid.page_details(inputs.captures(), inputs.specs))
