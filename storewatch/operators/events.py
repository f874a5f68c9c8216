"""Operational events as tables: the error log and the chat alert outbox.

Every failure, missing grid, rejected lag row, rejected version page and
all-clear dialog becomes one event row stamped with its capture time. Alerts
are the events worth a chat message, routed by report and kind; the message
itself is a row of the outbox table, to be delivered by whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import bind
from storewatch.sources.specs import ReportSpec, spec_lookup

EVENT_COLS = ["capture_id", "report", "region", "logged_at", "kind", "message"]

# Which event kinds raise a chat alert, per report. Transaction-lag reports
# only log; missing grids never alert.
ALERT_ROUTES = {
    "STOCKOL": ("rejected_row", "failed"),
    "POS": ("rejected_batch", "failed"),
    "KIOSK": ("dialog", "rejected_batch", "failed"),
}

# Fixed alert title per event kind.
ALERT_TITLES = {
    "failed": "Report poll failed",
    "rejected_row": "Report row rejected",
    "rejected_batch": "Report page rejected",
    "dialog": "All clear reported",
    "missing_grid": "Report grid missing",
}


def _event(kind: str, message) -> Column:
    return F.struct(F.lit(kind).alias("kind"), message.alias("message"),
                    F.lit(None).cast("string").alias("reason"))


def capture_event_array(specs: dict[str, ReportSpec]) -> Column:
    """array<struct<kind, message, reason>> of the events of one parsed capture."""
    outcome = F.col("outcome")
    empty = F.array().cast("array<struct<kind:string,message:string,reason:string>>")
    single = (
        F.when(outcome == "failed",
               F.array(_event("failed", F.concat(F.lit("poll failed: "), F.col("error")))))
        .when(outcome == "missing_grid",
              F.array(_event("missing_grid", F.concat(
                  F.lit("no table with id "),
                  F.coalesce(spec_lookup(specs, "grid_id"), F.lit("?")),
                  F.lit(" on the page")))))
        .when(outcome == "all_clear",
              F.array(_event("dialog", F.concat(F.lit("dialog: "), F.col("dialog_text")))))
        .otherwise(empty))
    rows = bind.numbered_data_rows()
    is_grid = outcome == "grid"
    judged = F.transform(rows, lambda s: F.struct(
        s["row_no"].alias("row_no"), s["cells"].alias("cells"),
        bind.lag_reason_of(s["cells"], F.col("report")).alias("reason")))
    row_events = F.transform(
        F.filter(judged, lambda s: s["reason"].isNotNull()),
        lambda s: F.struct(F.lit("rejected_row").alias("kind"),
                           F.concat(F.lit("row "), s["row_no"].cast("string"),
                                    F.lit(" rejected ("), s["reason"], F.lit("): "),
                                    F.array_join(s["cells"], " | ")).alias("message"),
                           s["reason"].alias("reason")))
    bad = F.filter(rows, lambda s: ~bind.version_row_ok(s["cells"], F.col("report")))
    batch_event = F.when(F.size(bad) > 0, F.array(_event("rejected_batch", F.concat(
        F.lit("page rejected: "), F.size(bad).cast("string"), F.lit(" of "),
        F.size(rows).cast("string"), F.lit(" rows cannot be stored, first at row "),
        F.array_min(F.transform(bad, lambda s: s["row_no"])).cast("string"))))).otherwise(empty)
    lag = F.col("report").isin(*schemas.LAG_REPORTS)
    version = F.col("report").isin(*schemas.VERSION_REPORTS)
    per_grid = (F.when(is_grid & lag, row_events)
                 .when(is_grid & version, batch_event)
                 .otherwise(empty))
    return F.concat(single, per_grid)


def error_events(parsed: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """One event per failure, missing grid, rejected lag row, rejected page and dialog.

    Events of a capture are built from its own parsed grid in one projection
    and exploded, so the pages are read once and nothing is shuffled.
    Columns: capture_id, report, region, logged_at (the capture time), kind,
    message, reason (the reject reason of a rejected lag row, else null).
    """
    return (parsed.select("capture_id", "report", "region",
                          F.col("captured_at").alias("logged_at"),
                          F.explode(capture_event_array(specs)).alias("_e"))
                  .select("capture_id", "report", "region", "logged_at", "_e.kind",
                          "_e.message", "_e.reason"))


def alert_route_filter():
    cond = F.lit(False)
    for report, kinds in ALERT_ROUTES.items():
        cond = cond | ((F.col("report") == report) & F.col("kind").isin(*kinds))
    return cond


def alert_title():
    pairs = []
    for kind, title in ALERT_TITLES.items():
        pairs += [F.lit(kind), F.lit(title)]
    return F.try_element_at(F.create_map(*pairs), F.col("kind"))


def alert_outbox(events: DataFrame) -> DataFrame:
    """Alerting events with their title and text (title, newline, message)."""
    routed = events.where(alert_route_filter())
    return routed.select(
        "capture_id", "report", "region", "logged_at", "kind",
        alert_title().alias("title"),
        F.concat(alert_title(), F.lit("\n"), F.col("message")).alias("text"),
    )
