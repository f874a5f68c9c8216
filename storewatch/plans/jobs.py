"""The report jobs: pages in, final tables out (pure form).

Every job reads each page once. Per-capture facts (rows that can load,
whether a version page is accepted, counts) are array expressions over the
capture's own grid, so they need no join back to the capture; choosing the
latest page per key is one `max_by` aggregation carrying that page's rows;
failed polls are found from capture metadata without reading html. The
streaming ingest in `storewatch.streaming` writes the same results to tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import bind, snapshots
from storewatch.plans.inputs import Inputs
from storewatch.sources import tables
from storewatch.plans.maintenance import accepted_version_pages, lag_pages, version_pages


def captured_lag_rows(parsed: DataFrame) -> DataFrame:
    """Every loadable row of every lag grid capture, with the capture's cut-off."""
    return (lag_pages(parsed)
            .select("capture_id", "report", "region", "cut_off", "captured_at",
                    F.explode("rows").alias("_row"))
            .select("capture_id", "report", "region", "cut_off", "captured_at", "_row.*"))


def lag_history_update(history: DataFrame, parsed: DataFrame, voided: DataFrame | None
                       ) -> DataFrame:
    """Stored history plus every valid row of every lag grid capture.

    When `voided` (region, cut_off) pairs are given, stored rows there are
    removed and no capture adds rows there.
    """
    added = snapshots.append_captured_rows(history, captured_lag_rows(parsed))
    if voided is None:
        return added
    return snapshots.rollback_snapshot(added, voided)


def transaction_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final lag history after the MTRAN and MSTRAN pages, failed cut-offs voided."""
    inputs = Inputs(spark, base_dir)
    voided = snapshots.voided_pairs(inputs.captures(schemas.TRANSACTION_REPORTS))
    return lag_history_update(inputs.table("lag_history"),
                              inputs.parsed(schemas.TRANSACTION_REPORTS), voided)


def inventory_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final lag history after the STOCKOL pages (failures void nothing)."""
    inputs = Inputs(spark, base_dir)
    return lag_history_update(inputs.table("lag_history"), inputs.parsed(["STOCKOL"]), None)


def version_table_update(table: DataFrame, parsed: DataFrame, report: str) -> DataFrame:
    cols = snapshots.POS_COLS if report == "POS" else snapshots.KIOSK_COLS
    return snapshots.replace_day_from_pages(table, accepted_version_pages(parsed, report), cols)


def pos_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final daily till exceptions after the POS pages."""
    inputs = Inputs(spark, base_dir)
    return version_table_update(inputs.table("pos_versions"), inputs.parsed(["POS"]), "POS")


def kiosk_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final daily kiosk exceptions after the KIOSK pages."""
    inputs = Inputs(spark, base_dir)
    return version_table_update(inputs.table("kiosk_versions"), inputs.parsed(["KIOSK"]),
                                "KIOSK")


def outcome_ledger(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per capture: outcome, data rows, valid and rejected rows, accepted.

    Lag rows are judged one by one; a version page counts all its rows valid
    when accepted and all rejected otherwise. Counts are 0 unless outcome is
    grid. One projection over the parsed captures: no shuffle, no join.
    """
    rows = bind.numbered_data_rows()
    is_grid = F.col("outcome") == "grid"
    is_lag = F.col("report").isin(*schemas.LAG_REPORTS)
    is_version = F.col("report").isin(*schemas.VERSION_REPORTS)
    lag_ok = F.size(F.filter(rows, lambda s: bind.lag_reason_of(s["cells"],
                                                                F.col("report")).isNull()))
    version_bad = F.size(F.filter(rows, lambda s: ~bind.version_row_ok(s["cells"],
                                                                      F.col("report"))))
    accepted = F.when(is_grid & is_version, version_bad == 0)
    data = F.when(is_grid, F.size(rows)).otherwise(0)
    valid = (F.when(~is_grid, 0).when(is_lag, lag_ok)
              .when(F.coalesce(accepted, F.lit(False)), data).otherwise(0))
    return parsed.select("capture_id", "report", "region", "cut_off", "captured_at", "outcome",
                         data.cast("int").alias("data_rows"),
                         valid.cast("int").alias("valid_rows"),
                         (data - valid).cast("int").alias("rejected_rows"),
                         accepted.alias("accepted"), *keep)


def monitoring_cycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome ledger of a full cycle over all five reports."""
    return outcome_ledger(Inputs(spark, base_dir).parsed()).select(
        "capture_id", "report", "region", "captured_at", "outcome", "data_rows", "valid_rows",
        "rejected_rows")


def legacy_two_feed_job(spark: SparkSession, base_dir: str, as_of: str = "2026-02-15 00:00:00",
                        days: int = 30) -> DataFrame:
    """Older variant: pages stamped with their load time, then 30-day expiry."""
    inputs = Inputs(spark, base_dir)
    rows = captured_lag_rows(inputs.parsed(schemas.TRANSACTION_REPORTS)) \
        .withColumn("cut_off", F.col("captured_at"))
    added = snapshots.append_captured_rows(inputs.table("lag_history"), rows)
    return snapshots.expire_history(added, as_of, days)


def legacy_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging left by the older variant: the last grid page's rows per region."""
    inputs = Inputs(spark, base_dir)
    return snapshots.replace_all_from_pages(
        inputs.table("lag_staging"), lag_pages(inputs.parsed(schemas.TRANSACTION_REPORTS)))


def rebuild_lag_history(parsed: DataFrame, voided: DataFrame) -> DataFrame:
    """History from pages alone: valid rows of lag grid captures, voided cut-offs out."""
    rows = captured_lag_rows(parsed).select(*snapshots.HISTORY_COLS)
    return snapshots.rollback_snapshot(rows, voided)


def lag_history_rebuild(spark: SparkSession, base_dir: str, target: str | None = None
                        ) -> DataFrame:
    """The whole lag history recomputed from captured lag pages (a backfill).

    With `target`, the result is written there partitioned by cut-off day,
    replacing any earlier rebuild, and read back.
    """
    inputs = Inputs(spark, base_dir)
    voided = snapshots.voided_pairs(inputs.captures(schemas.TRANSACTION_REPORTS))
    rebuilt = rebuild_lag_history(inputs.parsed(schemas.LAG_REPORTS), voided)
    if target is None:
        return rebuilt
    tables.write_lag_history(rebuilt, target, replace_all=True)
    return tables.read_lag_history(spark, target)


def rebuild_daily_exceptions(parsed: DataFrame) -> DataFrame:
    """Per device, region and day: rows of the latest accepted version page."""
    pages = version_pages(parsed).where("accepted")
    latest = (pages.withColumn("load_date", F.to_date("captured_at"))
                   .groupBy("report", "region", "load_date")
                   .agg(F.max_by(F.struct("captured_at", "rows"),
                                 F.struct("captured_at", "capture_id")).alias("_page")))
    return (latest.select(snapshots.device_of().alias("device"), "region", "load_date",
                          F.col("_page.captured_at").alias("loaded_at"),
                          F.explode("_page.rows").alias("_row"))
                  .select("device", "region", "load_date", "_row.store_code", "_row.program",
                          "_row.version", "_row.status", "loaded_at"))


def daily_exceptions_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily POS and kiosk exceptions for every day, from captured pages alone."""
    return rebuild_daily_exceptions(Inputs(spark, base_dir).parsed(schemas.VERSION_REPORTS))


def region_health(parsed: DataFrame) -> DataFrame:
    """Portal overview per region and day of capture, from one pass over the pages.

    Per capture, the distinct stores of its loadable lag rows are exploded
    (one row per capture when there are none); capture-level counts are taken
    from the first of those rows only, so nothing is counted twice.
    """
    lag_grid = (F.col("outcome") == "grid") & F.col("report").isin(*schemas.LAG_REPORTS)
    stores = F.when(lag_grid, F.array_distinct(
        F.transform(bind.valid_lag_row_array(), lambda r: r["store_code"])))
    led = outcome_ledger(parsed.withColumn("stores", stores), keep=("stores",))
    rows = led.select("*", F.posexplode_outer("stores").alias("pos", "store"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    outcome = F.col("outcome")

    def count_if(cond):
        return F.count(F.when(first & cond, 1))
    is_lag = F.col("report").isin(*schemas.LAG_REPORTS)
    return (rows.groupBy("region", F.to_date("captured_at").alias("day"))
                .agg(count_if(F.lit(True)).alias("polls"),
                     count_if(outcome == "failed").alias("failed"),
                     count_if(outcome == "missing_grid").alias("missing_grid"),
                     count_if(outcome == "empty_grid").alias("empty_grid"),
                     count_if(outcome == "all_clear").alias("all_clear"),
                     count_if(outcome == "grid").alias("grid_pages"),
                     F.coalesce(F.sum(F.when(first & is_lag, F.col("rejected_rows"))),
                                F.lit(0)).cast("long").alias("rejected_lag_rows"),
                     count_if(F.col("accepted") == F.lit(False)).alias("rejected_version_pages"),
                     F.countDistinct("store").alias("lagging_stores")))


def region_health_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls, outcomes, rejects and lagging stores per region and day."""
    return region_health(Inputs(spark, base_dir).parsed())
