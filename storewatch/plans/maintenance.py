"""Snapshot maintenance jobs in their pure form: stored state in, new state out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import bind, grid, snapshots
from storewatch.plans.inputs import Inputs


def lag_pages(parsed: DataFrame) -> DataFrame:
    """Lag grid captures with their loadable rows as an array (`rows`)."""
    return parsed.where((F.col("outcome") == "grid")
                        & F.col("report").isin(*schemas.LAG_REPORTS)).select(
        "capture_id", "report", "region", "captured_at", "cut_off",
        bind.valid_lag_row_array().alias("rows"))


def version_pages(parsed: DataFrame) -> DataFrame:
    """POS and KIOSK grid captures with `accepted` and their rows as an array.

    `rows` holds structs of the columns both version tables share (store_code,
    program, version, status); use `accepted_version_pages` for full rows.
    """
    pages = parsed.where((F.col("outcome") == "grid")
                         & F.col("report").isin(*schemas.VERSION_REPORTS))
    bad = F.filter(bind.numbered_data_rows(),
                   lambda s: ~bind.version_row_ok(s["cells"], F.col("report")))

    def common(report):
        return F.transform(bind.version_row_array(report), lambda r: F.struct(
            r["store_code"].alias("store_code"), r["program"].alias("program"),
            r["version"].alias("version"), r["status"].alias("status")))
    rows = F.when(F.col("report") == "POS", common("POS")).otherwise(common("KIOSK"))
    return pages.select("capture_id", "report", "region", "captured_at",
                        (F.size(bad) == 0).alias("accepted"), rows.alias("rows"))


def accepted_version_pages(parsed: DataFrame, report: str) -> DataFrame:
    """Accepted grid captures of one version report with their full rows as an array."""
    pages = parsed.where((F.col("outcome") == "grid") & (F.col("report") == report))
    bad = F.filter(bind.numbered_data_rows(),
                   lambda s: ~bind.version_row_ok(s["cells"], F.col("report")))
    return pages.where(F.size(bad) == 0).select(
        "capture_id", "report", "region", "captured_at",
        bind.version_row_array(report).alias("rows"))


def all_clear_captures(captures: DataFrame, specs) -> DataFrame:
    """Dialog answers of version reports: no error, a dialog, whatever it says.

    Read from capture metadata alone; the page itself is not needed.
    """
    from storewatch.sources.specs import spec_lookup
    clears = F.coalesce(spec_lookup(specs, "dialog_all_clear"), F.lit(False))
    return (captures.select("capture_id", "report", "region", "captured_at", "error",
                            "dialog_text")
                    .where(F.col("error").isNull() & F.col("dialog_text").isNotNull() & clears)
                    .dropDuplicates(["capture_id"]))


def feed_staging_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's staged rows of a feed replaced by its latest lag page's rows."""
    inputs = Inputs(spark, base_dir)
    parsed = inputs.parsed(schemas.LAG_REPORTS)
    return snapshots.replace_feed_from_pages(inputs.table("lag_staging"), lag_pages(parsed))


def staging_replace_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older variant: a region's whole staging replaced by its latest MTRAN/MSTRAN page."""
    inputs = Inputs(spark, base_dir)
    parsed = inputs.parsed(schemas.TRANSACTION_REPORTS)
    return snapshots.replace_all_from_pages(inputs.table("lag_staging"), lag_pages(parsed))


def snapshot_promote(spark: SparkSession, base_dir: str, feed: str = "MTRAN",
                     cut_off: str = "2026-02-02 07:00:00") -> DataFrame:
    """History plus one feed's staged rows under `cut_off` (idempotent)."""
    inputs = Inputs(spark, base_dir)
    return snapshots.promote_snapshot(inputs.table("lag_history"), inputs.table("lag_staging"),
                                      feed, cut_off)


def staging_promote_all(spark: SparkSession, base_dir: str, as_of: str = "2026-02-02 07:00:00"
                        ) -> DataFrame:
    """Older variant: history plus every staged row, stamped with the load time."""
    inputs = Inputs(spark, base_dir)
    return snapshots.promote_all(inputs.table("lag_history"), inputs.table("lag_staging"), as_of)


def snapshot_rollback(spark: SparkSession, base_dir: str) -> DataFrame:
    """History without the snapshots whose transaction-lag poll failed."""
    inputs = Inputs(spark, base_dir)
    voided = snapshots.voided_pairs(inputs.captures(schemas.TRANSACTION_REPORTS))
    return snapshots.rollback_snapshot(inputs.table("lag_history"), voided)


def history_expire(spark: SparkSession, base_dir: str, as_of: str = "2026-02-15 00:00:00",
                   days: int = 30) -> DataFrame:
    """History without rows older than `days` x 24 hours before `as_of`."""
    return snapshots.expire_history(Inputs(spark, base_dir).table("lag_history"), as_of, days)


def daily_version_replace(spark: SparkSession, base_dir: str, day: str = "2026-02-02"
                          ) -> DataFrame:
    """One day's POS rows replaced by that day's latest accepted POS page, per region."""
    inputs = Inputs(spark, base_dir)
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    caps = inputs.captures(["POS"]).where(
        (F.col("captured_at") >= start) & (F.col("captured_at") < F.date_add(start, 1)
                                           .cast("timestamp_ntz")))
    pages = accepted_version_pages(grid.parse_captures(caps, inputs.specs), "POS")
    return snapshots.replace_day_from_pages(inputs.table("pos_versions"), pages,
                                            snapshots.POS_COLS)


def all_clear_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markers after recording one all-clear marker per dialog answer."""
    inputs = Inputs(spark, base_dir)
    clears = all_clear_captures(inputs.captures(schemas.VERSION_REPORTS), inputs.specs)
    return snapshots.mark_all_clear(inputs.table("check_markers"), clears)


def all_clear_markers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markers keeping only the latest all-clear per device, region and day."""
    inputs = Inputs(spark, base_dir)
    clears = all_clear_captures(inputs.captures(schemas.VERSION_REPORTS), inputs.specs)
    return snapshots.mark_all_clear(inputs.table("check_markers"), clears, once_per_day=True)
