"""Snapshot maintenance: staging, cut-off history, daily tables, markers.

Each operation is a pure function `(stored state, new input) -> new state`
over DataFrames with bag semantics (repeated rows are kept). Deletes are
expressed as anti joins on small key sets (which AQE turns into broadcast
joins at run time when they are small), appends as `unionByName`.

When many captures are applied at once the result equals applying them in
time order: for staging and the daily tables the latest accepted capture per
key wins, chosen on the captures themselves (so a header-only grid, which has
no rows, still wins and empties its key). History differs: every accepted
capture adds its rows under its own cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.functions.times import retention_horizon
from storewatch.session import materialize

STAGING_COLS = [f.name for f in schemas.LAG_STAGING.fields]
HISTORY_COLS = [f.name for f in schemas.LAG_HISTORY.fields]
POS_COLS = [f.name for f in schemas.POS_VERSIONS.fields]
KIOSK_COLS = [f.name for f in schemas.KIOSK_VERSIONS.fields]
MARKER_COLS = [f.name for f in schemas.CHECK_MARKERS.fields]


def _ts(v):
    if hasattr(v, "isoformat"):
        v = v.isoformat(sep=" ")
    return F.lit(str(v)).cast("timestamp_ntz")


def latest_capture(captures: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the capture with the greatest captured_at, then capture_id.

    Returns the keys and `capture_id`. A plain aggregation: partial
    aggregation on each task bounds the shuffle to one row per key per task,
    however many captures a hot key holds.
    """
    return (captures.groupBy(*keys)
                    .agg(F.max_by("capture_id", F.struct("captured_at", "capture_id"))
                         .alias("capture_id")))


def latest_page_rows(pages: DataFrame, keys: list[str], rows_col: str = "rows") -> DataFrame:
    """Per key, the rows carried by its latest page, exploded.

    `pages` has one row per capture with the keys, captured_at, capture_id and
    an array of row structs. `max_by` keeps one page per key in each task's
    partial aggregate, so the shuffle is bounded by keys x tasks x page size
    and each page is read once. Keys whose latest page has no rows stay in
    the result with a null row, so callers can tell "replaced by nothing".
    """
    latest = pages.groupBy(*keys).agg(
        F.max_by(rows_col, F.struct("captured_at", "capture_id")).alias("_rows"))
    return materialize(latest.select(*keys, F.explode_outer("_rows").alias("_row")))


def replace_feed_from_pages(staging: DataFrame, pages: DataFrame) -> DataFrame:
    """`replace_feed` for parsed pages carrying their valid rows in `rows`."""
    latest = latest_page_rows(pages, ["region", "report"])
    replaced_keys = latest.select("region", F.lower("report").alias("feed_key")).distinct()
    kept = (staging.withColumn("feed_key", F.lower("feed"))
                   .join(replaced_keys, ["region", "feed_key"], "left_anti")
                   .select(*STAGING_COLS))
    new = latest.where(F.col("_row").isNotNull()).select("region", "_row.*")
    return kept.unionByName(new.select(*STAGING_COLS))


def replace_all_from_pages(staging: DataFrame, pages: DataFrame) -> DataFrame:
    """`replace_all` for parsed pages carrying their valid rows in `rows`."""
    latest = latest_page_rows(pages, ["region"])
    kept = staging.join(latest.select("region").distinct(), "region", "left_anti")
    new = latest.where(F.col("_row").isNotNull()).select("region", "_row.*")
    return kept.select(*STAGING_COLS).unionByName(new.select(*STAGING_COLS))


def replace_day_from_pages(table: DataFrame, pages: DataFrame, columns: list[str]) -> DataFrame:
    """`replace_day` for accepted pages carrying their rows in `rows`.

    Row structs hold the cell columns; loaded_at and region come from the page.
    """
    keyed = pages.withColumn("load_date", F.to_date("captured_at"))
    latest = materialize(keyed.groupBy("region", "load_date").agg(
        F.max_by(F.struct("captured_at", "rows"), F.struct("captured_at", "capture_id"))
        .alias("_page")))
    kept = (table.withColumn("load_date", F.to_date("loaded_at"))
                 .join(latest.select("region", "load_date"), ["region", "load_date"],
                       "left_anti")
                 .select(*columns))
    new = (latest.select("region", F.col("_page.captured_at").alias("loaded_at"),
                         F.explode("_page.rows").alias("_row"))
                 .select("_row.*", "loaded_at", "region"))
    return kept.unionByName(new.select(*columns))


# -- staging -------------------------------------------------------------------

def replace_feed(staging: DataFrame, valid_rows: DataFrame, grid_captures: DataFrame
                 ) -> DataFrame:
    """Replace each region's staged rows of a feed with its latest page's rows.

    `grid_captures`: captures with outcome grid (capture_id, report, region,
    captured_at). `valid_rows`: loadable rows with capture_id and the staging
    columns. Stored rows match a report when their feed equals it ignoring
    case. Regions and feeds without a grid capture keep their rows.
    """
    latest = latest_capture(grid_captures, ["region", "report"])
    replaced_keys = latest.select("region", F.lower("report").alias("feed_key"))
    kept = (staging.withColumn("feed_key", F.lower("feed"))
                   .join(replaced_keys, ["region", "feed_key"], "left_anti")
                   .select(*STAGING_COLS))
    new = valid_rows.join(latest.select("capture_id"), "capture_id", "left_semi")
    return kept.unionByName(new.select(*STAGING_COLS))


def replace_all(staging: DataFrame, valid_rows: DataFrame, grid_captures: DataFrame
                ) -> DataFrame:
    """Each region's staging becomes the rows of its latest page of any feed."""
    latest = latest_capture(grid_captures, ["region"])
    kept = staging.join(latest.select("region"), "region", "left_anti").select(*STAGING_COLS)
    new = valid_rows.join(latest.select("capture_id"), "capture_id", "left_semi")
    return kept.unionByName(new.select(*STAGING_COLS))


# -- history -------------------------------------------------------------------

def promote_snapshot(history: DataFrame, staging: DataFrame, feed: str, cut_off
                     ) -> DataFrame:
    """Append one feed's staged rows to history under `cut_off`, dropping status.

    The snapshot (feed, cut_off) is overwritten, not doubled, so promoting
    twice equals promoting once. Regions without staged rows of the feed keep
    what history has of them.
    """
    cut = _ts(cut_off)
    same_snapshot = (F.lower(F.col("feed")) == F.lower(F.lit(feed))) & (F.col("cut_off") == cut)
    new = (staging.where(F.lower(F.col("feed")) == F.lower(F.lit(feed)))
                  .withColumn("cut_off", cut).select(*HISTORY_COLS))
    regions = new.select(F.col("region").alias("staged_region")).distinct()
    kept = history.join(regions, same_snapshot & F.col("region").eqNullSafe(F.col("staged_region")),
                        "left_anti")
    return kept.select(*HISTORY_COLS).unionByName(new)


def promote_all(history: DataFrame, staging: DataFrame, as_of) -> DataFrame:
    """Append every staged row, of every feed and status, stamped `as_of`."""
    new = staging.withColumn("cut_off", _ts(as_of)).select(*HISTORY_COLS)
    return history.select(*HISTORY_COLS).unionByName(new)


def append_captured_rows(history: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Append valid rows of many captures, each under its capture's cut-off."""
    return history.select(*HISTORY_COLS).unionByName(valid_rows.select(*HISTORY_COLS))


def voided_pairs(captures: DataFrame) -> DataFrame:
    """(region, cut_off) of every failed transaction-lag poll (MTRAN, MSTRAN)."""
    return (captures.where(F.col("report").isin(*schemas.TRANSACTION_REPORTS)
                           & F.col("error").isNotNull() & F.col("cut_off").isNotNull())
                    .select("region", "cut_off").distinct())


def rollback_snapshot(history: DataFrame, voided: DataFrame) -> DataFrame:
    """Delete history rows of every feed at exactly the voided (region, cut_off)."""
    return history.join(voided.select("region", "cut_off"), ["region", "cut_off"],
                        "left_anti").select(*HISTORY_COLS)


def expire_history(history: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Keep rows with a null cut-off or a cut-off at or after as_of - days."""
    horizon = retention_horizon(as_of, days)
    return history.where(F.col("cut_off").isNull() | (F.col("cut_off") >= horizon))


# -- daily version tables ----------------------------------------------------------

def replace_day(table: DataFrame, new_rows: DataFrame, accepted_captures: DataFrame,
                columns: list[str]) -> DataFrame:
    """Replace each region-day's rows with those of its latest accepted page.

    `accepted_captures`: (capture_id, region, captured_at) of accepted grid
    captures. The day is the calendar day of captured_at; stored rows are
    matched on the day of loaded_at. Other region-days stay.
    """
    keyed = accepted_captures.withColumn("load_date", F.to_date("captured_at"))
    latest = latest_capture(keyed, ["region", "load_date"])
    kept = (table.withColumn("load_date", F.to_date("loaded_at"))
                 .join(latest.select("region", "load_date"), ["region", "load_date"],
                       "left_anti")
                 .select(*columns))
    new = new_rows.join(latest.select("capture_id"), "capture_id", "left_semi")
    return kept.unionByName(new.select(*columns))


# -- all-clear markers -------------------------------------------------------------

def device_of(report_col="report"):
    rc = F.col(report_col) if isinstance(report_col, str) else report_col
    return F.when(rc == "POS", "pos").when(rc == "KIOSK", "kiosk")


def mark_all_clear(markers: DataFrame, all_clear: DataFrame, once_per_day: bool = False
                   ) -> DataFrame:
    """Record an all-clear marker for every dialog answer.

    `all_clear`: captures with outcome all_clear (report, region, captured_at).
    By default, stored markers of that region, device and day whose status is
    AMAN (any case) are removed and one marker (note AMAN, status DONE) is
    added per capture, so DONE markers pile up during a day. With
    `once_per_day`, every stored marker of that region, device and day is
    replaced by a single marker at the latest dialog time.
    """
    ac = all_clear.select(device_of().alias("device"), "region",
                          F.col("captured_at").alias("loaded_at"))
    ac = ac.withColumn("day", F.to_date("loaded_at"))
    keys = ac.select("region", "device", "day").distinct()
    stored = markers.withColumn("day", F.to_date("loaded_at"))
    if once_per_day:
        kept = stored.join(keys, ["region", "device", "day"], "left_anti")
        new = ac.groupBy("region", "device", "day").agg(F.max("loaded_at").alias("loaded_at"))
    else:
        kept = stored.join(keys.withColumn("_hit", F.lit(True)),
                           ["region", "device", "day"], "left")
        kept = kept.where(~(F.coalesce(F.col("_hit"), F.lit(False))
                            & F.coalesce(F.lower("status") == "aman", F.lit(False))))
        new = ac
    new = new.select("device", "loaded_at", F.lit("AMAN").alias("note"),
                     F.lit("DONE").alias("status"), "region")
    return kept.select(*MARKER_COLS).unionByName(new)
