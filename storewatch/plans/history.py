"""Jobs over the stored lag history: summaries, sequences, scans, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewatch.operators import lag_stats
from storewatch.plans.inputs import Inputs


def _history(spark, base_dir) -> DataFrame:
    return Inputs(spark, base_dir).table("lag_history")


def lag_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots, rows, distinct stores and lag statistics per region, feed, day."""
    return lag_stats.lag_daily_summary(_history(spark, base_dir))


def chronic_lagging_stores(spark: SparkSession, base_dir: str, min_share: float = 0.5
                           ) -> DataFrame:
    """Stores lagging in at least `min_share` of their region's snapshots of a feed."""
    return lag_stats.chronic_lagging_stores(_history(spark, base_dir), min_share)


def top_lagging_stores(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k stores lagging in the most snapshots per feed and day, all regions."""
    return lag_stats.top_lagging_stores(_history(spark, base_dir), k)


def lag_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive snapshots in which a store-warehouse pair lags."""
    return lag_stats.lag_episodes(_history(spark, base_dir))


def hourly_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagging rows by hour of day of the snapshot, per feed."""
    return lag_stats.hourly_lag_profile(_history(spark, base_dir))


def warehouse_lag_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagging rows rolled up to warehouses per region and day."""
    return lag_stats.warehouse_lag_rollup(_history(spark, base_dir))


def cutoff_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds held by each stored snapshot; exposes cut-offs missing a feed."""
    return lag_stats.cutoff_completeness(_history(spark, base_dir))


def feed_recovery_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovered lag episodes and their recovery minutes per region, feed and day."""
    return lag_stats.feed_recovery_time(_history(spark, base_dir))


def lag_streak_escalations(spark: SparkSession, base_dir: str, min_snapshots: int = 6
                           ) -> DataFrame:
    """One escalation per store and feed lagging `min_snapshots` snapshots in a row."""
    return lag_stats.lag_streak_escalations(_history(spark, base_dir), min_snapshots)


def lag_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores that started or stopped lagging between consecutive snapshots."""
    return lag_stats.lag_transitions(_history(spark, base_dir))


def history_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-01-20 12:00:00"
                  ) -> DataFrame:
    """The snapshot in force at `as_of` for each region and feed."""
    return lag_stats.history_as_of(_history(spark, base_dir), as_of)


def history_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows stored more than once, with their number of copies."""
    return lag_stats.history_duplicate_rows(_history(spark, base_dir))


def store_row_share(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k stores holding most history rows and their share of all rows."""
    return lag_stats.store_row_share(_history(spark, base_dir), k)


def lag_bucket_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag minutes in fixed buckets per feed."""
    return lag_stats.lag_bucket_distribution(_history(spark, base_dir))


def history_scan(spark: SparkSession, base_dir: str, feed: str | None = "MSTRAN",
                 start: str = "2026-01-05 00:00:00", end: str = "2026-01-12 00:00:00"
                 ) -> DataFrame:
    """History of one feed (None = all) for cut-offs in [start, end), few columns."""
    return lag_stats.history_scan(_history(spark, base_dir), feed, start, end)


def retention_horizon(spark: SparkSession, base_dir: str, as_of: str = "2026-02-15 00:00:00",
                      days: int = 30) -> DataFrame:
    """The retention horizon and how many history rows it would expire and keep."""
    return lag_stats.retention_summary(_history(spark, base_dir), as_of, days)
