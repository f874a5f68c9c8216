"""Estimates, clusters, a recurrence model, anomaly flags and a page round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewatch.operators import anomaly, approx, graph, recurrence, render
from storewatch.plans.inputs import Inputs


def approx_lagging_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct lagging stores per region, feed and day (HLL sketch)."""
    return approx.approx_lagging_stores(Inputs(spark, base_dir).table("lag_history"))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lag per feed and day."""
    return approx.approx_lag_quantiles(Inputs(spark, base_dir).table("lag_history"))


def approx_heavy_hitter_stores(spark: SparkSession, base_dir: str, support: float = 0.01
                               ) -> DataFrame:
    """Stores holding at least `support` of a feed's lag rows."""
    return approx.heavy_hitter_stores(Inputs(spark, base_dir).table("lag_history"), support)


def store_warehouse_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of stores linked through shared warehouse codes."""
    return graph.store_components(Inputs(spark, base_dir).table("lag_history"))


def lag_recurrence_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currently lagging store-feed pairs scored for lagging again next snapshot."""
    inputs = Inputs(spark, base_dir)
    return recurrence.lag_recurrence(inputs.table("lag_history"), inputs.table("lag_staging"))


def lag_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots with unusually many lagging stores for their region and feed."""
    return anomaly.lag_anomalies(Inputs(spark, base_dir).table("lag_history"))


def grid_page_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshots rendered to pages and read back, with any cell lost or changed."""
    inputs = Inputs(spark, base_dir)
    return render.grid_page_roundtrip(inputs.table("lag_history"), inputs.specs)
