"""Snapshots where a region has unusually many lagging stores.

Each (region, feed) snapshot's count of distinct lagging stores is compared
with the mean and spread of its own previous `window` snapshots (a trailing
window over the small per-snapshot table, ordered by cut-off). A snapshot is
flagged when enough history exists, its count is at least `min_excess`
stores above the mean and `z` standard deviations out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch.operators.lag_stats import normalised


def lag_anomalies(history: DataFrame, window: int = 28, min_history: int = 7, z: float = 3.0,
                  min_excess: int = 3) -> DataFrame:
    norm = normalised(history)
    per_snap = (norm.groupBy("region", "feed", "cut_off")
                    .agg(F.countDistinct("store_code").alias("stores"),
                         F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("region", "feed").orderBy("cut_off").rowsBetween(-window, -1)
    out = (per_snap.withColumn("baseline_n", F.count("stores").over(w))
                   .withColumn("baseline_mean", F.avg("stores").over(w))
                   .withColumn("baseline_std", F.stddev_samp("stores").over(w)))
    spread = F.greatest(F.coalesce("baseline_std", F.lit(0.0)), F.lit(1.0))
    out = out.withColumn("z_score", (F.col("stores") - F.col("baseline_mean")) / spread)
    flagged = ((F.col("baseline_n") >= min_history)
               & (F.col("stores") - F.col("baseline_mean") >= min_excess)
               & (F.col("z_score") >= z))
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False))).select(
        "region", "feed", "cut_off", "stores", "row_count", "baseline_n", "baseline_mean",
        "baseline_std", "z_score", "flagged")
