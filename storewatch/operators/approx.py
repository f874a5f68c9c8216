"""Cheap estimates over a very large lag history.

* distinct lagging stores: a mergeable HLL sketch per group (DataSketches,
  lgConfigK=12, about 1.6% standard error; exact while a group's coupon list
  is small, which covers groups of up to a few hundred stores);
* lag quantiles: Spark's approximate percentile with a rank error of at most
  n / accuracy;
* heavy-hitter stores: one aggregation pass with map-side partial counts. The
  counts it reports are exact, which meets any error bound; memory per task
  is bounded by the number of distinct stores the task sees.

Sketch columns (`lagging_store_sketches`) can be stored per day and merged
later with `hll_union_agg`, so a year's estimate never rescans the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.operators.lag_stats import normalised

HLL_LG_K = 12
QUANTILE_ACCURACY = 10000


def lagging_store_sketches(history: DataFrame) -> DataFrame:
    norm = normalised(history)
    return (norm.groupBy("region", "feed", F.to_date("cut_off").alias("day"))
                .agg(F.hll_sketch_agg("store_code", HLL_LG_K).alias("stores_sketch")))


def approx_lagging_stores(history: DataFrame) -> DataFrame:
    return lagging_store_sketches(history).select(
        "region", "feed", "day",
        F.hll_sketch_estimate("stores_sketch").alias("stores_estimate"))


def approx_lag_quantiles(history: DataFrame) -> DataFrame:
    norm = normalised(history).where(F.col("lag_minutes").isNotNull())
    q = F.percentile_approx("lag_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (norm.groupBy("feed", F.to_date("cut_off").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select("feed", "day", "n",
                      F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


def heavy_hitter_stores(history: DataFrame, support: float = 0.01) -> DataFrame:
    norm = normalised(history, drop_null_cut_off=False)
    counts = norm.groupBy("feed", "store_code").agg(F.count(F.lit(1)).alias("rows_estimate"))
    totals = counts.groupBy("feed").agg(F.sum("rows_estimate").alias("n"))
    return (counts.join(totals, "feed")
                  .where(F.col("rows_estimate") >= F.lit(support) * F.col("n"))
                  .select("feed", "store_code", "rows_estimate"))
