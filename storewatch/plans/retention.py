"""Expiry of old lag history, after folding it into a lasting daily summary per store.

A run first writes the summary of the rows that expire, then records its horizon,
then deletes the rows. Only recorded summaries count. If a run stops before its
record, the rows are still there and the next run folds them; if it stops after,
the next run deletes them before it folds anything else. Either way no row is
lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch.functions.text import clean_text, norm_feed
from storewatch.plans.inputs import Inputs
from storewatch.session import new_state_dir
from storewatch.sources.tables import is_written, overwrite_partitions

_FOLDED = ("region string, feed string, store_code string, snapshots long, row_count long, max_lag int, "
           "lag_sum long, lag_rows long, fold string, day date")
_FORMAT = "%Y%m%d%H%M%S"


def history_retention_job(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          as_of: str = "2026-02-15 00:00:00", days: int = 30) -> DataFrame:
    """Daily summary per store of all history that has expired, which is deleted from the stored history.

    The history is that of `<state_dir>/tables`, which starts as the folder's; a
    later `as_of` on the same `state_dir` extends the summary.
    """
    from storewatch.streaming.jobs import open_tables
    tables = open_tables(Inputs(spark, base_dir), state_dir or new_state_dir(spark, "retention"))
    tables.write_missing(["lag_history"])
    horizon = dt.datetime.fromisoformat(str(as_of)).replace(microsecond=0) - dt.timedelta(days=days)
    return fold_history(tables, horizon)


def fold_history(tables, horizon: dt.datetime) -> DataFrame:
    """Fold stored history before `horizon` into the summary, delete it and return the whole summary."""
    spark = tables.spark
    summary, record = tables.path("lag_summary"), tables.path("lag_summary_folds")

    def recorded() -> list[str]:
        return [r[0] for r in spark.read.schema("fold string").parquet(record).collect()] if is_written(spark, record) else []

    if done := recorded():
        tables.expire(dt.datetime.strptime(max(done), _FORMAT), 0)
    expired = tables.read("lag_history").where(F.col("cut_off") < F.lit(str(horizon)).cast("timestamp_ntz"))
    if not expired.isEmpty():
        folded = expired.groupBy("region", norm_feed("feed").alias("feed"), clean_text("store_code").alias("store_code"),
                                 F.col("cut_off_day").alias("day")).agg(
            F.countDistinct("cut_off").alias("snapshots"), F.count(F.lit(1)).alias("row_count"),
            F.max("lag_minutes").alias("max_lag"), F.sum("lag_minutes").alias("lag_sum"),
            F.count("lag_minutes").alias("lag_rows")).withColumn("fold", F.lit(horizon.strftime(_FORMAT)))
        overwrite_partitions(folded.repartition("day"), summary, ["fold", "day"])
        spark.createDataFrame([(horizon.strftime(_FORMAT),)], "fold string").write.mode("append").parquet(record)
        tables.expire(horizon, 0)
    done = recorded()
    folds = spark.read.schema(_FOLDED).parquet(summary) if done else spark.createDataFrame([], _FOLDED)
    # A day that a horizon cut in two was folded in two parts, each with its own snapshots.
    return (folds.where(F.col("fold").isin(done)).groupBy("region", "feed", "store_code", "day")
                 .agg(F.sum("snapshots").alias("snapshots"), F.sum("row_count").alias("row_count"),
                      F.max("max_lag").alias("max_lag"),
                      F.try_divide(F.sum("lag_sum"), F.sum("lag_rows")).alias("avg_lag")))
