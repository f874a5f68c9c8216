"""Analyses of the lag history: who is behind, how often, for how long.

All of them are aggregations and windows over snapshot-level keys, never a
window over all rows of a region or a feed:

* distinct counts are partially aggregated per task before the shuffle, so a
  hot store (a distribution hub listed by every region) costs one row per
  task and key, not one row per occurrence;
* sequences of snapshots are numbered on the small table of distinct
  (region, feed, cut_off), then joined back, so a window partition holds one
  region-feed's snapshot list (bounded by the poll schedule), not its rows;
* top-k per group is computed in two salted steps, so no task ever sorts a
  whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch.functions.text import norm_feed
from storewatch.functions.times import retention_horizon
from storewatch.operators.snapshots import HISTORY_COLS


def normalised(history: DataFrame, drop_null_cut_off: bool = True) -> DataFrame:
    """History with feed stripped and upper-cased; null cut-offs dropped."""
    out = history.withColumn("feed", norm_feed("feed"))
    if drop_null_cut_off:
        out = out.where(F.col("cut_off").isNotNull())
    return out


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols, k: int,
                    rank_col: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """Top k rows per group, ranked from 1, without sorting a whole group in one task.

    Step 1 ranks inside (group, hash bucket of the row) and keeps k per bucket;
    step 2 ranks the at most k x salt_buckets survivors per group. The result
    equals a single row_number over the group when `order_cols` is a total order.
    """
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salt_buckets)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = (df.withColumn("_salt", salt)
               .withColumn("_r", F.row_number().over(w1))
               .where(F.col("_r") <= k).drop("_r", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (local.withColumn(rank_col, F.row_number().over(w2).cast("int"))
                 .where(F.col(rank_col) <= k))


def snapshot_sequence(norm: DataFrame, keys=("region", "feed")) -> DataFrame:
    """Distinct cut-offs per key, numbered in time order (seq from 1)."""
    snaps = norm.select(*keys, "cut_off").distinct()
    w = Window.partitionBy(*keys).orderBy("cut_off")
    return snaps.withColumn("seq", F.row_number().over(w))


# -- summaries ---------------------------------------------------------------------

def lag_daily_summary(history: DataFrame) -> DataFrame:
    norm = normalised(history)
    return (norm.groupBy("region", "feed", F.to_date("cut_off").alias("day"))
                .agg(F.countDistinct("cut_off").alias("snapshots"),
                     F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("store_code").alias("stores"),
                     F.max("lag_minutes").alias("max_lag"),
                     F.avg("lag_minutes").alias("avg_lag")))


def chronic_lagging_stores(history: DataFrame, min_share: float = 0.5) -> DataFrame:
    norm = normalised(history)
    totals = norm.groupBy("region", "feed").agg(F.countDistinct("cut_off").alias("total"))
    hits = (norm.groupBy("region", "feed", "store_code")
                .agg(F.countDistinct("cut_off").alias("hits")))
    out = hits.join(totals, ["region", "feed"]) \
              .withColumn("share", F.col("hits") / F.col("total"))
    return out.where(F.col("share") >= F.lit(min_share)) \
              .select("region", "feed", "store_code", "hits", "total", "share")


def top_lagging_stores(history: DataFrame, k: int = 10) -> DataFrame:
    norm = normalised(history)
    hits = (norm.groupBy("feed", F.to_date("cut_off").alias("day"), "store_code")
                .agg(F.countDistinct("region", "cut_off").alias("hits")))
    ranked = top_k_per_group(hits, ["feed", "day"],
                             [F.col("hits").desc(), F.col("store_code").asc()], k)
    return ranked.select("feed", "day", "rank", "store_code", "hits")


def hourly_lag_profile(history: DataFrame) -> DataFrame:
    norm = normalised(history)
    out = (norm.groupBy("feed", F.hour("cut_off").cast("int").alias("hour"))
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.countDistinct("region", "cut_off").alias("snapshots"),
                    F.countDistinct("store_code").alias("stores")))
    return out.withColumn("rows_per_snapshot", F.col("row_count") / F.col("snapshots"))


def warehouse_lag_rollup(history: DataFrame) -> DataFrame:
    norm = normalised(history)
    return (norm.groupBy("region", "warehouse_code", F.to_date("cut_off").alias("day"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("store_code").alias("stores"),
                     F.sort_array(F.collect_set("feed")).alias("feeds"),
                     F.max("lag_minutes").alias("max_lag")))


def cutoff_completeness(history: DataFrame) -> DataFrame:
    norm = normalised(history)
    out = (norm.groupBy("region", "cut_off")
               .agg(F.sort_array(F.collect_set("feed")).alias("feeds"),
                    F.count(F.lit(1)).alias("row_count")))
    return out.withColumn("has_both", F.array_contains("feeds", "MTRAN")
                          & F.array_contains("feeds", "MSTRAN"))


def lag_bucket_distribution(history: DataFrame) -> DataFrame:
    norm = normalised(history, drop_null_cut_off=False)
    m = F.col("lag_minutes")
    bucket = (F.when(m.isNull(), "null").when(m < 60, "<60").when(m < 180, "60-179")
               .when(m < 720, "180-719").when(m < 1440, "720-1439").otherwise("1440+"))
    return norm.groupBy("feed", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))


def store_row_share(history: DataFrame, k: int = 20) -> DataFrame:
    """The k stores with most history rows and their share of all rows."""
    total = history.select(F.count(F.lit(1))).scalar()
    counts = history.groupBy("store_code").agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("store_code").asc()).limit(k)
    w = Window.orderBy(F.col("row_count").desc(), F.col("store_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_code",
                      "row_count", (F.col("row_count") / total).alias("share"))


def history_duplicate_rows(history: DataFrame) -> DataFrame:
    return (history.groupBy(*HISTORY_COLS).agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") >= 2))


# -- sequences -------------------------------------------------------------------

def lag_episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots in which a store-warehouse pair lags."""
    norm = normalised(history)
    seq = snapshot_sequence(norm)
    pairs = (norm.groupBy("region", "feed", "store_code", "warehouse_code", "cut_off")
                 .agg(F.max("lag_minutes").alias("max_lag"))
                 .join(seq, ["region", "feed", "cut_off"]))
    w = Window.partitionBy("region", "feed", "store_code", "warehouse_code").orderBy("seq")
    runs = pairs.withColumn("run", F.col("seq") - F.row_number().over(w))
    return (runs.groupBy("region", "feed", "store_code", "warehouse_code", "run")
                .agg(F.min("cut_off").alias("started"), F.max("cut_off").alias("ended"),
                     F.count(F.lit(1)).cast("int").alias("snapshots"),
                     F.max("max_lag").alias("max_lag"))
                .drop("run"))


def feed_recovery_time(history: DataFrame) -> DataFrame:
    """How long lagging store-warehouse pairs take to drop off a feed's report.

    An episode (see `lag_episodes`) has recovered when its region-feed has a
    later snapshot; it recovered at that next snapshot. Recovery time is from
    the episode's first snapshot to that next one, in minutes. Episodes still
    open at the last snapshot are left out. One row per (region, feed, day of
    recovery) with the number of recovered episodes and min, mean and max
    recovery minutes.
    """
    norm = normalised(history)
    seq = snapshot_sequence(norm)
    pairs = (norm.select("region", "feed", "store_code", "warehouse_code", "cut_off")
                 .distinct().join(seq, ["region", "feed", "cut_off"]))
    w = Window.partitionBy("region", "feed", "store_code", "warehouse_code").orderBy("seq")
    runs = (pairs.withColumn("run", F.col("seq") - F.row_number().over(w))
                 .groupBy("region", "feed", "store_code", "warehouse_code", "run")
                 .agg(F.min("cut_off").alias("started"), F.max("seq").alias("end_seq")))
    after = seq.select("region", "feed", (F.col("seq") - 1).alias("end_seq"),
                       F.col("cut_off").alias("recovered_at"))
    done = runs.join(after, ["region", "feed", "end_seq"])
    seconds = F.timestamp_diff("SECOND", F.col("started"), F.col("recovered_at"))
    return (done.groupBy("region", "feed", F.to_date("recovered_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("recovered_episodes"),
                     (F.min(seconds) / 60.0).alias("min_minutes"),
                     (F.avg(seconds) / 60.0).alias("avg_minutes"),
                     (F.max(seconds) / 60.0).alias("max_minutes")))


def lag_streak_escalations(history: DataFrame, min_snapshots: int = 6) -> DataFrame:
    """One escalation per store, feed and streak of `min_snapshots` lagging snapshots.

    A streak is a maximal run of consecutive snapshots of the region-feed in
    which the store has at least one row (any warehouse). Each streak reaching
    `min_snapshots` gives one row: started, escalated_at (the snapshot that
    reached the threshold), ended, snapshots and whether the streak is still
    open at the region-feed's last snapshot.
    """
    norm = normalised(history)
    seq = snapshot_sequence(norm)
    last = seq.groupBy("region", "feed").agg(F.max("seq").alias("last_seq"))
    keys = ["region", "feed", "store_code"]
    hits = norm.select(*keys, "cut_off").distinct().join(seq, ["region", "feed", "cut_off"])
    w = Window.partitionBy(*keys).orderBy("seq")
    runs = hits.withColumn("run", F.col("seq") - F.row_number().over(w))
    wr = Window.partitionBy(*keys, "run").orderBy("seq")
    runs = runs.withColumn("nth", F.row_number().over(wr))
    streaks = (runs.groupBy(*keys, "run")
                   .agg(F.min("cut_off").alias("started"),
                        F.min(F.when(F.col("nth") == min_snapshots, F.col("cut_off")))
                        .alias("escalated_at"),
                        F.max("cut_off").alias("ended"),
                        F.count(F.lit(1)).cast("int").alias("snapshots"),
                        F.max("seq").alias("end_seq"))
                   .where(F.col("snapshots") >= min_snapshots))
    return (streaks.join(last, ["region", "feed"])
                   .select(*keys, "started", "escalated_at", "ended", "snapshots",
                           (F.col("end_seq") == F.col("last_seq")).alias("open")))


def lag_transitions(history: DataFrame) -> DataFrame:
    """Stores that started or stopped lagging between consecutive snapshots.

    One window over each store-warehouse pair's own snapshots finds both: a pair
    started if it missed the snapshot before, and recovered at the snapshot after
    if it misses that one.
    """
    norm = normalised(history)
    feed = Window.partitionBy("region", "feed").orderBy("cut_off")
    snaps = (norm.select("region", "feed", "cut_off").distinct()
                 .withColumn("previous", F.lag("cut_off").over(feed))
                 .withColumn("following", F.lead("cut_off").over(feed)))
    keys = ["region", "feed", "store_code", "warehouse_code"]
    pair = Window.partitionBy(*keys).orderBy("cut_off")
    present = (norm.select(*keys, "cut_off").distinct()
                   .join(snaps, ["region", "feed", "cut_off"])
                   .withColumn("started", ~F.lag("cut_off").over(pair).eqNullSafe(F.col("previous")))
                   .withColumn("stopped", ~F.lead("cut_off").over(pair).eqNullSafe(F.col("following"))))

    def move(cut_off, previous, here, started, recovered):
        return F.struct(cut_off.alias("cut_off"), previous.alias("previous"),
                        here.cast("long").alias("present"), started.cast("long").alias("started"),
                        recovered.cast("long").alias("recovered"))
    now = move(F.col("cut_off"), F.col("previous"), F.lit(1), F.col("started"), F.lit(0))
    after = move(F.col("following"), F.col("cut_off"), F.lit(0), F.lit(0), F.lit(1))
    moves = F.when(F.col("stopped"), F.array(now, after)).otherwise(F.array(now))
    return (present.select("region", "feed", F.inline(moves))
                   .where(F.col("previous").isNotNull())
                   .groupBy("region", "feed", "cut_off", "previous")
                   .agg(*[F.sum(c).alias(c) for c in ("present", "started", "recovered")]))


def history_as_of(history: DataFrame, as_of) -> DataFrame:
    """Rows of the snapshot in force at `as_of` for each region and feed."""
    norm = normalised(history).where(F.col("cut_off") <= retention_horizon(as_of, 0))
    in_force = norm.groupBy("region", "feed").agg(F.max("cut_off").alias("cut_off"))
    return norm.join(in_force, ["region", "feed", "cut_off"], "left_semi").select(*HISTORY_COLS)


def history_scan(history: DataFrame, feed="MSTRAN", start=None, end=None, columns=None
                 ) -> DataFrame:
    """History rows of a feed (any case; None = all) with cut_off in [start, end)."""
    cond = F.col("cut_off").isNotNull()
    if feed is not None:
        cond = cond & (F.lower(F.col("feed")) == F.lower(F.lit(feed)))
    if start is not None:
        cond = cond & (F.col("cut_off") >= retention_horizon(start, 0))
    if end is not None:
        cond = cond & (F.col("cut_off") < retention_horizon(end, 0))
    cols = columns or ["region", "store_code", "warehouse_code", "feed", "lag_minutes",
                       "cut_off"]
    return history.where(cond).select(*cols)


def retention_summary(history: DataFrame, as_of, days: int = 30) -> DataFrame:
    horizon = retention_horizon(as_of, days)
    c = F.col("cut_off")
    return history.agg(
        F.count(F.when(c < horizon, 1)).alias("expired_rows"),
        F.count(F.when(c >= horizon, 1)).alias("kept_rows"),
        F.count(F.when(c.isNull(), 1)).alias("null_rows"),
    ).select(retention_horizon(as_of, 0).alias("as_of"), horizon.alias("horizon"),
             "expired_rows", "kept_rows", "null_rows")

