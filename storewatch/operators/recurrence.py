"""Will a lagging store still be lagging at the next snapshot?

A count-based model learned from the history. For every snapshot at which a
(region, feed, store) lags, its features are the length of its current
streak of consecutive lagging snapshots (bucketed) and the share of all
snapshots so far at which it lagged (bucketed), which tells chronic laggards
from one-off ones; the label is whether it lags again at the region-feed's
next snapshot. The model is the smoothed frequency of the label per
(feed, streak bucket, share bucket) cell: a grouped count, so it trains in one
aggregation over any amount of history, and scoring is a join with a table
of at most a few hundred cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch.functions.text import norm_feed
from storewatch.operators.lag_stats import normalised, snapshot_sequence

STREAK_BOUNDS = (1, 2, 3, 5, 8, 13, 21)
SHARE_BOUNDS = (0.1, 0.3, 0.5, 0.7, 0.85)
PRIOR_WEIGHT = 10.0


def _bucket(c, bounds):
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(c <= bounds[i], F.lit(i)).otherwise(expr)
    return expr


def _share_bucket(hits, snapshots):
    """Bucket of the share of snapshots with lag, held down while there are few."""
    return _bucket(hits / (snapshots + 3), SHARE_BOUNDS)


def lag_observations(history: DataFrame) -> DataFrame:
    """One row per lagging (region, feed, store, snapshot) with features and label."""
    norm = normalised(history)
    seq = snapshot_sequence(norm).withColumn(
        "last_seq", F.max("seq").over(Window.partitionBy("region", "feed")))
    keys = ["region", "feed", "store_code"]
    obs = (norm.groupBy(*keys, "cut_off").agg(F.max("lag_minutes").alias("lag"))
               .join(seq, ["region", "feed", "cut_off"]))
    w = Window.partitionBy(*keys).orderBy("seq")
    obs = obs.withColumn("hits", F.row_number().over(w))
    obs = obs.withColumn("run", F.col("seq") - F.col("hits"))
    wr = Window.partitionBy(*keys, "run").orderBy("seq")
    obs = obs.withColumn("streak", F.row_number().over(wr))
    obs = obs.withColumn("next_seq", F.lead("seq").over(w))
    return obs.select(
        *keys, "cut_off", "seq", "last_seq", "streak", "hits", "lag",
        _bucket(F.col("streak"), STREAK_BOUNDS).alias("streak_bucket"),
        _share_bucket(F.col("hits"), F.col("seq")).alias("share_bucket"),
        F.when(F.col("seq") == F.col("last_seq"), None)
         .otherwise((F.col("next_seq") == F.col("seq") + 1).cast("int")).alias("label"))


def fit(observations: DataFrame) -> DataFrame:
    """Smoothed next-snapshot lag probability per (feed, streak bucket, share bucket)."""
    labelled = observations.where(F.col("label").isNotNull())
    feed = Window.partitionBy("feed")
    cells = (labelled.groupBy("feed", "streak_bucket", "share_bucket")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k")))
    return (cells.withColumn("base_rate", F.sum("k").over(feed) / F.sum("n").over(feed))
                 .select("feed", "streak_bucket", "share_bucket", "n",
                         ((F.col("k") + PRIOR_WEIGHT * F.col("base_rate"))
                          / (F.col("n") + PRIOR_WEIGHT)).alias("p_next")))


def score(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Adds p_next: the cell's probability, else the feed's mean, else a half."""
    def cell():
        return F.struct("streak_bucket", "share_bucket")
    feeds = model.groupBy("feed").agg(
        F.map_from_entries(F.collect_list(F.struct(cell(), "p_next"))).alias("chances"),
        (F.sum(F.col("p_next") * F.col("n")) / F.sum("n")).alias("feed_rate"))
    return (observations.join(feeds, "feed", "left")
                        .withColumn("p_next", F.coalesce(F.col("chances")[cell()], "feed_rate",
                                                         F.lit(0.5)))
                        .drop("chances", "feed_rate"))


def current_pairs(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Features of the pairs lagging now: staged NOK rows, streak from history.

    The staged poll lengthens a streak only if it is newer than the last
    snapshot in history, which it is not once it has been promoted.
    """
    keys = ["region", "feed", "store_code"]
    at_last = F.col("seq") == F.col("last_seq")
    past = (lag_observations(history).groupBy(*keys)
            .agg(F.max(F.when(at_last, F.col("streak"))).alias("prev_streak"),
                 F.max("hits").alias("hits")))
    now = (staging.where(F.upper(F.trim("status")) == "NOK")
                  .select("region", norm_feed("feed").alias("feed"), "store_code",
                          "lag_minutes")
                  .groupBy("region", "feed", "store_code")
                  .agg(F.max("lag_minutes").alias("lag")))
    cur = now.join(past, keys, "left")
    stored = (history.groupBy("region", norm_feed("feed").alias("feed"))
                     .agg(F.max("server_ts").alias("stored_ts"),
                          F.countDistinct("cut_off").alias("snapshots")))
    staged = (staging.groupBy("region", norm_feed("feed").alias("feed"))
                     .agg(F.max("server_ts").alias("staged_ts")))
    polls = staged.join(stored, ["region", "feed"], "left").select(
        "region", "feed", F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce(F.col("staged_ts") > F.col("stored_ts"), F.lit(True)).cast("int").alias("newer"))
    cur = cur.join(polls, ["region", "feed"])
    streak = F.greatest(F.coalesce("prev_streak", F.lit(0)) + F.col("newer"), F.lit(1))
    share = _share_bucket(F.coalesce("hits", F.lit(0)) + F.col("newer"),
                          F.col("snapshots") + F.col("newer"))
    return cur.select(*keys, streak.alias("streak"), "lag",
                      _bucket(streak, STREAK_BOUNDS).alias("streak_bucket"),
                      share.alias("share_bucket"))


def lag_recurrence(history: DataFrame, staging: DataFrame, threshold: float = 0.5
                   ) -> DataFrame:
    """Score the currently lagging store-feed pairs with a model fit on history."""
    model = fit(lag_observations(history))
    scored = score(current_pairs(history, staging), model)
    return scored.select("region", "feed", "store_code", "streak", "lag", "p_next",
                         (F.col("p_next") >= threshold).alias("likely_to_lag"))
