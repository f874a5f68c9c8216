"""Portal health: replays, outcomes, poll gaps, late arrivals, rejects.

None of these needs page content except the outcome and reject counts, so
they select capture metadata first and the html column is never scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch import schemas

META = ["capture_id", "report", "region", "cut_off", "captured_at", "dialog_text", "error"]


def distinct_captures(captures: DataFrame, columns=None) -> DataFrame:
    """One row per capture_id (copies of a capture are identical)."""
    cols = columns or META
    return captures.select(*cols).dropDuplicates(["capture_id"])


def capture_dedup(captures: DataFrame) -> DataFrame:
    """Captures without html, with html size and the number of stored copies."""
    agg = [F.first(c).alias(c) for c in META if c != "capture_id"]
    return (captures.select(*META, F.length("html").cast("int").alias("html_chars"))
                    .groupBy("capture_id")
                    .agg(*agg, F.first("html_chars").alias("html_chars"),
                         F.count(F.lit(1)).cast("int").alias("copies"))
                    .select("capture_id", "report", "cut_off", "captured_at", "dialog_text",
                            "error", "region", "html_chars", "copies"))


def snapshot_stamps(captures: DataFrame) -> DataFrame:
    """Each lag snapshot stamp per region with its text forms and reports."""
    from storewatch.functions.times import cut_off_key, snapshot_stamp
    caps = captures.where(F.col("report").isin(*schemas.LAG_REPORTS)
                          & F.col("cut_off").isNotNull()).select("region", "cut_off", "report")
    return (caps.groupBy("region", "cut_off")
                .agg(F.sort_array(F.collect_set("report")).alias("reports"))
                .select("region", "cut_off", snapshot_stamp("cut_off").alias("stamp"),
                        cut_off_key("cut_off").alias("cut_off_key"),
                        F.to_date("cut_off").alias("cut_off_day"), "reports"))


def poll_gaps(captures: DataFrame, first_hour: int = 7, last_hour: int = 20) -> DataFrame:
    """Expected hourly polls missed per region, report and day (failed polls miss)."""
    caps = captures.select("region", "report", "captured_at", "error")
    expected = F.sequence(F.lit(first_hour), F.lit(last_hour))
    hour = F.when(F.col("error").isNull(), F.hour("captured_at"))
    out = (caps.groupBy("region", "report", F.to_date("captured_at").alias("day"))
               .agg(F.collect_set(hour).alias("hours")))
    covered = F.array_intersect(expected, F.col("hours"))
    return out.select("region", "report", "day",
                      F.size(covered).cast("int").alias("covered"),
                      F.sort_array(F.array_except(expected, F.col("hours")))
                      .alias("missing_hours"))


def outcome_daily(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy("region", "report", F.to_date("captured_at").alias("day"), "outcome")
                  .agg(F.countDistinct("capture_id").alias("captures")))


def late_captures(captures: DataFrame, id_span: int = 1024) -> DataFrame:
    """Captures that arrived after a newer capture of the same region and report.

    Capture ids rise in arrival order, so they are cut into blocks of `id_span`.
    The newest time of all earlier blocks and a window inside the block tell
    whether a capture is late, and by how much. The captures that overtook it are
    counted from totals per block and day; single captures are compared only
    within its own block and its own day. One page with a far-off time makes
    every later page late, yet costs no comparison with every page since.
    """
    key = ["region", "report"]
    caps = (distinct_captures(captures, ["capture_id", *key, "captured_at"])
            .withColumn("block", F.floor(F.col("capture_id") / id_span))
            .withColumn("day", F.to_date("captured_at")))
    totals = caps.groupBy(*key, "block", "day").agg(F.count(F.lit(1)).alias("captures"),
                                                    F.max("captured_at").alias("newest"))
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (Window.partitionBy(*key, "block").orderBy("capture_id")
                    .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (totals.groupBy(*key, "block").agg(F.max("newest").alias("newest"))
                    .select(*key, "block", F.max("newest").over(earlier).alias("newest_earlier")))
    late = (caps.withColumn("newest_inside", F.max("captured_at").over(inside))
                .join(blocks, [*key, "block"])
                .withColumn("newest", F.greatest("newest_inside", "newest_earlier"))
                .where(F.col("newest") > F.col("captured_at"))
                .select("capture_id", *key, "captured_at", "block", "day", "newest"))

    places = F.explode(F.array(F.struct(F.lit("block").alias("kind"), F.col("block").alias("at")),
                               F.struct(F.lit("day").alias("kind"),
                                        F.unix_date("day").cast("long").alias("at"))))
    near = (late.withColumn("place", places).alias("l")
                .join(caps.withColumn("place", places).alias("o"),
                      (F.col("l.region") == F.col("o.region"))
                      & (F.col("l.report") == F.col("o.report"))
                      & (F.col("l.place") == F.col("o.place"))
                      & (F.col("o.capture_id") < F.col("l.capture_id"))
                      & (F.col("o.captured_at") > F.col("l.captured_at"))
                      & ((F.col("l.place.kind") == "block") | (F.col("o.block") < F.col("l.block"))))
                .groupBy("l.capture_id").agg(F.count(F.lit(1)).alias("near")))
    far = (late.select(*key, "block", "day").distinct().alias("l")
               .join(totals.alias("o"),
                     (F.col("l.region") == F.col("o.region"))
                     & (F.col("l.report") == F.col("o.report"))
                     & (F.col("o.block") < F.col("l.block")) & (F.col("o.day") > F.col("l.day")))
               .groupBy("l.region", "l.report", "l.block", "l.day")
               .agg(F.sum("captures").alias("far")))
    overtaken = F.coalesce("near", F.lit(0)) + F.coalesce("far", F.lit(0))
    return (late.join(near, "capture_id", "left").join(far, [*key, "block", "day"], "left")
                .select("capture_id", *key, "captured_at", overtaken.alias("overtaken_by"),
                        F.timestamp_diff("SECOND", F.col("captured_at"), F.col("newest"))
                        .cast("long").alias("max_lead_seconds")))


def voided_cutoffs(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshots voided by a failed transaction-lag poll, and what replaced them."""
    tx = distinct_captures(captures, ["capture_id", "report", "region", "cut_off", "error"]) \
        .where(F.col("report").isin(*schemas.TRANSACTION_REPORTS)
               & F.col("cut_off").isNotNull())
    voided = (tx.where(F.col("error").isNotNull()).groupBy("region", "cut_off")
                .agg(F.sort_array(F.collect_set("report")).alias("failed_reports")))
    w = Window.partitionBy("region").orderBy("cut_off")
    retries = (tx.select("region", "cut_off").distinct()
                 .withColumn("retry_cut_off", F.lead("cut_off").over(w)))
    held = (history.join(voided.select("region", "cut_off"), ["region", "cut_off"], "left_semi")
                   .groupBy("region", "cut_off").agg(F.count(F.lit(1)).alias("history_rows")))
    return (voided.join(retries, ["region", "cut_off"], "left")
                  .join(held, ["region", "cut_off"], "left")
                  .select("region", "cut_off", "failed_reports",
                          F.coalesce("history_rows", F.lit(0)).cast("long")
                          .alias("history_rows"), "retry_cut_off"))


def poll_latency(captures: DataFrame) -> DataFrame:
    """Minutes from a lag snapshot's cut-off to the capture of its page.

    Per region, lag report and day of cut-off, over distinct captures with a
    cut-off (failed ones included, since the wait happened too): captures,
    median and worst latency in minutes (median interpolated between the two
    middle captures when their number is even).
    """
    caps = (distinct_captures(captures, ["capture_id", "report", "region", "cut_off",
                                         "captured_at"])
            .where(F.col("report").isin(*schemas.LAG_REPORTS) & F.col("cut_off").isNotNull()))
    seconds = F.timestamp_diff("SECOND", F.col("cut_off"), F.col("captured_at"))
    return (caps.groupBy("region", "report", F.to_date("cut_off").alias("day"))
                .agg(F.count(F.lit(1)).alias("captures"),
                     (F.percentile(seconds, 0.5) / 60.0).alias("median_minutes"),
                     (F.max(seconds) / 60.0).alias("max_minutes")))
