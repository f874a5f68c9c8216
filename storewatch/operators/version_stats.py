"""Analyses of the daily till (POS) and kiosk version exceptions and markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch.functions.text import clean_text
from storewatch.functions.times import day_bounds


def tag_devices(pos: DataFrame, kiosk: DataFrame, columns: list[str]) -> DataFrame:
    """Both version tables in one frame with a `device` column (pos, kiosk)."""
    return (pos.select(F.lit("pos").alias("device"), *columns)
               .unionByName(kiosk.select(F.lit("kiosk").alias("device"), *columns)))


def version_exception_daily(pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    both = tag_devices(pos, kiosk, ["region", "loaded_at", "program", "store_code", "version"])
    return (both.groupBy("device", "region", F.to_date("loaded_at").alias("day"), "program")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("store_code").alias("stores"),
                     F.countDistinct("version").alias("versions")))


def program_version_spread(pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    both = tag_devices(pos, kiosk, ["program", "version", "built_at"])
    per_version = (both.groupBy("device", "program", "version")
                       .agg(F.count(F.lit(1)).alias("n"), F.min("built_at").alias("oldest")))
    return (per_version.groupBy("device", "program")
                       .agg(F.sum("n").alias("row_count"),
                            F.count(F.lit(1)).alias("versions"),
                            F.min_by("version", F.struct((-F.col("n")).alias("k"),
                                                         F.col("version"))).alias("top_version"),
                            F.max("n").alias("top_rows"),
                            F.min("oldest").alias("oldest_build")))


def stores_failing_both_devices(pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    def per_day(df, name):
        return (df.select("region", clean_text("store_code").alias("store_code"),
                          F.to_date("loaded_at").alias("day"), "program")
                  .where(F.col("day").isNotNull())
                  .groupBy("region", "store_code", "day")
                  .agg(F.sort_array(F.collect_set("program")).alias(name)))
    return per_day(pos, "pos_programs").join(per_day(kiosk, "kiosk_programs"),
                                             ["region", "store_code", "day"])


def repeat_version_offenders(pos: DataFrame, kiosk: DataFrame, min_days: int = 3
                             ) -> DataFrame:
    keys = ["device", "region", "store_code", "program"]
    both = tag_devices(pos, kiosk, ["region", "store_code", "program", "loaded_at"])
    days = both.select(*keys, F.to_date("loaded_at").alias("day")) \
               .where(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("day")
    runs = days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
    return (runs.groupBy(*keys, "run")
                .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                     F.count(F.lit(1)).cast("int").alias("days"))
                .where(F.col("days") >= min_days).drop("run"))


def all_clear_conflicts(markers: DataFrame, pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    done = (markers.where(F.lower("status") == "done")
                   .groupBy("region", "device", F.to_date("loaded_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("markers"),
                        F.max("loaded_at").alias("last_marker")))
    rows = (tag_devices(pos, kiosk, ["region", "loaded_at"])
            .groupBy("region", "device", F.to_date("loaded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("exception_rows"),
                 F.max("loaded_at").alias("last_exception")))
    return done.join(rows, ["region", "device", "day"]) \
               .select("region", "device", "day", "markers", "exception_rows",
                       "last_marker", "last_exception")


def marker_pileup(markers: DataFrame) -> DataFrame:
    s = F.lower("status")
    return (markers.groupBy("region", "device", F.to_date("loaded_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("markers"),
                        F.count(F.when(s == "done", 1)).alias("done_markers"),
                        F.count(F.when(s == "aman", 1)).alias("aman_markers"),
                        F.min("loaded_at").alias("first_at"),
                        F.max("loaded_at").alias("last_at")))


def store_ip_history(pos: DataFrame) -> DataFrame:
    """Validity intervals of each store's reported till address."""
    per_load = (pos.where(F.col("loaded_at").isNotNull())
                   .groupBy("region", "store_code", "loaded_at")
                   .agg(F.min("store_ip").alias("store_ip")))
    w = Window.partitionBy("region", "store_code").orderBy("loaded_at")
    changes = per_load.withColumn(
        "new_version",
        F.when(F.lag("store_ip").over(w).eqNullSafe(F.col("store_ip")), 0).otherwise(1))
    versions = changes.withColumn("version_no", F.sum("new_version").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = (versions.groupBy("region", "store_code", "version_no")
                      .agg(F.min("loaded_at").alias("valid_from"),
                           F.first("store_ip").alias("store_ip")))
    w2 = Window.partitionBy("region", "store_code").orderBy("valid_from")
    return starts.select("region", "store_code", "store_ip", "valid_from",
                         F.lead("valid_from").over(w2).alias("valid_to"))


def stale_builds(pos: DataFrame, kiosk: DataFrame, max_days: int = 365) -> DataFrame:
    both = tag_devices(pos, kiosk, ["region", "store_code", "program", "version",
                                    "built_at", "loaded_at"])
    age = F.floor(F.timestamp_diff("SECOND", F.col("built_at"), F.col("loaded_at")) / 86400)
    return (both.where(F.col("built_at").isNotNull())
                .withColumn("age_days", age.cast("int"))
                .where(F.col("age_days") > max_days))


def kiosk_offline_latest(kiosk: DataFrame) -> DataFrame:
    latest = (kiosk.groupBy("region", "store_code")
                   .agg(F.max("loaded_at").alias("loaded_at")))
    rows = kiosk.join(latest, ["region", "store_code", "loaded_at"], "left_semi")
    offline = F.upper(clean_text("connection")) == "OFFLINE"
    return (rows.groupBy("region", "store_code", "loaded_at")
                .agg(F.max(F.coalesce(offline, F.lit(False))).alias("offline"),
                     F.sort_array(F.collect_set("program")).alias("programs"))
                .where("offline").drop("offline"))


def kiosk_connection_flaps(kiosk: DataFrame) -> DataFrame:
    """Kiosks whose reported connection flips between ONLINE and OFFLINE.

    A kiosk's state at a load time is OFFLINE when any of its rows loaded then
    says OFFLINE (any case, edge space ignored), else ONLINE when one says
    ONLINE; rows with another or empty connection carry no state. A flip is a
    state different from the kiosk's previous load time with a state. One row
    per (region, store_code, week starting Monday of the later load) with at
    least one flip: flips, loads (load times with a state that week) and
    offline_loads.
    """
    conn = F.upper(clean_text("connection"))
    states = (kiosk.where(conn.isin("ONLINE", "OFFLINE") & F.col("loaded_at").isNotNull())
                   .groupBy("region", "store_code", "loaded_at")
                   .agg(F.max((conn == "OFFLINE").cast("int")).alias("offline")))
    w = Window.partitionBy("region", "store_code").orderBy("loaded_at")
    flagged = states.withColumn("flip", F.coalesce(
        (F.lag("offline").over(w) != F.col("offline")).cast("int"), F.lit(0)))
    weekly = (flagged.groupBy("region", "store_code",
                              F.to_date(F.date_trunc("week", "loaded_at")).alias("week"))
                     .agg(F.sum("flip").cast("long").alias("flips"),
                          F.count(F.lit(1)).alias("loads"),
                          F.sum("offline").cast("long").alias("offline_loads")))
    return weekly.where(F.col("flips") > 0)


def lag_and_version_overlap(history: DataFrame, pos: DataFrame) -> DataFrame:
    lag = (history.where(F.col("cut_off").isNotNull())
                  .groupBy("region", clean_text("store_code").alias("store_code"),
                           F.to_date("cut_off").alias("day"))
                  .agg(F.countDistinct("cut_off").alias("lag_snapshots"),
                       F.max("lag_minutes").alias("max_lag")))
    tills = (pos.where(F.col("loaded_at").isNotNull())
                .groupBy("region", clean_text("store_code").alias("store_code"),
                         F.to_date("loaded_at").alias("day"))
                .agg(F.sort_array(F.collect_set("program")).alias("programs")))
    return lag.join(tills, ["region", "store_code", "day"])


def same_day_versions(pos: DataFrame, kiosk: DataFrame, as_of) -> DataFrame:
    """Rows of both devices loaded on the calendar day of `as_of`."""
    both = tag_devices(pos, kiosk, ["region", "store_code", "program", "version", "status",
                                    "loaded_at"])
    start, end = day_bounds(as_of)
    return both.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))


def program_lag_risk(history: DataFrame, pos: DataFrame, kiosk: DataFrame) -> DataFrame:
    """How often stores with an outdated program fall behind, against all other stores of the region.

    Counted in store-days, over the days on which both the device's table and
    the lag history have rows of the region. The other store-days follow from
    totals, so stores and days are never multiplied out. `lift` is null where no
    other store fell behind.
    """
    store = clean_text("store_code").alias("store_code")
    behind = history.select("region", store, F.to_date("cut_off").alias("day")).distinct()
    listed = tag_devices(pos, kiosk, ["region", "store_code", "program", "loaded_at"]).select(
        "device", "region", store, clean_text("program").alias("program"), F.to_date("loaded_at").alias("day")).distinct()
    known = behind.select("region", "store_code").unionByName(listed.select("region", "store_code")).distinct()
    stores = known.groupBy("region").agg(F.count(F.lit(1)).alias("stores"))
    lag_days = behind.where(F.col("day").isNotNull()).groupBy("region", "day").agg(F.count(F.lit(1)).alias("behind"))
    days = listed.select("device", "region", "day").distinct().join(lag_days, ["region", "day"])
    totals = (days.groupBy("region", "device").agg(F.count(F.lit(1)).alias("days"), F.sum("behind").alias("all_lagging"))
                  .join(stores, "region"))
    lags = behind.withColumn("lags", F.lit(1))
    programs = (listed.join(lag_days.select("region", "day"), ["region", "day"])
                      .join(lags, ["region", "store_code", "day"], "left")
                      .groupBy("region", "device", "program")
                      .agg(F.count(F.lit(1)).alias("outdated"), F.count("lags").alias("outdated_lagging")))
    others, others_lagging = F.col("days") * F.col("stores") - F.col("outdated"), F.col("all_lagging") - F.col("outdated_lagging")
    return (programs.join(totals, ["region", "device"])
                    .select("region", "device", "program", "outdated", "outdated_lagging",
                            others.alias("others"), others_lagging.alias("others_lagging"))
                    .withColumn("lift", F.try_divide(F.col("outdated_lagging") / F.col("outdated"),
                                                     F.try_divide("others_lagging", "others"))))
