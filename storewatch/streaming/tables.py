"""The monitoring tables on disk, kept current as captures arrive.

Every table is a plain Parquet folder partitioned by day (staging by feed), which
any reader of Parquet can use as it is. Applying captures rewrites only the days
or feeds that they change, by Spark's dynamic partition overwrite:

* staging and the daily version tables take the rows of a page only if no page
  applied earlier is newer, so late pages never displace newer ones;
* the history gets every page's rows under its own cut-off, and loses a cut-off
  once a transaction-lag poll of it has failed, whichever comes first;
* all-clear markers, rows and pages set aside, error events and alerts are added
  once per capture.

The outcome ledger has one row per capture and is written last. Captures in the
ledger are skipped, so applying them again, in other batches or in another order
leaves the same rows. Rows that came from a capture carry its id: if a run stops
before its ledger is written, the next one replaces what it left. Runs that share
a folder must not overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewatch import schemas
from storewatch.functions import times
from storewatch.operators import events, snapshots
from storewatch.session import materialize
from storewatch.sources.tables import is_written, overwrite_partitions

_CAPTURE = [T.StructField("capture_id", T.LongType()), T.StructField("report", T.StringType()),
            T.StructField("region", T.StringType())]
LEDGER = T.StructType([
    *_CAPTURE, T.StructField("cut_off", T.TimestampNTZType()),
    T.StructField("captured_at", T.TimestampNTZType()), T.StructField("outcome", T.StringType()),
    T.StructField("data_rows", T.IntegerType()), T.StructField("valid_rows", T.IntegerType()),
    T.StructField("rejected_rows", T.IntegerType()), T.StructField("accepted", T.BooleanType())])
EVENTS = T.StructType([
    *_CAPTURE, T.StructField("logged_at", T.TimestampNTZType()), T.StructField("kind", T.StringType()),
    T.StructField("message", T.StringType())])
ALERTS = T.StructType([
    *EVENTS.fields[:5], T.StructField("title", T.StringType()), T.StructField("text", T.StringType())])
#: Lag rows and version pages that could not be stored. A page is set aside as a
#: whole: it has one row here, naming its first bad row.
REJECTS = T.StructType([
    *_CAPTURE, T.StructField("captured_at", T.TimestampNTZType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())), T.StructField("reason", T.StringType())])


def _with_capture(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, _CAPTURE[0]])


class Layout(NamedTuple):
    """Columns of a table's files, and the column it is partitioned by."""

    schema: T.StructType
    part: str
    part_type: T.DataType
    part_of: Callable[[], Column]


def _by_day(schema: T.StructType, part: str, time: str) -> Layout:
    return Layout(schema, part, T.DateType(), lambda: F.to_date(time))


TABLES = {
    "lag_staging": Layout(schemas.LAG_STAGING, "feed_key", T.StringType(), lambda: F.upper("feed")),
    "lag_history": _by_day(_with_capture(schemas.LAG_HISTORY), "cut_off_day", "cut_off"),
    "pos_versions": _by_day(schemas.POS_VERSIONS, "load_date", "loaded_at"),
    "kiosk_versions": _by_day(schemas.KIOSK_VERSIONS, "load_date", "loaded_at"),
    "check_markers": _by_day(_with_capture(schemas.CHECK_MARKERS), "load_date", "loaded_at"),
    "rejects": _by_day(REJECTS, "captured_on", "captured_at"),
    "error_events": _by_day(EVENTS, "captured_on", "logged_at"),
    "alert_outbox": _by_day(ALERTS, "captured_on", "logged_at"),
    "ledger": _by_day(LEDGER, "captured_on", "captured_at"),
}
#: The five tables that exist before the first capture.
MONITORED = ("lag_staging", "lag_history", "pos_versions", "kiosk_versions", "check_markers")


class MonitoringTables:
    """The tables under `root`; `base` holds those found before the first capture."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = spark
        self.root = root
        self.base = base

    # -- reading -----------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def written(self, name: str) -> bool:
        """Whether the table has been written in full at least once."""
        return is_written(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The stored table with its partition column, or its starting rows before any write."""
        layout = TABLES[name]
        if self.written(name):
            schema = T.StructType([*layout.schema.fields, T.StructField(layout.part, layout.part_type)])
            return self.spark.read.schema(schema).parquet(self.path(name))
        rows = self.base.get(name)
        if rows is None:
            rows = self.spark.createDataFrame([], layout.schema)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in layout.schema if f.name not in rows.columns]
        return rows.select("*", *missing).withColumn(layout.part, layout.part_of())

    def _plain(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.read(name).select(*[f.name for f in schema or TABLES[name].schema])

    def ledger(self) -> DataFrame:
        return self._plain("ledger")

    def lag_staging(self) -> DataFrame:
        return self._plain("lag_staging")

    def lag_history(self, expire_as_of=None, days: int = 30) -> DataFrame:
        """The history; with `expire_as_of`, without rows older than `days` before it."""
        rows = self._plain("lag_history", schemas.LAG_HISTORY)
        return rows if expire_as_of is None else snapshots.expire_history(rows, expire_as_of, days)

    def pos_versions(self) -> DataFrame:
        return self._plain("pos_versions")

    def kiosk_versions(self) -> DataFrame:
        return self._plain("kiosk_versions")

    def check_markers(self) -> DataFrame:
        return self._plain("check_markers", schemas.CHECK_MARKERS)

    def rejects(self) -> DataFrame:
        """Rows and pages set aside, each with the reason."""
        return self._plain("rejects")

    def error_events(self) -> DataFrame:
        return self._plain("error_events")

    def alert_outbox(self) -> DataFrame:
        return self._plain("alert_outbox")

    def hourly_feed_counts(self) -> DataFrame:
        grids = self.ledger().where(F.col("report").isin(*schemas.LAG_REPORTS) & (F.col("outcome") == "grid"))
        return (grids.groupBy("report", times.hour_start("cut_off").alias("window_start"))
                     .agg(F.countDistinct("capture_id").alias("captures"),
                          F.sum("valid_rows").cast("long").alias("valid_rows")))

    # -- writing -----------------------------------------------------------------

    def rewrite(self, name: str, parts: list, edit: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the partitions `parts` by what `edit` makes of their rows.

        The first write of a table writes all of it. A partition left without
        rows gets an empty file, as an overwrite leaves alone what gets no row.
        """
        layout, path = TABLES[name], self.path(name)
        columns = [f.name for f in layout.schema]
        if not self.written(name):
            rows = edit(self.read(name)).select(*columns, layout.part_of().alias(layout.part))
            rows.repartition(layout.part).write.mode("overwrite").partitionBy(layout.part).parquet(path)
            return
        if not parts:
            return
        part = F.col(layout.part)
        chosen = part.isin([p for p in parts if p is not None])
        if None in parts:
            chosen = chosen | part.isNull()
        rows = edit(self.read(name).where(chosen)).select(*columns, layout.part_of().alias(layout.part))
        rows = materialize(rows.repartition(layout.part))  # it is read from where it is written to
        filled = {r[0] for r in rows.select(layout.part).distinct().collect()}
        if filled:
            overwrite_partitions(rows, path, [layout.part])
        for emptied in set(parts) - filled:
            value = "__HIVE_DEFAULT_PARTITION__" if emptied is None else emptied
            self.spark.createDataFrame([], layout.schema).write.mode("overwrite").parquet(f"{path}/{layout.part}={value}")

    def write_missing(self, names=MONITORED) -> None:
        """Write the starting rows of tables that no capture has changed yet."""
        for name in names:
            if not self.written(name):
                self.rewrite(name, [], lambda rows: rows)

    def expire(self, as_of, days: int = 30) -> None:
        """Delete stored history older than `days` before `as_of`; newer days are not touched."""
        horizon = times.retention_horizon(as_of, days)
        old = self.read("lag_history").where(
            (F.col("cut_off_day") <= F.to_date(horizon)) & (F.col("cut_off") < horizon)).select("cut_off_day").distinct()
        self.rewrite("lag_history", [r[0] for r in old.collect()],
                     lambda rows: snapshots.expire_history(rows, as_of, days))

    def apply(self, new: "Batch") -> None:
        """Bring every table up to date with captures that the ledger does not have yet."""
        steps = []
        if new.has(schemas.LAG_REPORTS):
            steps += [lambda: self._stage(new), lambda: self._promote(new)]
        for report, name in (("POS", "pos_versions"), ("KIOSK", "kiosk_versions")):
            if new.has([report]):
                steps.append(lambda report=report, name=name: self._replace_days(new, report, name))
        if new.has(schemas.VERSION_REPORTS):
            steps.append(lambda: self._mark(new))
        for name, rows in (("rejects", new.rejects), ("error_events", new.events),
                           ("alert_outbox", events.alert_outbox(new.events))):
            steps.append(lambda name=name, rows=rows: self._add(name, new, rows))
        # The tables are independent, so their writes share the cluster.
        with ThreadPoolExecutor(len(steps)) as pool:
            for done in [pool.submit(step) for step in steps]:
                done.result()
        self._add("ledger", new, new.ledger)

    def _add(self, name: str, new: "Batch", rows: DataFrame) -> None:
        columns = [f.name for f in TABLES[name].schema]
        self.rewrite(name, new.days, lambda stored: stored.join(new.ids, "capture_id", "left_anti").select(*columns)
                                                          .unionByName(rows.select(*columns)))

    def _newest(self, pages: DataFrame, keys: list[str], applied: DataFrame) -> DataFrame:
        """The latest page of each key, unless a page applied earlier is newer."""
        age = F.struct("captured_at", "capture_id")
        latest = pages.groupBy(*keys).agg(F.max_by(F.struct("captured_at", "capture_id", "rows"), age).alias("page"))
        before = applied.groupBy(*[F.col(k).alias(f"applied_{k}") for k in keys]).agg(F.max(age).alias("before"))
        same = [F.col(k) == F.col(f"applied_{k}") for k in keys]
        newer = F.col("before").isNull() | (F.struct("page.captured_at", "page.capture_id") > F.col("before"))
        return materialize(latest.join(before, same, "left").where(newer).select(*keys, "page"))

    def _stage(self, new: "Batch") -> None:
        applied = self.read("ledger").where(
            (F.col("captured_on") >= F.lit(min(new.days))) & (F.col("outcome") == "grid")
            & F.col("report").isin(*schemas.LAG_REPORTS))
        latest = self._newest(new.lag_pages, ["region", "report"], applied)
        keys = latest.select(F.col("region").alias("page_region"), F.col("report").alias("page_report"))
        rows = latest.select("region", F.explode("page.rows").alias("row")).select("row.*", "region")
        replaced = (F.col("region") == F.col("page_region")) & (F.upper("feed") == F.col("page_report"))
        columns = [f.name for f in schemas.LAG_STAGING]
        self.rewrite("lag_staging", [r[0] for r in keys.select("page_report").distinct().collect()],
                     lambda stored: stored.join(keys, replaced, "left_anti").select(*columns)
                                          .unionByName(rows.select(*columns)))

    def _promote(self, new: "Batch") -> None:
        failed = (F.col("outcome") == "failed") & F.col("report").isin(*schemas.TRANSACTION_REPORTS)
        voided = (new.ledger.where(failed).select("region", "cut_off")
                     .unionByName(self.read("ledger").where(failed).select("region", "cut_off")))
        voided = voided.where(F.col("cut_off").isNotNull()).distinct()
        columns = [f.name for f in TABLES["lag_history"].schema]
        self.rewrite("lag_history", new.cut_off_days, lambda stored: (
            stored.join(new.ids, "capture_id", "left_anti").select(*columns)
                  .unionByName(new.lag_rows.select(*columns))
                  .join(voided, ["region", "cut_off"], "left_anti")))

    def _replace_days(self, new: "Batch", report: str, name: str) -> None:
        day = F.to_date("captured_at").alias("day")
        applied = self.read("ledger").where(F.col("captured_on").isin(new.days) & (F.col("report") == report)
                                            & F.col("accepted")).select("*", day)
        latest = self._newest(new.version_pages(report).select("*", day), ["region", "day"], applied)
        keys = latest.select(F.col("region").alias("page_region"), F.col("day").alias("page_day"))
        rows = latest.select("region", F.col("page.captured_at").alias("loaded_at"),
                             F.explode("page.rows").alias("row")).select("row.*", "loaded_at", "region")
        replaced = (F.col("region") == F.col("page_region")) & (F.col("load_date") == F.col("page_day"))
        columns = [f.name for f in TABLES[name].schema]
        self.rewrite(name, [r[0] for r in keys.select("page_day").distinct().collect()],
                     lambda stored: stored.join(keys, replaced, "left_anti").select(*columns)
                                          .unionByName(rows.select(*columns)))

    def _mark(self, new: "Batch") -> None:
        clear = new.ledger.where(F.col("outcome") == "all_clear").select(
            snapshots.device_of().alias("device"), F.col("captured_at").alias("loaded_at"),
            F.lit("AMAN").alias("note"), F.lit("DONE").alias("status"), "region", "capture_id")
        keys = clear.select(F.col("device").alias("d"), F.col("region").alias("r"), F.to_date("loaded_at").alias("on"))
        open_marks = ((F.lower("status") == "aman") & (F.col("device") == F.col("d")) & (F.col("region") == F.col("r"))
                      & (F.to_date("loaded_at") == F.col("on")))
        self.rewrite("check_markers", [r[0] for r in keys.select("on").distinct().collect()], lambda stored: (
            stored.join(new.ids, "capture_id", "left_anti").join(keys, open_marks, "left_anti")
                  .select(*clear.columns).unionByName(clear)))


class Batch:
    """What follows from some parsed captures, each part computed where it is used."""

    def __init__(self, parsed: DataFrame, specs):
        from storewatch.plans import jobs, maintenance
        self._parsed = parsed
        self.ledger = jobs.outcome_ledger(parsed)
        self.ids = parsed.select("capture_id")
        self.events = events.error_events(parsed, specs)
        self.lag_pages = maintenance.lag_pages(parsed)
        self.lag_rows = jobs.captured_lag_rows(parsed)
        self.rejects = set_aside(parsed)
        self._seen = parsed.groupBy("report", F.to_date("captured_at"), F.to_date("cut_off")).count().collect()
        #: Days on which the captures were taken, and days of the cut-offs of lag reports.
        self.days = list({r[1] for r in self._seen})
        self.cut_off_days = list({r[2] for r in self._seen if r[0] in schemas.LAG_REPORTS})

    def has(self, reports) -> bool:
        return any(r[0] in reports for r in self._seen)

    def version_pages(self, report: str) -> DataFrame:
        from storewatch.plans.maintenance import accepted_version_pages
        return accepted_version_pages(self._parsed, report)


def set_aside(parsed: DataFrame) -> DataFrame:
    """Lag rows and version pages that cannot be stored, with the reason."""
    from storewatch.operators import bind
    _, rows = bind.split_rejected_rows(bind.bind_lag_rows(parsed))
    pages = bind.version_batch_verdicts(parsed).where(~F.col("accepted"))
    return rows.select("capture_id", "report", "region", "captured_at", "row_no", "cells",
                       F.col("reject_reason").alias("reason")).unionByName(
        pages.select("capture_id", "report", "region", "captured_at", F.col("first_bad_row").alias("row_no"),
                     F.lit(None).cast("array<string>").alias("cells"), F.lit("bad_page").alias("reason")))
