"""Notices of stores that fall behind or recover, each sent once, as lag pages stream in.

A store is behind from the poll that lists it to the first complete page without
it. A page that shows only part of its list says nothing about stores it leaves
out. Both follow from the polls' order alone: a listing is closed by the next
complete page, unless the store is listed again by then.

Two tables keep the state, partitioned by the stream's batch number: the polls
read so far, and a log of notices issued and withdrawn. A late page can prove
notices wrong, which are then withdrawn and issued anew. A batch only goes over
polls from its earliest one on. If it is repeated, it starts from what earlier
batches left and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import grid
from storewatch.session import materialize
from storewatch.sources.specs import ReportSpec
from storewatch.sources.tables import append_table, is_written, overwrite_partitions

KEYS = ["region", "report"]
POLLS = ("region string, report string, captured_at timestamp_ntz, capture_id long, complete boolean, "
         "stores array<string>, batch long")
NOTICES = ["region", "report", "store_code", "capture_id", "captured_at", "change", "behind_since"]
_LOG = ("region string, report string, store_code string, capture_id long, captured_at timestamp_ntz, change string, "
        "behind_since timestamp_ntz, issued int, batch long")


def _at() -> Column:
    """A poll's place in the order of its region and report."""
    return F.struct("captured_at", "capture_id")


def lag_polls(captures: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """Readable lag pages with the stores they list and whether the list is complete."""
    details = grid.page_details(captures.where(F.col("report").isin(*schemas.LAG_REPORTS)), specs)
    listed = F.filter("grid", lambda row: (F.size(row) == len(schemas.LAG_CELLS)) & (F.get(row, F.lit(0)) != "")
                      & (F.upper(F.get(row, F.lit(2))) == F.col("report")))
    return details.where(F.size("grid") > 0).select(
        *KEYS, "captured_at", "capture_id", (~F.col("partial")).alias("complete"),
        F.array_distinct(F.transform(listed, lambda row: F.get(row, F.lit(0)))).alias("stores"))


def changes(polls: DataFrame, behind: DataFrame) -> DataFrame:
    """Notices that follow from `polls`, given the notices of stores `behind` before the first of them."""
    later = Window.partitionBy(*KEYS).orderBy(F.desc("captured_at"), F.desc("capture_id"))
    complete = F.when(F.col("complete"), _at())
    closing = F.last(complete, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1))
    listed = polls.withColumn("closing", closing).select(
        *KEYS, F.explode("stores").alias("store_code"), _at().alias("at"), "closing", F.lit(None).cast("timestamp_ntz").alias("since"))
    first = polls.groupBy(*KEYS).agg(F.min(complete).alias("closing"))
    before = behind.join(first, KEYS).select(*KEYS, "store_code", _at().alias("at"), "closing", F.col("behind_since").alias("since"))
    store = Window.partitionBy(*KEYS, "store_code").orderBy("at")
    again = F.lead("at").over(store)
    runs = (listed.unionByName(before)
                  .withColumn("ends", F.col("closing").isNotNull() & (again.isNull() | (F.col("closing") < again)))
                  .withColumn("starts", F.coalesce(F.lag("ends").over(store), F.lit(True)))
                  .withColumn("behind_since", F.last(F.when(F.col("starts"), F.coalesce("since", "at.captured_at")),
                                                     ignorenulls=True).over(store)))
    notice = F.array_compact(F.array(
        F.when(F.col("starts") & F.col("since").isNull(), F.struct(F.col("at"), F.lit("behind").alias("change"))),
        F.when(F.col("ends"), F.struct(F.col("closing").alias("at"), F.lit("recovered").alias("change")))))
    return (runs.select(*KEYS, "store_code", "behind_since", F.explode(notice).alias("n"))
                .select(*KEYS, "store_code", "n.at.capture_id", "n.at.captured_at", "n.change", "behind_since"))


class LagNotices:
    """The polls read and the log of notices under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.polls_path, self.log_path = root + "/lag_polls", root + "/lag_notices"
        for path, schema in ((self.polls_path, POLLS), (self.log_path, _LOG)):
            if not is_written(spark, path):
                append_table(spark.createDataFrame([], schema), path, partition_by=["batch"])

    def _read(self, path: str, schema: str, before: int | None) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(path)
        return rows if before is None else rows.where(F.col("batch") < before)

    def log(self, before: int | None = None) -> DataFrame:
        """Every notice issued (1) or withdrawn (-1), with the number of its batch."""
        return self._read(self.log_path, _LOG, before)

    def current(self, before: int | None = None) -> DataFrame:
        """Notices that were issued and still hold."""
        return self.log(before).groupBy(*NOTICES).agg(F.sum("issued").alias("n")).where("n > 0").select(*NOTICES)

    def apply(self, captures: DataFrame, specs: dict[str, ReportSpec], batch: int) -> None:
        """Take in captures as batch number `batch`, and log what they change."""
        known = self._read(self.polls_path, POLLS, batch)
        new = materialize(lag_polls(captures, specs).join(known.select("capture_id"), "capture_id", "left_anti")
                          .withColumn("batch", F.lit(batch).cast("long")))
        start = new.agg(F.min("captured_at")).first()[0]
        if start is None:
            return
        since = new.groupBy(*KEYS).agg(F.min(_at()).alias("from"))
        polls = known.where(F.col("captured_at") >= F.lit(start)).unionByName(new)
        polls = polls.join(since, KEYS).where(_at() >= F.col("from"))
        held = materialize(self.current(batch).join(since, KEYS).withColumn("settled", _at() < F.col("from")))
        behind = (held.where("settled").groupBy(*KEYS, "store_code")
                      .agg(F.max_by(F.struct("capture_id", "captured_at", "change", "behind_since"), _at()).alias("last"))
                      .select(*KEYS, "store_code", "last.*").where("change = 'behind'"))
        both = (changes(polls, behind).select(*NOTICES, F.lit(1).alias("issued"))
                .unionByName(held.where("not settled").select(*NOTICES, F.lit(-1).alias("issued"))))
        log = (both.groupBy(*NOTICES).agg(F.sum("issued").cast("int").alias("issued")).where("issued <> 0")
                   .withColumn("batch", F.lit(batch).cast("long")))
        overwrite_partitions(log, self.log_path, ["batch"])
        overwrite_partitions(new, self.polls_path, ["batch"])


def start_notices(stream: DataFrame, notices: LagNotices, specs: dict[str, ReportSpec], checkpoint: str):
    """Bring the notices up to date with all captures that have arrived; returns the StreamingQuery."""
    return (stream.writeStream.foreachBatch(lambda captures, batch: notices.apply(captures, specs, batch))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
