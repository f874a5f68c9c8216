"""What captured pages tell about the polls themselves: why some brought nothing, and which can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.functions.text import clean_text, parse_ts


def poll_causes(details: DataFrame) -> DataFrame:
    """Polls without data, counted by region, report, outcome and cause.

    A failed fetch is named by its error text, in which every number becomes one
    `#`, so that ports and durations don't part equal errors. A page without the
    report's grid is named by its title, which tells a login page from an error page.
    """
    failed = F.col("error").isNotNull()
    cause = F.when(failed, clean_text(F.regexp_replace("error", "[0-9]+", "#"))).otherwise(F.col("title"))
    return (details.where(failed | F.col("grid").isNull())
                   .groupBy("region", "report", F.when(failed, "failed").otherwise("missing_grid").alias("outcome"),
                            cause.alias("cause"))
                   .agg(F.count(F.lit(1)).alias("captures"), F.min("captured_at").alias("first_seen"),
                        F.max("captured_at").alias("last_seen")))


def server_time():
    """Latest server time among the rows of a lag page's grid, null on other reports."""
    rows = F.filter("grid", lambda row: F.size(row) == len(schemas.LAG_CELLS))
    return F.when(F.col("report").isin(*schemas.LAG_REPORTS),
                  F.array_max(F.transform(rows, lambda row: parse_ts(F.get(row, F.lit(4))))))


def judge_pages(pages: DataFrame) -> DataFrame:
    """Add `layout_changed` and `report_repeated` to pages with `header` and `server_time`.

    A layout is compared with that of the first page of the region's report. A
    report is repeated if its latest server time isn't later than that of every
    earlier page.
    What earlier days hold is reduced to one time a day first, so a region with
    years of pages is sorted day by day and not in one task.
    """
    keys = ["region", "report"]
    first = pages.groupBy(*keys).agg(F.min_by("header", F.struct("captured_at", "capture_id")).alias("first_header"))
    days = pages.groupBy(*keys, F.to_date("captured_at").alias("day")).agg(F.max("server_time").alias("latest"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*keys, "day", F.max("latest").over(before).alias("earlier_days"))
    same_day = (Window.partitionBy(*keys, "day").orderBy("captured_at", "capture_id")
                      .rowsBetween(Window.unboundedPreceding, -1))
    known = F.greatest("earlier_days", F.max("server_time").over(same_day))
    return (pages.withColumn("day", F.to_date("captured_at")).join(earlier, [*keys, "day"]).join(first, keys)
                 .withColumn("layout_changed", F.col("header") != F.col("first_header"))
                 .withColumn("report_repeated", F.coalesce(F.col("server_time") <= known, F.lit(False)))
                 .select(*pages.columns, "layout_changed", "report_repeated"))
