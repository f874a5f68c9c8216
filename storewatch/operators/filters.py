"""Row filters that select exceptions, regions, programs and collection times.

These are plain predicates, so Catalyst pushes them into the Parquet scan
(equality and IN on region/feed/program become PushedFilters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.functions.text import clean_text
from storewatch.functions.times import time_of_day_seconds

NOT_OK = "TIDAK OK"


def lag_exceptions(staging: DataFrame, feed: str | None = None, regions=None) -> DataFrame:
    """Rows whose status is NOK (any case, edge space ignored), for a feed and regions.

    `feed` None means all feeds (matched ignoring case); `regions` None means all.
    """
    cond = F.upper(clean_text("status")) == "NOK"
    if feed is not None:
        cond = cond & (F.lower(F.col("feed")) == F.lower(F.lit(feed)))
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    return staging.where(cond)


def version_exceptions(rows: DataFrame, regions=None, programs=None) -> DataFrame:
    """Rows with the not-OK verdict (Tidak OK, TIDAK OK, tidak ok ...)."""
    cond = F.upper(clean_text("status")) == NOT_OK
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if programs is not None:
        cond = cond & F.col("program").isin(list(programs))
    return rows.where(cond)


def _seconds(hhmm: str) -> int:
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def in_collection_window(df: DataFrame, ts: str = "captured_at", start: str = "07:00",
                         end: str = "17:00") -> DataFrame:
    """Rows whose time of day is in [start, end), compared to the second."""
    t = time_of_day_seconds(ts)
    return df.where((t >= _seconds(start)) & (t < _seconds(end)))
