"""Lag row rules in Spark against a plain-Python statement of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storewatch.operators import bind

BATCHED = [HealthCheck.large_base_example, HealthCheck.data_too_large, HealthCheck.too_slow]
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
INT = re.compile(r"^[+-]?[0-9]+$")


def ts_ok(cell):
    if cell == "":
        return True
    if not TS.match(cell):
        return False
    try:
        dt.datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def reason(cells, report):
    if len(cells) != 7:
        return "bad_width"
    if cells[2].lower() != report.lower():
        return "feed_mismatch"
    if not (INT.match(cells[5]) and -2**31 <= int(cells[5]) < 2**31):
        return "bad_number"
    if not (ts_ok(cells[3]) and ts_ok(cells[4])):
        return "bad_timestamp"
    return None


numbers = st.sampled_from(["0", "12", "+7", "-3", "007", "12.5", "1,204", "", "abc", "-",
                           "2147483647", "2147483648", "-2147483648", "-2147483649", "٣"])
stamps = st.sampled_from(["2026-02-03 09:56:45", "1900-01-01 00:00:00", "00-00-0000 00:00:00",
                          "2026-02-30 10:00:00", "2026-02-03T09:56:45", "", "2024-02-29 23:59:59",
                          "2023-02-29 00:00:00", "2026-13-01 00:00:00", "2026-01-01 24:00:00",
                          "2026-1-01 00:00:00", "abc"])
feeds = st.sampled_from(["MTRAN", "mtran", "MsTrAn", "MSTRAN", "STOCKOL", "", "MTRAN "])
rows = st.tuples(st.text(max_size=4), st.text(max_size=4), feeds, stamps, stamps, numbers,
                 st.sampled_from(["NOK", "nok", ""]))
cells = st.one_of(rows.map(list), st.lists(st.text(max_size=3), max_size=9))


# Many rows per example on purpose: one Spark job judges a whole batch.
@settings(max_examples=3, deadline=None, suppress_health_check=BATCHED)
@given(st.lists(st.tuples(cells, st.sampled_from(["MTRAN", "MSTRAN", "STOCKOL"])),
                min_size=200, max_size=300))
def test_lag_reasons_match_the_rules(spark, batch):
    df = spark.createDataFrame([(c, r) for c, r in batch], "cells array<string>, report string")
    got = [r[0] for r in df.select(bind.lag_reason_of(F.col("cells"), F.col("report")))
           .collect()]
    assert got == [reason(c, r) for c, r in batch]


def version_ok(cells, report):
    if len(cells) != 12:
        return False
    times = (6, 10) if report == "POS" else (2, 6)
    return all(ts_ok(cells[i]) for i in times)


version_cells = st.one_of(
    st.lists(st.one_of(stamps, st.sampled_from(["x", "", "Tidak OK"])), min_size=12,
             max_size=12),
    st.lists(stamps, min_size=10, max_size=13))


# Many rows per example on purpose: one Spark job judges a whole batch.
@settings(max_examples=3, deadline=None, suppress_health_check=BATCHED)
@given(st.lists(st.tuples(version_cells, st.sampled_from(["POS", "KIOSK"])),
                min_size=60, max_size=120))
def test_version_rows_match_the_rules(spark, batch):
    df = spark.createDataFrame([(c, r) for c, r in batch], "cells array<string>, report string")
    got = [r[0] for r in df.select(bind.version_row_ok(F.col("cells"), F.col("report")))
           .collect()]
    assert got == [version_ok(c, r) for c, r in batch]
