"""Late captures against a plain comparison of all pairs, over several id blocks."""

import datetime as dt
import random

from storewatch.operators.capture_stats import late_captures

SCHEMA = "capture_id long, region string, report string, captured_at timestamp_ntz"


def check(spark, rows, id_span):
    want = {}
    for i, region, report, at in set(rows):
        leads = [int((t - at).total_seconds()) for j, r, p, t in set(rows)
                 if (r, p) == (region, report) and j < i and at is not None and t is not None
                 and t > at]
        if leads:
            want[i] = (len(leads), max(leads))
    got = {r["capture_id"]: (r["overtaken_by"], r["max_lead_seconds"])
           for r in late_captures(spark.createDataFrame(rows, SCHEMA), id_span).collect()}
    assert got == want


def test_shuffled_arrivals(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 2, 2)
    rows = [(i, rng.choice(["R1", "R2"]), "MTRAN",
             start + dt.timedelta(hours=i // 2 + rng.choice([0, 0, 0, -30, 9])))
            for i in range(300)]
    check(spark, rows + rows[:20] + [(999, "R1", "MTRAN", None)], 16)


def test_one_page_with_a_far_off_time_makes_every_later_page_late(spark):
    start = dt.datetime(2026, 2, 2)
    rows = [(i, "R1", "POS", start + dt.timedelta(hours=i)) for i in range(200)]
    rows[3] = (3, "R1", "POS", dt.datetime(2999, 1, 1))
    check(spark, rows, 16)
