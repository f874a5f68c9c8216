"""Applying captures one by one, in capture-time order, equals applying them at once."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.operators import grid, snapshots
from storewatch.plans.jobs import captured_lag_rows, lag_history_update
from storewatch.plans.maintenance import accepted_version_pages, lag_pages
from storewatch.sources.specs import collect_specs
from tests import cases


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def frames(spark):
    f = cases.frames(spark)
    f["specs"] = collect_specs(spark.createDataFrame(cases.SPEC_ROWS, schemas.REPORT_SPECS))
    return f


def one_by_one(frames, spark, seed):
    """Captures ordered by (captured_at, capture_id), each applied to the state
    left by the previous one; replayed copies are shuffled in at random."""
    rows = list(cases.CAPTURES)
    random.Random(seed).shuffle(rows)
    rows.sort(key=lambda r: (r[3], r[0]))
    staging, pos, history = frames["lag_staging"], frames["pos_versions"], frames["lag_history"]
    seen = set()
    for row in rows:
        caps = spark.createDataFrame([row], schemas.CAPTURES)
        parsed = grid.parse_captures(caps, frames["specs"])
        staging = snapshots.replace_feed_from_pages(staging, lag_pages(parsed))
        pos = snapshots.replace_day_from_pages(pos, accepted_version_pages(parsed, "POS"),
                                               snapshots.POS_COLS)
        if row[0] not in seen:
            history = snapshots.append_captured_rows(history, captured_lag_rows(parsed))
        seen.add(row[0])
    voided = snapshots.voided_pairs(spark.createDataFrame(cases.CAPTURES, schemas.CAPTURES))
    return staging, pos, snapshots.rollback_snapshot(history, voided)


@pytest.mark.parametrize("seed", [7])
def test_sequence_equals_batch(spark, frames, seed):
    staging, pos, history = one_by_one(frames, spark, seed)
    parsed = grid.parse_captures(frames["captures"], frames["specs"])
    assert bag(staging) == bag(snapshots.replace_feed_from_pages(frames["lag_staging"],
                                                                 lag_pages(parsed)))
    assert bag(pos) == bag(snapshots.replace_day_from_pages(
        frames["pos_versions"], accepted_version_pages(parsed, "POS"), snapshots.POS_COLS))
    voided = snapshots.voided_pairs(frames["captures"])
    assert bag(history) == bag(lag_history_update(frames["lag_history"], parsed, voided))
    assert history.where(F.col("cut_off") == F.lit(cases.T2)).where("region = 'R1'").count() == 0
