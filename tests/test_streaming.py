"""The capture stream ingest equals the batch jobs, across splits, replays and restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storewatch.plans import extraction, jobs, maintenance
from storewatch.streaming.jobs import ingest_folder
from tests import cases


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stream-cases"))
    cases.write_folder(spark, path)
    return path


def drop_file(spark, folder, source, name, ids):
    caps = spark.read.parquet(f"{folder}/captures.parquet").where(F.col("capture_id").isin(ids))
    caps.coalesce(1).write.mode("overwrite").parquet(f"{source}/{name}")


def test_stream_with_restart_and_replay_equals_batch(spark, folder, tmp_path_factory):
    source = str(tmp_path_factory.mktemp("landing"))
    state = str(tmp_path_factory.mktemp("state"))
    # Newest pages first, the failure that voids a cut-off arriving last.
    drop_file(spark, folder, source, "a", [5, 6, 4, 16, 12])
    drop_file(spark, folder, source, "b", [1, 2, 9, 10, 5])
    ingest_folder(spark, folder, source_dir=source, glob="*.parquet", state_dir=state)
    drop_file(spark, folder, source, "c", [3, 7, 8, 11, 14, 15, 17])
    drop_file(spark, folder, source, "d", [5, 6, 4, 16, 12, 1])
    store = ingest_folder(spark, folder, source_dir=source, glob="*.parquet", state_dir=state)

    ledger = store.ledger()
    assert ledger.count() == ledger.select("capture_id").distinct().count()
    assert bag(ledger.select("capture_id", "report", "region", "cut_off", "captured_at",
                             "outcome")) == bag(extraction.capture_outcomes(spark, folder))
    history = jobs.lag_history_update(
        jobs.Inputs(spark, folder).table("lag_history"),
        jobs.Inputs(spark, folder).parsed(),
        jobs.snapshots.voided_pairs(jobs.Inputs(spark, folder).captures()))
    assert bag(store.lag_history()) == bag(history)
    assert bag(store.lag_staging()) == bag(maintenance.feed_staging_replace(spark, folder))
    assert bag(store.pos_versions()) == bag(jobs.pos_audit_job(spark, folder))
    assert bag(store.kiosk_versions()) == bag(jobs.kiosk_audit_job(spark, folder))
    assert bag(store.check_markers()) == bag(maintenance.all_clear_markers(spark, folder))
    assert bag(store.alert_outbox()) == bag(extraction.alert_outbox(spark, folder))
    assert bag(store.error_events()) == bag(extraction.error_events(spark, folder))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_on_real_tables_equals_batch(spark, name):
    import os
    from tests.conftest import data_root
    sf001 = os.path.join(data_root(), name)
    store = ingest_folder(spark, sf001)
    assert bag(store.lag_history()) == bag(jobs.lag_history_update(
        jobs.Inputs(spark, sf001).table("lag_history"), jobs.Inputs(spark, sf001).parsed(),
        jobs.snapshots.voided_pairs(jobs.Inputs(spark, sf001).captures())))
    assert bag(store.kiosk_versions()) == bag(jobs.kiosk_audit_job(spark, sf001))
    assert bag(store.check_markers()) == bag(maintenance.all_clear_markers(spark, sf001))
    assert bag(store.pos_versions()) == bag(jobs.pos_audit_job(spark, sf001))
    assert bag(store.lag_staging()) == bag(maintenance.feed_staging_replace(spark, sf001))
    counts = store.hourly_feed_counts()
    grids = (extraction.capture_outcomes(spark, sf001)
             .where("outcome = 'grid' and report in ('MTRAN', 'MSTRAN', 'STOCKOL')").count())
    assert counts.agg(F.sum("captures")).first()[0] == grids


def test_batch_cycle_with_window_and_expiry(spark, folder):
    from storewatch.operators import filters, snapshots
    from storewatch.streaming.cycle import run_monitoring_cycle
    store = run_monitoring_cycle(spark, folder, window=("07:00", "10:00"))
    kept = filters.in_collection_window(
        extraction.capture_outcomes(spark, folder), "captured_at", "07:00", "10:00")
    assert bag(store.ledger().select(*kept.columns)) == bag(kept)
    full = store.lag_history()
    expired = store.lag_history(expire_as_of="2026-03-03 12:00:00", days=30)
    assert bag(expired) == bag(snapshots.expire_history(full, "2026-03-03 12:00:00", 30))
    assert expired.count() < full.count()


def test_standing_ingest_picks_up_new_captures(spark, tmp_path_factory):
    import datetime as dt
    from storewatch import schemas
    from storewatch.streaming import jobs as stream_jobs
    folder = str(tmp_path_factory.mktemp("standing"))
    cases.write_folder(spark, folder)
    first = stream_jobs.stream_outcome_ledger(spark, folder).count()
    assert first == len(cases.EXPECTED_OUTCOMES)
    late = [(99, "MTRAN", cases.T3, dt.datetime(2026, 2, 2, 10, 30), None, None, "timeout", "R1"),
            (5, "MTRAN", cases.T3, dt.datetime(2026, 2, 2, 10, 1),
             cases.lag_page("GridView35", [cases.ROW_B]), None, None, "R1")]
    spark.createDataFrame(late, schemas.CAPTURES).coalesce(1).write.mode("append") \
         .parquet(f"{folder}/captures.parquet")
    ledger = stream_jobs.stream_outcome_ledger(spark, folder)
    assert ledger.count() == first + 1
    # The late failure voids its cut-off, pages already in the history included.
    history = stream_jobs.stream_lag_history(spark, folder)
    assert history.where((F.col("cut_off") == F.lit(cases.T3)) & (F.col("region") == "R1")) \
                  .count() == 0
