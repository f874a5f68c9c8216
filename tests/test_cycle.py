"""The report jobs and every table they keep, against values worked out by hand."""

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.streaming import cycle
from storewatch.streaming.tables import MonitoringTables
from tests import cases

T = dt.datetime
TABLES = ("ledger", "lag_history", "lag_staging", "pos_versions", "kiosk_versions",
          "check_markers", "rejects", "error_events", "alert_outbox")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def bag(store, table):
    return Counter(map(str, getattr(store, table)().collect()))


def bag_of(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cycle-cases"))
    cases.write_folder(spark, path)
    return path


def test_a_cycle_writes_every_table_and_a_second_run_changes_nothing(spark, folder, tmp_path):
    store = cycle.run_monitoring_cycle(spark, folder, str(tmp_path))
    assert dict(rows(store.ledger(), "capture_id", "outcome")) == cases.EXPECTED_OUTCOMES
    assert rows(store.lag_staging(), "store_code", "region") == [
        ("T002", "R1"), ("T010", "R1"), ("T203", "R2")]
    assert rows(store.pos_versions(), "store_code", "loaded_at") == [
        ("T001", T(2026, 2, 2, 10)), ("T002", T(2026, 2, 2, 10)), ("T301", T(2026, 2, 1, 7))]
    assert store.kiosk_versions().count() == 0
    assert rows(store.check_markers(), "device", "loaded_at", "status") == [
        ("kiosk", T(2026, 2, 3, 9), "DONE"), ("pos", T(2026, 2, 2, 7), "aman"),
        ("pos", T(2026, 2, 3, 7, 30), "DONE"), ("pos", T(2026, 2, 3, 8), "DONE")]
    assert rows(store.rejects(), "capture_id", "row_no", "reason") == [
        (1, 3, "bad_width"), (1, 4, "feed_mismatch"), (1, 5, "bad_number"),
        (1, 6, "bad_timestamp"), (10, 3, "bad_page"), (12, 2, "bad_page")]
    assert rows(store.error_events(), "capture_id", "kind") == [
        *[(1, "rejected_row")] * 4, (10, "rejected_batch"), (12, "rejected_batch"),
        (14, "missing_grid"), (17, "dialog"), (3, "failed"), (7, "missing_grid"), (8, "dialog")]
    assert rows(store.alert_outbox(), "capture_id", "kind") == [
        (10, "rejected_batch"), (12, "rejected_batch"), (17, "dialog")]

    before = {name: bag(store, name) for name in TABLES}
    again = cycle.run_monitoring_cycle(spark, folder, str(tmp_path))
    assert {name: bag(again, name) for name in TABLES} == before


def test_jobs_on_one_state_folder_add_up_to_a_full_cycle(spark, folder, tmp_path):
    for job in (cycle.all_clear_markers, cycle.transaction_lag_job, cycle.inventory_lag_job,
                cycle.pos_audit_job, cycle.kiosk_audit_job):
        job(spark, folder, str(tmp_path / "jobs"))
    shared = cycle.run_monitoring_cycle(spark, folder, str(tmp_path / "jobs"))
    whole = cycle.run_monitoring_cycle(spark, folder, str(tmp_path / "whole"))
    for name in TABLES:
        assert bag(shared, name) == bag(whole, name), name


def test_a_run_that_stopped_before_its_ledger_is_made_good(spark, folder, tmp_path, monkeypatch):
    done = cycle.run_monitoring_cycle(spark, folder, str(tmp_path / "done"))
    state = str(tmp_path / "halfway")
    cycle.run_monitoring_cycle(spark, folder, state, reports=["POS"])
    rewrite = MonitoringTables.rewrite

    def stopping(self, name, parts, edit):
        if name == "ledger":
            raise RuntimeError("made-up stop")
        rewrite(self, name, parts, edit)

    monkeypatch.setattr(MonitoringTables, "rewrite", stopping)
    with pytest.raises(RuntimeError, match="made-up stop"):
        cycle.run_monitoring_cycle(spark, folder, state)
    monkeypatch.undo()
    halfway = cycle.run_monitoring_cycle(spark, folder, state)
    for name in TABLES:
        assert bag(halfway, name) == bag(done, name), name


def test_captures_in_any_order_and_number_of_runs_leave_the_same_rows(spark, folder, tmp_path):
    whole = cycle.run_monitoring_cycle(spark, folder, str(tmp_path / "whole"))
    parts = str(tmp_path / "parts")
    for ids in ([5, 6, 4, 16, 12], [17, 15, 14, 11, 8, 7, 3], [5, 12, 1, 2], list(range(1, 60))):
        split = cycle.run_monitoring_cycle(spark, folder, parts, where=F.col("capture_id").isin(ids))
    for name in TABLES:
        assert bag(split, name) == bag(whole, name), name


def test_tables_are_plain_folders_and_old_history_can_be_deleted(spark, folder, tmp_path):
    tables = cycle.run_monitoring_cycle(spark, folder, str(tmp_path))
    plain = spark.read.parquet(tables.path("lag_history"))
    assert plain.count() == tables.lag_history().count()
    newer = {p: p.stat().st_mtime_ns for p in (tmp_path / "tables/lag_history").glob("cut_off_day=2026-02-02/*.parquet")}
    kept = bag_of(tables.lag_history("2026-03-03 12:00:00"))
    tables.expire("2026-03-03 12:00:00")
    assert bag_of(tables.lag_history()) == kept
    assert newer and all(p.stat().st_mtime_ns == written for p, written in newer.items())


def test_two_feed_variant_keeps_the_last_page_and_expires(spark, folder, tmp_path):
    state = str(tmp_path)
    history = cycle.legacy_two_feed_job(spark, folder, state, as_of="2026-03-04 09:00:00")
    # Thirty days before are 2026-02-02 09:00: the 09:02 and 10:01 pages stay.
    assert rows(history, "store_code", "cut_off", "region") == [
        ("T002", T(2026, 2, 2, 10, 1), "R1"), ("T010", T(2026, 2, 2, 9, 2), "R1"),
        ("T100", cases.T2, "R1"), ("T100", cases.T2, "R2"), ("T101", cases.T2, "R1"),
        ("T103", None, "R1")]
    staging = spark.read.parquet(state + "/two_feed_staging")
    assert rows(staging, "store_code", "region") == [("T002", "R1"), ("T203", "R2")]


def test_an_accepted_kiosk_page_fills_all_columns(spark, folder, tmp_path):
    cases.write_folder(spark, str(tmp_path))
    page = [(50, "KIOSK", None, T(2026, 2, 5, 10), cases.version_page([cases.kiosk_row("T050")]),
             None, None, "R1")]
    spark.createDataFrame(page, schemas.CAPTURES).write.mode("append").parquet(f"{tmp_path}/captures.parquet")
    kept = cycle.kiosk_audit_job(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert [r.asDict() for r in kept] == [{
        "program": "KIOSKAPP.EXE", "version": "2.0.0", "built_at": T(2025, 1, 1, 10),
        "store_code": "T050", "status": "TIDAK OK", "remark": "ket",
        "updated_at": T(2026, 2, 2, 8), "updated_by": "EDP01", "connection": "ONLINE",
        "warehouse_code": "G0001", "company": "KN01", "description": "desc",
        "loaded_at": T(2026, 2, 5, 10), "region": "R1"}]


STANDING = """
import os
import sys
from pyspark.sql import SparkSession
from storewatch.session import configure
from storewatch.streaming.jobs import standing_ingest
spark = (configure(SparkSession.builder).master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
tables = standing_ingest(spark, sys.argv[1])
batches = len(os.listdir(tables.root.removesuffix("/tables") + "/checkpoint/commits")) // 2  # each has a checksum file
print("HELD", batches, tables.ledger().count())
"""


def test_a_new_application_resumes_the_standing_ingest(spark, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    cases.write_folder(spark, folder)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def held():
        out = subprocess.run([sys.executable, "-c", STANDING, folder, state], text=True, check=True,
                             capture_output=True, env={**os.environ, "PYTHONPATH": root})
        return out.stdout.split("HELD ")[1].strip()

    first = len(cases.EXPECTED_OUTCOMES)
    assert held() == f"1 {first}"
    late = [(99, "POS", None, T(2026, 2, 5, 10), None, None, "timeout", "R1")]
    spark.createDataFrame(late, schemas.CAPTURES).coalesce(1).write.mode("append") \
         .parquet(f"{folder}/captures.parquet")
    assert held() == f"2 {first + 1}"
