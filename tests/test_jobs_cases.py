"""Jobs on the hand-built cases, checked against values worked out by hand."""

import datetime as dt

import pytest

from storewatch.plans import extraction, jobs, maintenance
from tests import cases

T = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cases"))
    cases.write_folder(spark, path)
    return path


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_capture_outcomes(spark, folder):
    got = dict(rows(extraction.capture_outcomes(spark, folder), "capture_id", "outcome"))
    assert got == cases.EXPECTED_OUTCOMES


def test_lag_row_rejects_and_law(spark, folder):
    bad = rows(extraction.lag_row_rejects(spark, folder), "capture_id", "row_no", "reason")
    assert bad == [(1, 3, "bad_width"), (1, 4, "feed_mismatch"), (1, 5, "bad_number"),
                   (1, 6, "bad_timestamp")]
    data = extraction.header_row_drop(spark, folder).where("capture_id in (1, 4, 5, 6)").count()
    bound = extraction.lag_row_bind(spark, folder)
    assert bound.count() == data
    row7 = bound.where("capture_id = 1 and row_no = 7").first()
    assert row7["trx_ts"] is None and row7["lag_minutes"] == 7 and row7["status"] == "NOK"
    row8 = bound.where("capture_id = 1 and row_no = 8").first()
    assert row8["feed"] == "mtran" and row8["warehouse_code"] == "" and row8["lag_minutes"] == -3
    assert row8["trx_ts"] == T(1900, 1, 1)
    assert bound.where("capture_id = 1 and row_no = 5").first()["lag_minutes"] is None


def test_version_batch_rejects(spark, folder):
    got = rows(extraction.version_batch_rejects(spark, folder), "capture_id", "data_rows",
               "bad_rows", "first_bad_row")
    assert got == [(10, 2, 1, 3), (12, 1, 1, 2)]


def test_transaction_lag_job_voids_failed_cut_offs(spark, folder):
    got = rows(jobs.transaction_lag_job(spark, folder), "store_code", "cut_off", "region")
    assert got == sorted([
        ("T102", T(2026, 2, 1, 9), "R1"), ("T100", cases.T2, "R2"), ("T103", None, "R1"),
        ("T001", cases.T1, "R1"), ("T006", cases.T1, "R1"), ("T007", cases.T1, "R1"),
        ("T001", cases.T1, "R1"), ("T002", cases.T3, "R1"),
        ("T001", T(2026, 2, 2, 7, 0, 5), "R1"),
    ], key=lambda r: (r[0], str(r[1]), r[2]))


def test_inventory_job_adds_nothing_for_empty_grids(spark, folder):
    assert jobs.inventory_lag_job(spark, folder).count() == len(cases.HISTORY)


def test_lag_history_rebuild(spark, folder):
    got = rows(jobs.lag_history_rebuild(spark, folder), "store_code", "cut_off")
    assert len(got) == 6 and ("T010", cases.T2) not in got


def test_feed_staging_replace(spark, folder):
    got = rows(maintenance.feed_staging_replace(spark, folder), "store_code", "feed", "region")
    assert got == [("T002", "MTRAN", "R1"), ("T010", "MSTRAN", "R1"), ("T203", "MTRAN", "R2")]


def test_staging_replace_all(spark, folder):
    got = rows(maintenance.staging_replace_all(spark, folder), "store_code", "region")
    assert got == [("T002", "R1"), ("T203", "R2")]


def test_pos_audit_latest_accepted_page_wins(spark, folder):
    got = rows(jobs.pos_audit_job(spark, folder), "store_code", "loaded_at")
    assert got == [("T001", T(2026, 2, 2, 10)), ("T002", T(2026, 2, 2, 10)),
                   ("T301", T(2026, 2, 1, 7))]
    t2 = jobs.pos_audit_job(spark, folder).where("store_code = 'T002'").first()
    assert t2["built_at"] is None


def test_kiosk_audit_rejected_page_changes_nothing(spark, folder):
    assert jobs.kiosk_audit_job(spark, folder).count() == 0


def test_all_clear_markers(spark, folder):
    got = rows(maintenance.all_clear_markers(spark, folder), "device", "loaded_at", "status")
    assert got == [("kiosk", T(2026, 2, 3, 9), "DONE"), ("pos", T(2026, 2, 2, 7), "aman"),
                   ("pos", T(2026, 2, 3, 7, 30), "DONE"), ("pos", T(2026, 2, 3, 8), "DONE")]
    daily = rows(maintenance.all_clear_markers_daily(spark, folder), "device", "loaded_at")
    assert daily == [("kiosk", T(2026, 2, 3, 9)), ("pos", T(2026, 2, 2, 7)),
                     ("pos", T(2026, 2, 3, 8))]


def test_error_events_and_alerts(spark, folder):
    kinds = rows(extraction.error_events(spark, folder), "capture_id", "kind")
    assert kinds == sorted([(3, "failed"), (7, "missing_grid"), (14, "missing_grid"),
                            (8, "dialog"), (17, "dialog"), (1, "rejected_row"),
                            (1, "rejected_row"), (1, "rejected_row"), (1, "rejected_row"),
                            (10, "rejected_batch"), (12, "rejected_batch")])
    failed = extraction.error_events(spark, folder).where("kind = 'failed'").first()
    assert "timeout" in failed["message"]
    alerts = extraction.alert_outbox(spark, folder)
    assert rows(alerts, "capture_id", "kind") == [(10, "rejected_batch"), (12, "rejected_batch"),
                                                  (17, "dialog")]
    a = alerts.where("capture_id = 17").first()
    assert a["text"] == a["title"] + "\n" + "dialog: Tidak ada data"


def test_monitoring_cycle_ledger(spark, folder):
    led = {r["capture_id"]: r for r in jobs.monitoring_cycle_job(spark, folder).collect()}
    assert len(led) == len(cases.EXPECTED_OUTCOMES)
    assert (led[1]["data_rows"], led[1]["valid_rows"], led[1]["rejected_rows"]) == (8, 4, 4)
    assert (led[10]["valid_rows"], led[10]["rejected_rows"]) == (0, 2)
    assert (led[9]["valid_rows"], led[9]["rejected_rows"]) == (2, 0)
    assert all(r["valid_rows"] + r["rejected_rows"] == r["data_rows"] for r in led.values())
    assert all(r["data_rows"] == 0 for r in led.values() if r["outcome"] != "grid")


def test_daily_exceptions_rebuild(spark, folder):
    got = rows(jobs.daily_exceptions_rebuild(spark, folder), "device", "store_code",
               "load_date")
    assert got == [("pos", "T001", dt.date(2026, 2, 2)), ("pos", "T002", dt.date(2026, 2, 2))]


def test_voided_cutoffs(spark, folder):
    got = rows(extraction.voided_cutoffs(spark, folder), "region", "cut_off", "failed_reports",
               "history_rows", "retry_cut_off")
    assert got == [("R1", cases.T2, ["MTRAN"], 2, cases.T3)]


def test_late_captures(spark, folder):
    got = rows(extraction.late_captures(spark, folder), "capture_id", "overtaken_by",
               "max_lead_seconds")
    # Capture 8 (the next day) arrived before 9, 10 and 11, so all three are late.
    assert got == [(6, 3, 10800), (9, 1, 79200), (10, 1, 75600), (11, 3, 82800)]


def test_replayed_copies_change_nothing(spark, folder):
    dedup = {r["capture_id"]: r["copies"] for r in extraction.capture_dedup(spark, folder)
             .collect()}
    assert dedup[5] == 2 and len(dedup) == len(cases.EXPECTED_OUTCOMES)
    assert extraction.grid_extract(spark, folder).where("capture_id = 5").count() == 2


def test_snapshot_promote_is_idempotent(spark, folder):
    from storewatch.operators import snapshots
    from storewatch.plans.inputs import Inputs
    inputs = Inputs(spark, folder)
    once = snapshots.promote_snapshot(inputs.table("lag_history"), inputs.table("lag_staging"),
                                      "mtran", "2026-02-02 07:00:00")
    twice = snapshots.promote_snapshot(once, inputs.table("lag_staging"), "MTRAN",
                                       "2026-02-02 07:00:00")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()),
                                                                 key=str)
    assert once.count() == len(cases.HISTORY) + 2


def test_region_health_scorecard(spark, folder):
    got = {r["day"]: r for r in jobs.region_health_scorecard(spark, folder).collect()}
    d2 = got[dt.date(2026, 2, 2)]
    assert (d2["polls"], d2["failed"], d2["missing_grid"], d2["empty_grid"]) == (14, 1, 2, 1)
    assert (d2["grid_pages"], d2["rejected_lag_rows"], d2["rejected_version_pages"]) == (10, 4, 2)
    # Loadable lag rows that day: T001, T006, T007 (capture 1), T010, T002.
    assert d2["lagging_stores"] == 5
    d3 = got[dt.date(2026, 2, 3)]
    assert (d3["polls"], d3["all_clear"], d3["lagging_stores"]) == (2, 2, 0)


def test_daily_version_replace_one_day(spark, folder):
    got = rows(maintenance.daily_version_replace(spark, folder, day="2026-02-02"),
               "store_code", "loaded_at")
    assert got == [("T001", T(2026, 2, 2, 10)), ("T002", T(2026, 2, 2, 10)),
                   ("T301", T(2026, 2, 1, 7))]
    untouched = rows(maintenance.daily_version_replace(spark, folder, day="2026-02-01"),
                     "store_code", "loaded_at")
    assert untouched == [("T300", T(2026, 2, 2, 7)), ("T301", T(2026, 2, 1, 7))]
