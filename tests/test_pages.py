"""Poll causes, page checks and notices against values worked out by hand or step by step. All pages are made up."""

import datetime as dt
import random

import pytest

from storewatch import schemas
from storewatch.operators.htmlgrid import page_details, page_title
from storewatch.plans import extraction, versions
from storewatch.sources.specs import ReportSpec
from storewatch.streaming import jobs
from storewatch.streaming.notices import LagNotices
from tests import cases
from tests.test_upkeep import PAGER, rows, with_captures

T = dt.datetime
SPECS = {r[0]: ReportSpec(*r) for r in cases.SPEC_ROWS}


def paged(page):
    return page.replace("</table></body>", PAGER + "</table></body>")


@pytest.mark.parametrize("fast", [True, False])
def test_page_details(fast):
    page = cases.lag_page("g", [cases.ROW_A]).replace("<th>TOKO", "<th class='x'>&nbsp;TO<b>K</b>O &amp; ")
    found = page_details(page, "g", fast)
    assert found["header"] == ["TOKO &", "GUDANG", "TABEL", "TGL TRX", "TGL SERVER", "SELISIH", "STATUS"]
    assert (found["grid"], found["partial"], found["title"]) == ([[], cases.ROW_A], False, None)
    assert page_details(paged(page), "g", fast)["partial"]
    assert page_details("<title>Log &amp; in</title>", "g", fast) == {
        "grid": None, "header": None, "partial": None, "title": "Log & in"}


def test_page_title():
    assert page_title("<!-- <title>a</title> --><script>'<title>b</title>'</script><TITLE lang=id>\xa0c\n</TITLE><title>d</title>") == "c"
    assert [page_title(p) for p in (None, "", "<titles>x</titles>", "<title>cut")] == ["", "", "", "cut"]


def test_causes_of_polls_without_data(spark, tmp_path):
    at = [T(2026, 2, 2, h) for h in range(9)]
    login, grid = "<title> Login </title>", cases.lag_page("GridView35", [])
    folder = with_captures(spark, str(tmp_path), [
        (1, "MTRAN", at[1], at[1], None, None, "timeout after 30 s (port 8080) ", "R1"),
        (2, "MTRAN", at[2], at[2], grid, None, "timeout after 5 s (port 80)", "R1"),
        (2, "MTRAN", at[2], at[2], grid, None, "timeout after 5 s (port 80)", "R1"),
        (3, "MTRAN", at[3], at[3], login, "a dialog", None, "R1"), (4, "MTRAN", at[4], at[4], None, None, None, "R1"),
        (5, "POS", None, at[5], login, "All fine", None, "R1"), (6, "POS", None, at[6], login, None, None, "R1"),
        (7, "POS", None, at[7], login, "All fine", "9", "R1"), (8, "MTRAN", at[8], at[8], grid, None, None, "R1")])
    assert rows(extraction.failed_poll_causes(spark, folder)) == [
        ("R1", "MTRAN", "failed", "timeout after # s (port #)", 2, at[1], at[2]),
        ("R1", "MTRAN", "missing_grid", "", 1, at[4], at[4]), ("R1", "MTRAN", "missing_grid", "Login", 1, at[3], at[3]),
        ("R1", "POS", "failed", "#", 1, at[7], at[7]), ("R1", "POS", "missing_grid", "Login", 1, at[6], at[6])]


def test_risk_of_outdated_programs(spark, tmp_path):
    folder = str(tmp_path)
    cases.write_folder(spark, folder)
    day = [T(2026, 2, d, 9) for d in range(5)[1:]]
    history = [("A", "G", "MTRAN", None, None, 1, day[0], "R1"), (" A", "G", "STOCKOL", None, None, 1, day[0], "R1"),
               ("B", "G", "MTRAN", None, None, 1, day[1], "R1"), ("C", "G", "MTRAN", None, None, 1, None, "R1")]
    blank = dict.fromkeys(schemas.POS_VERSIONS.fieldNames(), "") | {"built_at": None, "reported_at": None, "region": "R1"}
    pos = [blank | {"store_code": s, "program": "P", "loaded_at": at} for s, at in [("A", day[0]), ("A ", day[0]), ("B", day[0]), ("D", day[1]), ("A", day[2])]]
    spark.createDataFrame(history, schemas.LAG_HISTORY).write.mode("overwrite").parquet(f"{folder}/lag_history.parquet")
    spark.createDataFrame([tuple(r.values()) for r in pos], schemas.POS_VERSIONS).write.mode("overwrite").parquet(f"{folder}/pos_versions.parquet")
    # Four stores on two days: three store-days have the program, one of which lags, as does one of the other five.
    assert rows(versions.outdated_program_lag_risk(spark, folder)) == [("R1", "pos", "P", 3, 1, 5, 1, (1 / 3) / (1 / 5))]


def step_by_step(polls):
    """Notices of one region and report from its polls (id, time, listed stores, complete), one poll at a time."""
    behind, notices = {}, []
    for capture_id, at, listed, complete in sorted(polls, key=lambda p: (p[1], p[0])):
        for store in sorted(set(listed) - set(behind)):
            behind[store] = at
            notices.append((store, capture_id, at, "behind", at))
        for store in sorted(set(behind) - set(listed)) if complete else []:
            notices.append((store, capture_id, at, "recovered", behind.pop(store)))
    return sorted(notices)


def lag_capture(poll):
    capture_id, at, listed, complete = poll
    page = cases.lag_page("GridView35", [[s, "G", "mtran", "", "", "1", "NOK"] for s in listed] + [["", "G", "MTRAN", "", "", "1", "NOK"]])
    return (capture_id, "MTRAN", at, at, page if complete else paged(page), None, None, "R1")


def test_notices_do_not_depend_on_splits_order_or_repeats(spark, tmp_path):
    draw = random.Random(7)
    polls = [(i, T(2026, 2, 2, i // 2), draw.sample("ABCDE", draw.randrange(4)), draw.random() < 0.7) for i in range(24)]
    late = draw.sample(polls, 6)
    batches = [[p for p in polls[:12] if p not in late], [p for p in polls[12:] if p not in late] + polls[:2], late[:3], late[3:] + polls[:9]]
    notices, seen = LagNotices(spark, str(tmp_path)), []
    columns = ("store_code", "capture_id", "captured_at", "change", "behind_since")
    for number, batch in enumerate(batches):
        seen += [p for p in batch if p not in seen]
        captures = spark.createDataFrame([lag_capture(p) for p in batch], schemas.CAPTURES)
        for _ in range(2 if number in (0, 2) else 1):  # a batch repeated after a restart
            notices.apply(captures, SPECS, number)
        assert sorted(rows(notices.current(), *columns)) == step_by_step(seen)
    log = notices.log().groupBy(*columns).count()
    assert log.where("count > 3").isEmpty()


def test_notices_of_a_stream_resume_without_repeats(spark, tmp_path):
    a, b = (1, T(2026, 2, 2, 8), ["A", "B"], True), (2, T(2026, 2, 2, 9), ["B"], True)
    folder, state = with_captures(spark, str(tmp_path / "in"), [lag_capture(a)]), str(tmp_path / "state")
    assert jobs.stream_lag_notices(spark, folder, state).count() == 2
    spark.createDataFrame([lag_capture(b)] * 2, schemas.CAPTURES).write.mode("append").parquet(f"{folder}/captures.parquet")
    for _ in range(2):
        found = jobs.stream_lag_notices(spark, folder, state)
        assert rows(found, "store_code", "capture_id", "change") == [("A", 1, "behind"), ("A", 2, "recovered"), ("B", 1, "behind")]
    assert LagNotices(spark, state).log().count() == 3
