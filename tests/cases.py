"""A small, hand-built set of captures covering the odd cases (all made up)."""

from __future__ import annotations

import datetime as dt

from storewatch import schemas

T = dt.datetime


def lag_page(grid_id: str, rows, header: bool = True) -> str:
    head = ("<tr><th>TOKO</th><th>GUDANG</th><th>TABEL</th><th>TGL TRX</th><th>TGL SERVER</th>"
            "<th>SELISIH</th><th>STATUS</th></tr>") if header else ""
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return (f"<html><body><table id=\"menu\"><tr><td>Home</td></tr></table>"
            f"<table id=\"{grid_id}\">{head}{body}</table></body></html>")


def version_page(rows) -> str:
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return (f"<html><body><table id=\"GridView13\"><tr><th>H</th></tr>{body}</table>"
            f"</body></html>")


def pos_row(store, program="POSSYNC.EXE", built="2025-01-01 10:00:00", status="Tidak OK",
            reported="2026-02-02 09:00:00"):
    return [store, "TOKO " + store, "10.0.0.1", "0011", program, "1.0.0", built, status,
            "desc", "KN01", reported, "remark"]


def kiosk_row(store, program="KIOSKAPP.EXE", built="2025-01-01 10:00:00", updated="2026-02-02 08:00:00"):
    return [program, "2.0.0", built, store, "TIDAK OK", "ket", updated, "EDP01", "ONLINE",
            "G0001", "KN01", "desc"]


T1 = T(2026, 2, 2, 8, 0, 5)
T2 = T(2026, 2, 2, 9, 0, 5)
T3 = T(2026, 2, 2, 10, 0, 5)
TS = T(2026, 2, 2, 8, 30, 0)

ROW_A = ["T001", "G001", "MTRAN", "2026-02-02 07:00:00", "2026-02-02 07:59:00", "59", "NOK"]
ROW_B = ["T002", "G002", "MTRAN", "2026-02-02 06:00:00", "2026-02-02 09:59:00", "239", "NOK"]

C1 = lag_page("GridView35", [
    ROW_A,
    ["T009", "G001", "MTRAN", "2026-02-02 07:00:00", "2026-02-02 07:59:00", "5"],
    ["T003", "G001", "MSTRAN", "2026-02-02 07:00:00", "2026-02-02 07:59:00", "5", "NOK"],
    ["T004", "G001", "MTRAN", "2026-02-02 07:00:00", "2026-02-02 07:59:00", "12.5", "NOK"],
    ["T005", "G001", "MTRAN", "00-00-0000 00:00:00", "2026-02-02 07:59:00", "5", "NOK"],
    ["T006", "G001", "MTRAN", "&nbsp;", "2026-02-02 07:59:00", "+7", "<b>NOK</b>"],
    ["T007", "", "mtran", "1900-01-01 00:00:00", "2026-02-02 07:59:00", "-3", "nok"],
    ROW_A,
])

CAPTURES = [
    # capture_id, report, cut_off, captured_at, html, dialog_text, error, region
    (1, "MTRAN", T1, T(2026, 2, 2, 8, 1), C1, None, None, "R1"),
    (2, "MSTRAN", T1, T(2026, 2, 2, 8, 2), lag_page("GridView35", []), None, None, "R1"),
    (3, "MTRAN", T2, T(2026, 2, 2, 9, 1), None, None, "timeout", "R1"),
    (4, "MSTRAN", T2, T(2026, 2, 2, 9, 2),
     lag_page("GridView35", [["T010", "G003", "MSTRAN", "2026-02-02 08:00:00",
                              "2026-02-02 08:59:00", "59", "NOK"]]), None, None, "R1"),
    (5, "MTRAN", T3, T(2026, 2, 2, 10, 1), lag_page("GridView35", [ROW_B]), None, None, "R1"),
    (6, "MTRAN", T(2026, 2, 2, 7, 0, 5), T(2026, 2, 2, 7, 1),
     lag_page("GridView35", [ROW_A]), None, None, "R1"),
    (7, "STOCKOL", TS, T(2026, 2, 2, 8, 31), None, "Data tidak ditemukan", None, "R1"),
    (8, "POS", None, T(2026, 2, 3, 8, 0), None, "Semua versi OK", None, "R1"),
    (9, "POS", None, T(2026, 2, 2, 10, 0),
     version_page([pos_row("T001"), pos_row("T002", built="")]), None, None, "R1"),
    (10, "POS", None, T(2026, 2, 2, 11, 0),
     version_page([pos_row("T001"), pos_row("T003")[:11]]), None, None, "R1"),
    (11, "POS", None, T(2026, 2, 2, 9, 0), version_page([]), None, None, "R1"),
    (12, "KIOSK", None, T(2026, 2, 2, 10, 0),
     version_page([kiosk_row("T001", updated="abc")]), None, None, "R1"),
    (5, "MTRAN", T3, T(2026, 2, 2, 10, 1), lag_page("GridView35", [ROW_B]), None, None, "R1"),
    (14, "MSTRAN", T3, T(2026, 2, 2, 10, 2), "<html><body>login</body></html>", None, None,
     "R1"),
    (15, "STOCKOL", TS, T(2026, 2, 2, 8, 32), "<table id=\"ContentPlaceHolder2_GridView35\">"
     "</table>", None, None, "R1"),
    (16, "STOCKOL", T(2026, 2, 2, 9, 30), T(2026, 2, 2, 9, 31),
     lag_page("ContentPlaceHolder2_GridView35", []), None, None, "R1"),
    (17, "KIOSK", None, T(2026, 2, 3, 9, 0), None, "Tidak ada data", None, "R1"),
]

EXPECTED_OUTCOMES = {1: "grid", 2: "grid", 3: "failed", 4: "grid", 5: "grid", 6: "grid",
                     7: "missing_grid", 8: "all_clear", 9: "grid", 10: "grid", 11: "grid",
                     12: "grid", 14: "missing_grid", 15: "empty_grid", 16: "grid",
                     17: "all_clear"}

HISTORY = [
    # store, warehouse, feed, trx, server, lag, cut_off, region
    ("T100", "G1", "MTRAN", None, T(2026, 2, 2, 8, 50), 10, T2, "R1"),
    ("T101", "G1", "STOCKOL", None, T(2026, 2, 2, 8, 50), 10, T2, "R1"),
    ("T102", "G1", "MTRAN", None, T(2026, 2, 1, 8, 50), 10, T(2026, 2, 1, 9), "R1"),
    ("T100", "G1", "MTRAN", None, T(2026, 2, 2, 8, 50), 10, T2, "R2"),
    ("T103", "G1", "MTRAN", None, None, None, None, "R1"),
]

STAGING = [
    ("T200", "G1", "MTRAN", None, None, 5, "NOK", "R1"),
    ("T201", "G1", "mstran", None, None, 5, "NOK", "R1"),
    ("T202", "G1", "STOCKOL", None, None, 5, "NOK", "R1"),
    ("T203", "G1", "MTRAN", None, None, 5, "NOK", "R2"),
]

POS = [
    tuple(pos_row("T300")[:6]) + (T(2025, 1, 1), "Tidak OK", "d", "KN01", None, "r",
                                  T(2026, 2, 2, 7, 0), "R1"),
    tuple(pos_row("T301")[:6]) + (T(2025, 1, 1), "Tidak OK", "d", "KN01", None, "r",
                                  T(2026, 2, 1, 7, 0), "R1"),
]

MARKERS = [
    ("pos", T(2026, 2, 3, 7, 0), None, "AMAN", "R1"),
    ("pos", T(2026, 2, 3, 7, 30), "AMAN", "DONE", "R1"),
    ("pos", T(2026, 2, 2, 7, 0), None, "aman", "R1"),
    ("kiosk", T(2026, 2, 3, 7, 0), "x", "Aman", "R1"),
]


def frames(spark):
    return {
        "captures": spark.createDataFrame(CAPTURES, schemas.CAPTURES),
        "lag_history": spark.createDataFrame(HISTORY, schemas.LAG_HISTORY),
        "lag_staging": spark.createDataFrame(STAGING, schemas.LAG_STAGING),
        "pos_versions": spark.createDataFrame(POS, schemas.POS_VERSIONS),
        "kiosk_versions": spark.createDataFrame([], schemas.KIOSK_VERSIONS),
        "check_markers": spark.createDataFrame(MARKERS, schemas.CHECK_MARKERS),
    }


SPEC_ROWS = [
    ("MTRAN", "GridView35", 7, "NOK", False, "lag"),
    ("MSTRAN", "GridView35", 7, "NOK", False, "lag"),
    ("STOCKOL", "ContentPlaceHolder2_GridView35", 7, "NOK", False, "lag"),
    ("POS", "GridView13", 12, "Tidak OK", True, "pos"),
    ("KIOSK", "GridView13", 12, "TIDAK OK", True, "kiosk"),
]


def write_folder(spark, folder: str) -> None:
    """Write the cases as a folder of tables, like the inputs the jobs read."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(SPEC_ROWS, schemas.REPORT_SPECS).coalesce(1) \
         .write.mode("overwrite").parquet(f"{folder}/report_specs.parquet")
