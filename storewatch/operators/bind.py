"""Binding grid cells to table columns, and setting aside what cannot be stored.

Cells bind by position (header text is never read). Text cells keep their
cleaned text; time cells must read yyyy-MM-dd HH:mm:ss and integer cells a
plain decimal integer. A blank time cell is stored as null.

Lag rows are judged one by one: a bad row is set aside with a reason and its
neighbours load. A version grid is judged as a whole: one bad row rejects the
whole capture, so a rejected page never changes stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch import schemas
from storewatch.functions.text import is_int_text, parse_int, parse_ts, ts_cell_ok
from storewatch.operators.grid import data_rows


def _cell(i: int, cells: Column | None = None) -> Column:
    """Cell i (from 1) of the row, null when the row is shorter."""
    return F.get(F.col("cells") if cells is None else cells, i - 1)


def _bound_columns(layout) -> list[Column]:
    cols = []
    for i, (name, kind) in enumerate(layout, start=1):
        c = _cell(i)
        if kind == "ts":
            c = parse_ts(c)
        elif kind == "int":
            c = parse_int(c)
        cols.append(c.alias(name))
    return cols


def _time_cells_ok(layout, cells: Column | None = None) -> Column:
    ok = F.lit(True)
    for i, (_, kind) in enumerate(layout, start=1):
        if kind == "ts":
            ok = ok & ts_cell_ok(_cell(i, cells))
    return ok


# -- lag reports -------------------------------------------------------------

def lag_reason_of(cells: Column, report: Column) -> Column:
    """First failing check of a lag data row's cells, or null when it can load."""
    width = len(schemas.LAG_CELLS)
    return (
        F.when(F.size(cells) != width, "bad_width")
        .when(F.coalesce(F.lower(_cell(3, cells)) != F.lower(report), F.lit(True)),
              "feed_mismatch")
        .when(~is_int_text(_cell(6, cells)), "bad_number")
        .when(~(ts_cell_ok(_cell(4, cells)) & ts_cell_ok(_cell(5, cells))), "bad_timestamp")
    )


def lag_reject_reason() -> Column:
    """`lag_reason_of` over the `cells` and `report` columns."""
    return lag_reason_of(F.col("cells"), F.col("report"))


def numbered_data_rows(grid: Column | None = None) -> Column:
    """array<struct<row_no, cells>> of a grid's data rows (rows holding a <td>)."""
    g = F.col("grid") if grid is None else grid
    numbered = F.transform(g, lambda r, i: F.struct((i + 1).cast("int").alias("row_no"),
                                                    r.alias("cells")))
    return F.filter(numbered, lambda s: F.size(s["cells"]) > 0)


def _bound_struct(cells: Column, layout) -> Column:
    fields = []
    for i, (name, kind) in enumerate(layout, start=1):
        c = _cell(i, cells)
        if kind == "ts":
            c = parse_ts(c)
        elif kind == "int":
            c = parse_int(c)
        fields.append(c.alias(name))
    return fields


def valid_lag_row_array(report: Column | None = None) -> Column:
    """array<struct<staging columns>> of the loadable rows of a capture's lag grid."""
    rc = F.col("report") if report is None else report
    ok = F.filter(numbered_data_rows(), lambda s: lag_reason_of(s["cells"], rc).isNull())
    return F.transform(ok, lambda s: F.struct(*_bound_struct(s["cells"], schemas.LAG_CELLS)))


def version_row_array(report: str) -> Column:
    """array<struct<cell columns>> of every data row of a version grid."""
    layout = _VERSION_LAYOUT[report]
    return F.transform(numbered_data_rows(),
                       lambda s: F.struct(*_bound_struct(s["cells"], layout)))


def bind_lag_rows(parsed: DataFrame) -> DataFrame:
    """Every data row of lag grids bound to the lag staging columns.

    Columns: capture_id, row_no, cell_count, the seven staging columns,
    plus report, region, cut_off, captured_at and reject_reason (null = valid).
    """
    rows = data_rows(parsed.where(F.col("report").isin(*schemas.LAG_REPORTS)))
    return rows.select(
        "capture_id", "row_no", "cell_count", *_bound_columns(schemas.LAG_CELLS),
        "report", "region", "cut_off", "captured_at", "cells",
        lag_reject_reason().alias("reject_reason"),
    )


def split_rejected_rows(bound: DataFrame):
    """(valid rows, rejected rows) of `bind_lag_rows` output."""
    good = bound.where(F.col("reject_reason").isNull())
    bad = bound.where(F.col("reject_reason").isNotNull())
    return good, bad




# -- version reports -----------------------------------------------------------

_VERSION_LAYOUT = {"POS": schemas.POS_CELLS, "KIOSK": schemas.KIOSK_CELLS}


def bind_version_rows(parsed: DataFrame, report: str) -> DataFrame:
    """Data rows of POS or KIOSK grids bound to their table's columns.

    Columns: capture_id, row_no, cell_count, the twelve cell columns, loaded_at
    (the capture time), region, captured_at and row_ok (the row can be stored).
    """
    layout = _VERSION_LAYOUT[report]
    rows = data_rows(parsed.where(F.col("report") == report))
    row_ok = (F.col("cell_count") == len(layout)) & _time_cells_ok(layout)
    return rows.select(
        "capture_id", "row_no", "cell_count", *_bound_columns(layout),
        F.col("captured_at").alias("loaded_at"), "region", "captured_at", "report",
        row_ok.alias("row_ok"),
    )


def version_row_ok(cells: Column, report: Column) -> Column:
    """A version data row can be stored: twelve cells, time cells blank or valid."""
    width_ok = F.size(cells) == 12
    pos_ok = _time_cells_ok(schemas.POS_CELLS, cells)
    kiosk_ok = _time_cells_ok(schemas.KIOSK_CELLS, cells)
    return width_ok & F.when(report == "POS", pos_ok).otherwise(kiosk_ok)


def version_batch_verdicts(parsed: DataFrame, report: str | None = None) -> DataFrame:
    """Per POS/KIOSK grid capture: data_rows, bad_rows, first_bad_row, accepted.

    Computed per capture with array functions over its own grid, so no shuffle
    or join is needed. Header-only grids are accepted with zero rows.
    """
    caps = parsed.where(F.col("report").isin(*schemas.VERSION_REPORTS)
                        & (F.col("outcome") == "grid"))
    if report is not None:
        caps = caps.where(F.col("report") == report)
    numbered = F.transform(
        "grid", lambda r, i: F.struct((i + 1).cast("int").alias("row_no"), r.alias("cells")))
    data = F.filter(numbered, lambda s: F.size(s["cells"]) > 0)
    bad = F.filter(data, lambda s: ~version_row_ok(s["cells"], F.col("report")))
    out = caps.select(
        "capture_id", "report", "region", "captured_at",
        F.size(data).cast("int").alias("data_rows"),
        F.size(bad).cast("int").alias("bad_rows"),
        F.array_min(F.transform(bad, lambda s: s["row_no"])).alias("first_bad_row"),
    )
    return out.withColumn("accepted", F.col("bad_rows") == 0)


def split_rejected_batches(bound: DataFrame, verdicts: DataFrame):
    """(rows of accepted captures, rows of rejected captures)."""
    rejected = verdicts.where(~F.col("accepted")).select("capture_id")
    good = bound.join(rejected, "capture_id", "left_anti")
    bad = bound.join(rejected, "capture_id", "left_semi")
    return good, bad
