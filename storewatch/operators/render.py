"""Render stored lag snapshots back into report pages, then read them again.

Rendering is built-in Spark (string functions over each snapshot's rows);
reading uses the same page reader as the capture pipeline. Comparing the
two shows whether any cell is lost or changed on the way through a page: a
check of the reader and of the history's text (for example cells whose edge
white space a page cannot carry).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.functions.text import norm_feed
from storewatch.operators.grid import read_grids
from storewatch.sources.specs import ReportSpec, spec_lookup

HEADER = ["TOKO", "GUDANG", "TABEL", "TGL TRX", "TGL SERVER", "SELISIH", "STATUS"]
TS_TEXT = "yyyy-MM-dd HH:mm:ss"


def html_escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"),
                               F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def lag_cells(df: DataFrame) -> Column:
    """The seven cell texts a lag page shows for a history row (status NOK)."""
    def ts(c):
        return F.coalesce(F.date_format(c, TS_TEXT), F.lit(""))
    return F.array(F.coalesce("store_code", F.lit("")), F.coalesce("warehouse_code", F.lit("")),
                   F.coalesce("feed", F.lit("")), ts(F.col("trx_ts")), ts(F.col("server_ts")),
                   F.coalesce(F.col("lag_minutes").cast("string"), F.lit("")), F.lit("NOK"))


def render_lag_pages(history: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """One page per (region, feed, cut_off): region, feed, cut_off, grid_id, html, expected.

    `expected` holds each data row's cells in page order (row_no = index + 2,
    after the header row).
    """
    rows = history.select(
        "region", norm_feed("feed").alias("feed_key"), "cut_off",
        F.struct("store_code", "warehouse_code", "feed", "trx_ts", "server_ts",
                 "lag_minutes").alias("key"),
        lag_cells(history).alias("cells"))
    pages = (rows.groupBy("region", "feed_key", "cut_off")
                 .agg(F.array_sort(F.collect_list(F.struct("key", "cells"))).alias("rows")))
    td = "".join(f"<th scope=\"col\">{h}</th>" for h in HEADER)
    body = F.array_join(F.transform("rows", lambda r: F.concat(
        F.lit("<tr>"),
        F.array_join(F.transform(r["cells"], lambda c: F.concat(F.lit("<td>"), html_escape(c),
                                                                 F.lit("</td>"))), ""),
        F.lit("</tr>\n"))), "")
    grid_id = F.coalesce(spec_lookup(specs, "grid_id", F.col("feed_key")), F.lit("GridView35"))
    html = F.concat(
        F.lit("<!DOCTYPE html>\n<html><head><title>Monitoring Lag</title></head><body>"
              "<table id=\"menu\"><tr><td>Home</td></tr></table>\n<div><table id=\""),
        grid_id, F.lit(f"\">\n<tr>{td}</tr>\n"), body, F.lit("</table></div></body></html>"))
    return pages.select("region", F.col("feed_key").alias("feed"), "cut_off",
                        grid_id.alias("grid_id"), html.alias("html"),
                        F.transform("rows", lambda r: r["cells"]).alias("expected"))


def grid_page_roundtrip(history: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """Per snapshot: rows rendered, rows read back, rows lost or added, cells changed.

    Rows without a cut-off form a page of their own. Stored text that a page
    cannot carry, such as white space at a cell's edge, counts as changed.
    The expected rows travel with each page through the reader, so every page
    is checked in place by position (no explode, no join back).
    """
    pages = render_lag_pages(history, specs)
    read = read_grids(pages).select(
        "region", "feed", "cut_off",
        F.col("expected").alias("want"),
        F.filter("grid", lambda r: F.size(r) > 0).alias("got"))
    want, got = F.col("want"), F.col("got")
    n_want, n_got = F.size(want), F.size(got)
    last = F.greatest(n_want, n_got) - 1

    def row_changes(i):
        w, g = F.get(want, i), F.get(got, i)
        width = F.greatest(F.size(w), F.size(g))
        return F.when(w.isNull() | g.isNull(), 0).otherwise(F.aggregate(
            F.sequence(F.lit(0), width - 1), F.lit(0),
            lambda acc, j: acc + F.when(F.get(w, j).eqNullSafe(F.get(g, j)), 0).otherwise(1)))
    changed = F.when(last < 0, 0).otherwise(F.aggregate(
        F.sequence(F.lit(0), last), F.lit(0), lambda acc, i: acc + row_changes(i)))
    out = read.select(
        "region", "feed", "cut_off",
        n_want.cast("long").alias("rows"), n_got.cast("long").alias("rows_read"),
        F.greatest(n_want - n_got, F.lit(0)).cast("long").alias("rows_lost"),
        F.greatest(n_got - n_want, F.lit(0)).cast("long").alias("rows_added"),
        changed.cast("long").alias("cells_changed"))
    return out.withColumn("ok", (F.col("rows_lost") == 0) & (F.col("rows_added") == 0)
                          & (F.col("cells_changed") == 0))

