"""Grid extraction and capture classification (one parse per page).

`parse_captures` is the only place html is read. It runs the page reader of
`htmlgrid` in an Arrow-batched `mapInArrow` pass: the scan is narrow (no
shuffle), every other column passes through untouched, and html is dropped
right after, so no later stage carries page bytes. Replayed copies of a
capture are removed *after* parsing, which shuffles the small parsed rows
instead of the pages (copies are identical, so either order gives the same
rows).

Cells come out of the reader already stripped of edge white space, so later
expressions index plain strings. Everything after the parse is built-in
Spark: the outcome is a `when` chain and rows come from `posexplode`.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewatch.functions.text import clean_text
from storewatch.operators import htmlgrid
from storewatch.sources.specs import ReportSpec, spec_lookup

# The page reader runs on executors. Shipping its module by value means
# executors need only pyspark and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(htmlgrid)

OUTCOMES = ("failed", "all_clear", "missing_grid", "empty_grid", "grid")

PARSED_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("cut_off", T.TimestampNTZType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("dialog_text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("html_chars", T.IntegerType()),
    T.StructField("grid", T.ArrayType(T.ArrayType(T.StringType()))),
])

def parse_captures(captures: DataFrame, specs: dict[str, ReportSpec], raw_text: bool = False
                   ) -> DataFrame:
    """One row per distinct capture_id with its raw grid and its outcome.

    Columns: capture_id, report, region, cut_off, captured_at, dialog_text,
    error, html_chars, grid (array<array<string>> of cell texts, stripped
    unless `raw_text`; null when the page has no grid), outcome.

    Outcome, first match wins: failed (error set); all_clear (a dialog on a
    report whose dialog means all clear); missing_grid (no html or no table
    with the report's grid id); empty_grid (grid without any row); grid.
    Pages of failed captures are not parsed.
    """
    src = captures.select(
        *[F.col(c) for c in htmlgrid.PASS_THROUGH if c != "html_chars"],
        F.length("html").cast("int").alias("html_chars"),
        F.when(F.col("error").isNull(), F.col("html")).alias("html"),
        spec_lookup(specs, "grid_id").alias("grid_id"),
    )
    reader = partial(htmlgrid.parse_arrow_batches, strip=not raw_text)
    parsed = src.mapInArrow(reader, PARSED_SCHEMA)
    dialog_clears = F.coalesce(spec_lookup(specs, "dialog_all_clear"), F.lit(False))
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("dialog_text").isNotNull() & dialog_clears, "all_clear")
        .when(F.col("grid").isNull(), "missing_grid")
        .when(F.size("grid") == 0, "empty_grid")
        .otherwise("grid")
    )
    # Copies go after the outcome is known, so jobs that need no cells shuffle none.
    return parsed.withColumn("outcome", outcome).dropDuplicates(["capture_id"])


def page_extents(captures: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """capture_id, report, region, captured_at, shown_rows and pages of every page with a grid."""
    pages = captures.select("capture_id", "report", "region", "captured_at", "html",
                            spec_lookup(specs, "grid_id").alias("grid_id"))
    return pages.mapInArrow(htmlgrid.extent_batches, (
        "capture_id long, report string, region string, captured_at timestamp_ntz, shown_rows int, pages int"
    )).dropDuplicates(["capture_id"])


def page_details(captures: DataFrame, specs: dict[str, ReportSpec]) -> DataFrame:
    """One row per capture that is no all-clear dialog, with what its page shows beside the cells.

    Columns: capture_id, report, region, captured_at, error, grid, header (texts
    of the grid's header cells), partial (the grid shows one page of a longer
    list), title (of pages without a grid). Pages of failed captures aren't read.
    """
    answered = F.coalesce(F.col("dialog_text").isNotNull() & spec_lookup(specs, "dialog_all_clear"), F.lit(False))
    pages = captures.where(F.col("error").isNotNull() | ~answered).select(
        "capture_id", "report", "region", "captured_at", "error",
        F.when(F.col("error").isNull(), F.col("html")).alias("html"), spec_lookup(specs, "grid_id").alias("grid_id"))
    return pages.mapInArrow(htmlgrid.detail_batches, (
        "capture_id long, report string, region string, captured_at timestamp_ntz, error string, "
        "grid array<array<string>>, header array<string>, partial boolean, title string"
    )).dropDuplicates(["capture_id"])


def read_grids(pages: DataFrame, html_col: str = "html", grid_id_col: str = "grid_id"
               ) -> DataFrame:
    """Add the raw `grid` of any table of pages; other columns pass through.

    The html and grid id columns are dropped from the output.
    """
    keep = [f for f in pages.schema.fields if f.name not in (html_col, grid_id_col)]
    src = pages.select(*[f.name for f in keep], F.col(html_col).alias("html"),
                       F.col(grid_id_col).alias("grid_id"))
    schema = T.StructType(keep + [T.StructField("grid", PARSED_SCHEMA["grid"].dataType)])
    names = [f.name for f in keep]
    return src.mapInArrow(partial(htmlgrid.parse_arrow_batches, pass_through=names), schema)


def capture_outcomes(parsed: DataFrame) -> DataFrame:
    """The outcome ledger: one row per poll attempt."""
    return parsed.select("capture_id", "report", "region", "cut_off", "captured_at", "outcome")


def grid_rows(parsed: DataFrame, include_failed: bool = False) -> DataFrame:
    """Every <tr> of every grid: capture_id, row_no (from 1), cells (cleaned).

    Header rows come out with an empty `cells`. Captures whose fetch failed
    give no rows unless `include_failed` is set.
    """
    src = parsed if include_failed else parsed.where(F.col("error").isNull())
    return (src.select("capture_id", F.posexplode("grid").alias("pos", "raw"))
               .select("capture_id", (F.col("pos") + 1).cast("int").alias("row_no"),
                       F.col("raw").alias("cells")))


def drop_header_rows(rows: DataFrame) -> DataFrame:
    """Keep rows holding at least one <td>; a row of empty cells is kept."""
    return rows.where(F.size("cells") > 0)


def data_rows(parsed: DataFrame, outcome: str | None = "grid") -> DataFrame:
    """Data rows with the capture's context columns.

    Columns: capture_id, report, region, cut_off, captured_at, row_no,
    cell_count, cells. Only captures with the given outcome (all when None).
    """
    src = parsed if outcome is None else parsed.where(F.col("outcome") == outcome)
    return (src.select("capture_id", "report", "region", "cut_off", "captured_at",
                       F.posexplode("grid").alias("pos", "raw"))
               .where(F.size("raw") > 0)
               .select("capture_id", "report", "region", "cut_off", "captured_at",
                       (F.col("pos") + 1).cast("int").alias("row_no"),
                       F.size("raw").cast("int").alias("cell_count"),
                       F.col("raw").alias("cells")))


def changed_cells(parsed: DataFrame) -> DataFrame:
    """Cells whose text changes when edge white space is stripped.

    `parsed` must come from `parse_captures(..., raw_text=True)`.
    """
    rows = (parsed.select("capture_id", F.posexplode("grid").alias("rpos", "raw"))
                  .select("capture_id", "rpos", F.posexplode("raw").alias("cpos", "raw_text")))
    cleaned = rows.select(
        "capture_id",
        (F.col("rpos") + 1).cast("int").alias("row_no"),
        (F.col("cpos") + 1).cast("int").alias("cell_no"),
        "raw_text",
        clean_text("raw_text").alias("clean_text"),
    )
    return cleaned.where(F.col("raw_text") != F.col("clean_text"))

