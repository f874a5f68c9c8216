"""Report specifications: grid id, cells per row and failing status per report.

The specs table holds one row per report kind (five in all) and does not grow
with the data, so it is read to the driver once and inlined into plans as a
literal map; no join against it is needed. A size check guards that promise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SPEC_ROWS = 1000


@dataclass(frozen=True)
class ReportSpec:
    report: str
    grid_id: str
    cell_count: int
    failing_status: str
    dialog_all_clear: bool
    target: str


def collect_specs(specs: DataFrame) -> dict[str, ReportSpec]:
    rows = specs.limit(MAX_SPEC_ROWS + 1).collect()
    if len(rows) > MAX_SPEC_ROWS:
        raise ValueError(f"report_specs holds more than {MAX_SPEC_ROWS} rows")
    out = {}
    for r in rows:
        out[r["report"]] = ReportSpec(
            r["report"], r["grid_id"], int(r["cell_count"]), r["failing_status"],
            bool(r["dialog_all_clear"]), r["target"],
        )
    return out


def spec_lookup(specs: dict[str, ReportSpec], field: str, report_col="report") -> Column:
    """A Column that maps the report name to one field of its spec (null if unknown)."""
    if not specs:
        return F.lit(None)
    pairs = []
    for name, spec in sorted(specs.items()):
        pairs += [F.lit(name), F.lit(getattr(spec, field))]
    rc = F.col(report_col) if isinstance(report_col, str) else report_col
    return F.try_element_at(F.create_map(*pairs), rc)
