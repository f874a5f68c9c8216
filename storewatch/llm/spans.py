"""Spans found in texts: array columns of (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

Span = tuple[str, int, int]


def span_column(text: Column, find: Callable[[str], list[Span]]) -> Column:
    """`find` applied to every whole text; a null text has no spans."""

    @F.arrow_udf(TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            found = find(value.as_py()) if value.is_valid else []
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pa.array(out, _ARROW)

    return spans(text)


def listed(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas in the column's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")
