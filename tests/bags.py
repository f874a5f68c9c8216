"""Comparing query results as bags of rows, across Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("captures", "lag_history", "lag_staging", "pos_versions", "kiosk_versions",
          "check_markers", "report_specs")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_bag(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_bag(sql: str, folder: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in cur.fetchall())


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def same(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Bags equal, floats compared with a relative tolerance (summation order)."""
    if sum(a.values()) != sum(b.values()):
        return False
    groups_a, groups_b = {}, {}
    for bag_, groups in ((a, groups_a), (b, groups_b)):
        for row, n in bag_.items():
            exact, floats = _split(row)
            groups.setdefault(exact, []).extend([floats] * n)
    if groups_a.keys() != groups_b.keys():
        return False
    for key, fa in groups_a.items():
        fb = groups_b[key]
        if len(fa) != len(fb):
            return False
        for x, y in zip(sorted(fa), sorted(fb)):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-12) for p, q in zip(x, y)):
                return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
