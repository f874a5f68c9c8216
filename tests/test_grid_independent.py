"""The page reader against a naive regular-expression reading of simple pages.

For pages whose grid holds no nested table, comment or script, rows and cells
can be read with plain regular expressions; both readings must agree.
"""

import html as htmllib
import re

import pytest

from storewatch.plans import extraction
from storewatch.plans.inputs import Inputs

TABLE_OPEN = re.compile(r"<table\b([^>]*)>", re.I)
ID_ATTR = re.compile(r"""\bid\s*=\s*["']([^"']*)["']""", re.I)
ROW = re.compile(r"<tr\b[^>]*>(.*?)</tr>", re.I | re.S)
CELL = re.compile(r"<td\b[^>]*>(.*?)</td>", re.I | re.S)
TAG = re.compile(r"<[^>]+>")


def naive_grid(page, grid_id):
    for m in TABLE_OPEN.finditer(page):
        idm = ID_ATTR.search(m.group(1))
        if idm and idm.group(1) == grid_id:
            end = page.find("</table>", m.end())
            body = page[m.end(): end if end >= 0 else len(page)]
            if re.search(r"<table|<!--|<script|<style", body, re.I):
                return "skip"
            return [[htmllib.unescape(TAG.sub("", c)).strip() for c in CELL.findall(r)]
                    for r in ROW.findall(body)]
    return None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reader_agrees_with_naive_reading(spark, name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), name)
    inputs = Inputs(spark, folder)
    specs = inputs.specs
    pages = (inputs.captures().where("error is null")
             .select("capture_id", "report", "html").dropDuplicates(["capture_id"]).collect())
    got = {}
    for r in extraction.grid_extract(spark, folder).collect():
        got.setdefault(r["capture_id"], []).append((r["row_no"], r["cells"]))
    checked = 0
    for p in pages:
        want = naive_grid(p["html"], specs[p["report"]].grid_id) if p["html"] else None
        if want == "skip":
            continue
        rows = [cells for _, cells in sorted(got.get(p["capture_id"], []))]
        assert rows == (want or []), p["capture_id"]
        checked += 1
    assert checked > 0.8 * len(pages)
