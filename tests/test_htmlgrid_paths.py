"""The fast tokenizer and html.parser read every page the same way."""

import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storewatch.operators.htmlgrid import read_grid
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_paths_agree_on_every_real_page(name):
    folder = os.path.join(data_root(), name)
    rows = duckdb.sql(
        f"SELECT c.html, s.grid_id FROM read_parquet('{folder}/captures.parquet') c "
        f"JOIN read_parquet('{folder}/report_specs.parquet') s USING (report) "
        f"WHERE c.html IS NOT NULL").fetchall()
    assert rows
    for html, grid_id in rows:
        for strip in (True, False):
            assert read_grid(html, grid_id, strip, fast=True) == \
                read_grid(html, grid_id, strip, fast=False)


# Made-up markup fragments, including malformed ones, for fuzzing both readers.
PIECES = [
    '<table id="G">', "<table id='G'>", "<table id=G>", '<TABLE ID="G">', '<table id="G2">',
    "<table>", "</table>", "<tr>", "</tr>", "<TR class=x>", "<td>", "</td>", "<td/>",
    "<th>", "</th>", "<br>", "<br/>", "<b>", "</b>", "text", " ", "\xa0", "&nbsp;", "&amp;",
    "&lt;", "&#65;", "&bogus;", "&amp", "<", ">", "a < b", "<!-- c -->", "<!-- <td>x -->",
    "<!--", "<!DOCTYPE html>", "<![CDATA[x]]>", "<?pi?>", "<script>var a='<td>';</script>",
    "<style>td{}</style>", "<title>T</title>", "<td class=\"a>b\">", "<td class='q'>",
    "<td a=b'c>", '<input value="<table id=\'G\'>">', "</ td>", "</tr >", "\n", "\t",
    '<td title="x&amp;y">', "<p>", "</p>", "<", "<a href=x>", "</a>", "<x:y>",
    "<tr><td>a</td><td>b</td></tr>", '<tr class="r"><th scope="col">H</th></tr>',
    '<tr><td align="right">1&amp;2</td><td><b>NOK</b></td></tr>', "<tr><td>x<br/>y</td></tr>",
    "<tr><td>&am<b></b>p;</td></tr>", '<tr><td><span class="a>b">s</span></td></tr>',
    "<tr><td>1</td>junk<td>2</td></tr>", "<tr> <td> p </td> </tr>", "<tr><td></td></tr>",
    "<tr><td>a</TD></tr>", "<tr><td>a</td></tr >", "<tr><td><i>i</i></td></tr>",
    '<tr><td title=\'q\'>v</td></tr>', "<tr><td>a<!-- c --></td></tr>",
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), min_size=0, max_size=40))
def test_paths_agree_on_fuzzed_markup(pieces):
    html = "".join(pieces)
    for grid_id in ("G", "G2"):
        assert read_grid(html, grid_id, fast=True) == read_grid(html, grid_id, fast=False)


CHARS = list('<>/="\' \ttdrhbalen&;!-?xG') + [
    "<td>", "</td>", "<tr>", "</tr>", '<table id="G">', "</table>", "<th>", "&amp;", "<br>",
    "<!--", "-->", "<td a=b'c>", '<td x="y">', "<script>", "</script>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(CHARS), min_size=0, max_size=80))
def test_paths_agree_on_character_soup(pieces):
    html = "".join(pieces)
    assert read_grid(html, "G", fast=True) == read_grid(html, "G", fast=False)
