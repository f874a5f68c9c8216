"""Reading report grids out of page source (pure Python, no Spark)."""

import tracemalloc

import pyarrow as pa

from storewatch.operators.htmlgrid import detail_batches, extent_batches, parse_arrow_batches, read_grid

# All pages below are made up for the tests.


def page(body: str) -> str:
    return ("<html><body><form><input type=\"hidden\" value=\"" + "x" * 500 + "\"/>"
            "<table id=\"menu\"><tr><td>Home</td></tr></table>" + body + "</form></body></html>")


def test_first_table_with_exact_id_only():
    html = page('<table id="GridView350"><tr><td>no</td></tr></table>'
                '<table id="GridView35"><tr><td>yes</td></tr></table>'
                '<table id="GridView35"><tr><td>later</td></tr></table>')
    assert read_grid(html, "GridView35") == [["yes"]]


def test_missing_grid_and_empty_grid():
    assert read_grid(page("<p>login</p>"), "GridView35") is None
    assert read_grid(None, "GridView35") is None
    assert read_grid(page('<table id="GridView35"></table>'), "GridView35") == []


def test_header_row_has_no_cells_and_th_is_ignored():
    html = page('<table id="G"><tr><th>A</th><th>B</th></tr><tr><td>1</td><th>x</th>'
                '<td>2</td></tr></table>')
    assert read_grid(html, "G") == [[], ["1", "2"]]


def test_text_flattening_entities_and_stripping():
    html = page('<table id="G"><tr><td> A&amp;B&nbsp;</td><td>x<br>y<b>z</b></td>'
                '<td>&nbsp;</td><td>\t in  side \n</td><td>\x1c\x1fq　</td></tr></table>')
    assert read_grid(html, "G") == [["A&B", "xyz", "", "in  side", "q"]]
    raw = read_grid(html, "G", strip=False)
    assert raw[0][0] == " A&B\xa0" and raw[0][2] == "\xa0"


def test_nested_pager_rows_count_twice():
    html = page('<table id="G"><tr><td>a</td></tr><tr><td><table><tr><td>1</td><td>2</td>'
                '</tr></table></td></tr></table>')
    assert read_grid(html, "G") == [["a"], ["12", "1", "2"], ["1", "2"]]


def test_unclosed_cells_and_rows_close_at_next_sibling():
    html = page('<table id="G"><tr><td>1<td>2<tr><td>3</table><table id="x"><tr><td>9')
    assert read_grid(html, "G") == [["1", "2"], ["3"]]


def test_row_of_empty_cells_is_kept():
    html = page('<table id="G"><tr><td></td><td> </td></tr></table>')
    assert read_grid(html, "G") == [["", ""]]


def test_unterminated_grid_reads_to_end_of_page():
    html = '<table id="G"><tr><td>1</td></tr><tr><td>2'
    assert read_grid(html, "G") == [["1"], ["2"]]


def test_memory_does_not_grow_with_the_batch():
    html = page('<table id="GridView35">' + "".join(f"<tr><td>row {i}</td><td>{i}</td></tr>" for i in range(50)) + "</table>")

    def peak(read, pages):
        names = ["capture_id", "report", "region", "captured_at", "html", "grid_id"]
        batch = pa.RecordBatch.from_arrays(
            [pa.array(range(pages)), *[pa.array(["x"] * pages)] * 3, pa.array([html] * pages), pa.array(["GridView35"] * pages)], names)
        tracemalloc.start()
        rows = sum(out.num_rows for out in read([batch]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == pages
        return most

    for read in (lambda b: parse_arrow_batches(b, ["capture_id"]), extent_batches, detail_batches):
        assert peak(read, 1000) < 2 * peak(read, 100)
