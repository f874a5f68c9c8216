"""Table upkeep and store reports against values worked out by hand, on made-up rows."""

import datetime as dt

import pytest

from storewatch import schemas
from storewatch.operators.htmlgrid import page_extent
from tests import cases

T = dt.datetime
PAGER = ("<tr class='pager'><td colspan='7'><table><tr><td><span>1</span></td><td><a href='#'>2</a></td>"
         "<td><a href='#'> 13 </a></td><td>...</td></tr></table></td></tr>")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("upkeep-cases"))
    cases.write_folder(spark, path)
    return path


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols or df.columns) for r in df.collect()), key=str)


def with_captures(spark, path, captures):
    """The made-up folder with other captures."""
    cases.write_folder(spark, path)
    spark.createDataFrame(captures, schemas.CAPTURES).write.mode("overwrite").parquet(f"{path}/captures.parquet")
    return path


@pytest.mark.parametrize("fast", [True, False])
def test_pager_rows_show_no_data_and_count_the_pages(fast):
    page = cases.lag_page("g", [cases.ROW_A, ["12", *cases.ROW_B[1:]]])
    assert page_extent(page, "g", fast) == (2, 1)
    assert page_extent(page.replace("</table></body>", PAGER + "</table></body>"), "g", fast) == (2, 13)
    assert page_extent(cases.lag_page("g", []), "g", fast) == (0, 1)
    assert page_extent("<table id='g'></table>", "g", fast) is None
    assert page_extent(page, "other", fast) is None
